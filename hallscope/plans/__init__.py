"""Batch job entry points.

Each job takes a SparkSession and ``data`` (a directory of tables or a ``Tables``) and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from hallscope.plans.bonuses.intervals import (
    bonus_central_intervals,
    bonus_odds_confidence,
    bonus_sigma_bands,
)
from hallscope.plans.bonuses.spreads import (
    bonus_count_distribution,
    bonus_histogram,
    bonus_observed_vs_expected,
)
from hallscope.plans.bootstrap import store_bootstrap
from hallscope.plans.collection.coverage import (
    backfill_worklist,
    extract_summary,
    missing_dates,
    report_period_coverage,
    short_days,
    store_audit,
    stored_days,
)
from hallscope.plans.collection.harvest import (
    harvest_manifest,
    harvest_pages,
    page_identity,
)
from hallscope.plans.collection.second_source import (
    alias_suggestions,
    second_source_export,
    second_source_load,
    second_source_reconcile,
)
from hallscope.plans.collection.worklist import (
    hall_lookup,
    worklist_due_days,
    worklist_extract,
)
from hallscope.plans.daily import daily_run
from hallscope.plans.floor.maps import (
    area_map_audit,
    area_rules,
    floor_plan_draft,
    unit_areas,
)
from hallscope.plans.floor.seats import corner_position_rate, unit_number_evidence
from hallscope.plans.floor.spells import new_machine_rate, unit_model_spells
from hallscope.plans.learning.classifier import setting_classifier
from hallscope.plans.learning.forecast import next_day_hit_forecast
from hallscope.plans.learning.payout_fit import payout_constants_fit
from hallscope.plans.learning.profiles import hall_profile_clusters
from hallscope.plans.loading.catalog import (
    merge_model_aliases,
    register_halls,
    register_models,
    store_create,
)
from hallscope.plans.payout.calendars import (
    island_month_rate,
    model_day_wide,
    prefecture_rate_rollup,
    unit_bonus_rates,
    weekday_rate,
)
from hallscope.plans.payout.momentum import (
    next_day_picks,
    rank_backtest,
    rolling_medal_ranks,
)
from hallscope.plans.payout.sketches import (
    distinct_units_approx,
    medal_quantiles_approx,
)
from hallscope.plans.reports.custom import rate_grid
from hallscope.plans.settings.enriched import enrich_unit_days, rescore_saved_csv
from hallscope.plans.settings.estimates import (
    inferred_grape_odds,
    posterior_calibration,
    setting_posterior,
    setting_table,
    unit_setting_tracking,
)
from hallscope.plans.settings.halls import (
    adjacent_high_runs,
    hall_high_setting_ranking,
    hall_setting_mix,
    payout_implied_setting,
    setting_carryover,
)

__all__ = [
    "adjacent_high_runs",
    "alias_suggestions",
    "area_map_audit",
    "area_rules",
    "backfill_worklist",
    "bonus_central_intervals",
    "bonus_count_distribution",
    "bonus_histogram",
    "bonus_observed_vs_expected",
    "bonus_odds_confidence",
    "bonus_sigma_bands",
    "corner_position_rate",
    "daily_run",
    "distinct_units_approx",
    "enrich_unit_days",
    "extract_summary",
    "floor_plan_draft",
    "hall_high_setting_ranking",
    "hall_lookup",
    "hall_profile_clusters",
    "hall_setting_mix",
    "harvest_manifest",
    "harvest_pages",
    "inferred_grape_odds",
    "island_month_rate",
    "medal_quantiles_approx",
    "merge_model_aliases",
    "missing_dates",
    "model_day_wide",
    "new_machine_rate",
    "next_day_hit_forecast",
    "next_day_picks",
    "page_identity",
    "payout_constants_fit",
    "payout_implied_setting",
    "posterior_calibration",
    "prefecture_rate_rollup",
    "rank_backtest",
    "rate_grid",
    "register_halls",
    "register_models",
    "report_period_coverage",
    "rescore_saved_csv",
    "rolling_medal_ranks",
    "second_source_export",
    "second_source_load",
    "second_source_reconcile",
    "setting_carryover",
    "setting_classifier",
    "setting_posterior",
    "setting_table",
    "short_days",
    "store_audit",
    "store_bootstrap",
    "store_create",
    "stored_days",
    "unit_areas",
    "unit_bonus_rates",
    "unit_model_spells",
    "unit_number_evidence",
    "unit_setting_tracking",
    "weekday_rate",
    "worklist_due_days",
    "worklist_extract",
]
