"""Normalize the second source to the store's schema and reconcile it with stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from hallscope.functions import any_null
from hallscope.operators.aliases import apply_aliases
from hallscope.operators.deliveries import with_differences
from hallscope.operators.keys import first_per_key
from hallscope.schemas import COUNTER_COLUMNS, UNIT_DAY_KEY
from hallscope.session import run_concurrently
from hallscope.sinks.exports import quarantine, write_csv
from hallscope.sinks.store import Store
from hallscope.sources.tables import TableSource, Tables, collect_distinct_dates
from hallscope.sources.unit_lists import FIELDS, parse_unit_lists
from hallscope.storage import (
    materialize,
    materialize_with_aggregates,
    create_run_folder,
    resolve_output_folder,
)

_LINEAGE_COLUMNS = ["capture_id", "row_no", "hall_id", "play_date", "model_name"]


def _get_unreadable_rows(parsed_rows: DataFrame) -> DataFrame:
    return parsed_rows.filter(~col("ok")).select(
        *_LINEAGE_COLUMNS, lit("unreadable_row").alias("reason"), "row_text"
    )


def _get_latest_readable_rows(parsed_rows: DataFrame) -> DataFrame:
    """Return the most recently captured readable row for each unit-day."""
    return first_per_key(
        parsed_rows.filter("ok"),
        UNIT_DAY_KEY,
        [desc("captured_at"), desc("capture_id"), "row_no"],
    )


def second_source_export(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Parse and export every text row of the second source using the store's column names.

    Readable rows are written as CSV to a numbered folder under ``second_source``, and unreadable rows
    to ``quarantine/unit_lists``. Captures delivered more than once are deduplicated.
    """
    output_root = resolve_output_folder(spark, out_dir)
    parsed_rows = materialize(parse_unit_lists(Tables(spark, data)["unit_lists"]))
    export_dir = create_run_folder(spark, f"{output_root}/second_source")
    run_concurrently(
        spark,
        lambda: write_csv(
            parsed_rows.filter("ok").select(*_LINEAGE_COLUMNS, *FIELDS),
            export_dir,
            byte_order_mark=True,
        ),
        lambda: quarantine(
            _get_unreadable_rows(parsed_rows),
            output_root,
            "unit_lists",
            ["capture_id", "row_no"],
        ),
    )
    return parsed_rows.select(*_LINEAGE_COLUMNS, "ok", *FIELDS)


def second_source_reconcile(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare the second source's latest counters for each unit-day with the stored ones.

    The status is 'not_stored', 'incomplete' (a stored counter is null), 'equal' or 'differs'.
    Differences are the second source's value minus the stored value.
    """
    tables = Tables(spark, data)
    latest_rows = _get_latest_readable_rows(parse_unit_lists(tables["unit_lists"]))
    stored_results = tables.results_on(tables["unit_lists"]).drop("model_id")
    status = (
        when(col("kept_result_id").isNull(), "not_stored")
        .when(any_null(*(f"kept_{name}" for name in COUNTER_COLUMNS)), "incomplete")
        .when(col("differs"), "differs")
        .otherwise("equal")
    )
    return with_differences(latest_rows, stored_results).select(
        *UNIT_DAY_KEY,
        "capture_id",
        status.alias("status"),
        *(f"{name}_diff" for name in COUNTER_COLUMNS),
    )


def second_source_load(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the store with unit-days found only in the second source, using canonical model names.

    The latest capture of each unit-day is used. The load is idempotent and never updates stored results.
    Returns one row per missing unit-day, with status 'added' (read back from the store), 'unknown_hall'
    or 'no_model'. The last two go to ``quarantine/unit_lists`` along with the unreadable rows.
    """
    tables = Tables(spark, data)
    store = Store(spark, resolve_output_folder(spark, out_dir), data)
    join_keys = list(UNIT_DAY_KEY)
    parsed_rows, play_dates = materialize_with_aggregates(
        parse_unit_lists(tables["unit_lists"]), collect_distinct_dates()
    )
    has_model = length("model_name") > 0
    status = (
        when(isnull("is_known"), "unknown_hall")
        .when(has_model, "added")
        .otherwise("no_model")
    )
    backfill_rows, n_valid = materialize_with_aggregates(
        apply_aliases(_get_latest_readable_rows(parsed_rows), tables["model_aliases"])
        .join(tables.results_on_dates(play_dates).hint("merge"), join_keys, "left_anti")
        .join(
            store["halls"].select("hall_id", lit(True).alias("is_known")),
            "hall_id",
            "left",
        )
        .select(
            *_LINEAGE_COLUMNS,
            "unit_no",
            *COUNTER_COLUMNS,
            "row_text",
            status.alias("status"),
        ),
        count_if(col("status") == "added"),
    )
    valid_rows = backfill_rows.filter("status = 'added'")
    rejected_rows = backfill_rows.filter("status != 'added'")
    quarantine_rows = _get_unreadable_rows(parsed_rows).union(
        rejected_rows.select(*_LINEAGE_COLUMNS, "status", "row_text")
    )
    run_concurrently(
        spark,
        lambda: store.register("models", valid_rows),
        lambda: quarantine(
            quarantine_rows, store.root, "unit_lists", ["capture_id", "row_no"]
        ),
    )
    new_rows = valid_rows.join(
        store.results_on_dates(play_dates).hint("merge"), join_keys, "left_anti"
    )
    new_results = new_rows.join(store.model_directory(), "model_name").select(
        *join_keys, "model_id", *COUNTER_COLUMNS
    )
    store.add_unseen("results", new_results, n_valid)

    added_rows = store.with_model(
        valid_rows.select(*join_keys, "capture_id", "status").join(
            store.results_on_dates(play_dates), join_keys
        )
    )
    output_columns = [
        *join_keys,
        "capture_id",
        "status",
        "model_name",
        *COUNTER_COLUMNS,
    ]
    return added_rows.select(*output_columns).union(
        rejected_rows.select(*output_columns)
    )


def alias_suggestions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Suggest aliases for model names that are spelled differently in the second source and the store.

    Each unit-day present in both counts as a vote for the stored name, so no fuzzy string matching is
    needed. ``listed_name`` is the current mapping in the alias table, or null if there is none.
    """
    tables = Tables(spark, data)
    readable_rows = parse_unit_lists(tables["unit_lists"]).filter(
        col("ok") & col("model_name").isNotNull()
    )
    candidate_aliases = readable_rows.select(
        *UNIT_DAY_KEY, col("model_name").alias("alias_name")
    ).distinct()
    matches = tables.with_model(
        candidate_aliases.join(
            tables.results_on(tables["unit_lists"]), list(UNIT_DAY_KEY)
        )
    )
    existing_aliases = tables["model_aliases"].withColumnRenamed(
        "canonical_name", "listed_name"
    )
    return (
        matches.groupBy("alias_name", "model_name")
        .agg(count("*").alias("votes"))
        .groupBy("alias_name")
        .agg(
            min_by("model_name", struct(-col("votes"), "model_name")).alias(
                "suggested_name"
            ),
            F.max("votes").alias("n_matches"),
            (F.max("votes") / F.sum("votes")).alias("match_share"),
        )
        .filter(col("suggested_name") != col("alias_name"))
        .join(existing_aliases, "alias_name", "left")
    )
