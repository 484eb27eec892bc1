"""Scalability tests: splitting of large groups, efficient query plans and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from hallscope import plans
from hallscope.functions.dates import rate_period
from hallscope.storage import materialize, get_shared_folder
from tests.helpers import assert_matches_definition


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        plans.rolling_medal_ranks,
        plans.rank_backtest,
        plans.worklist_extract,
        plans.adjacent_high_runs,
        plans.corner_position_rate,
        plans.hall_high_setting_ranking,
    ],
)
def test_results_are_unchanged_when_groups_are_split(
    spark, tiny_tasks, small_data, job
):
    assert_matches_definition(job(spark, small_data), job.__name__, small_data)


@pytest.mark.parametrize(
    "job",
    [
        plans.hall_lookup,
        plans.unit_areas,
        plans.area_rules,
        plans.missing_dates,
        plans.page_identity,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_data, capsys, job
):
    plan = get_explain_output(job(spark, small_data), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [plans.unit_areas, plans.hall_lookup, plans.setting_posterior, plans.store_audit],
)
def test_plan_has_no_forced_broadcast(spark, setting, small_data, capsys, job):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_explain_output(job(spark, small_data), capsys)


def test_scoring_does_not_shuffle(spark, small_data, capsys):
    assert "hashpartitioning" not in get_explain_output(
        plans.setting_posterior(spark, small_data), capsys
    )


def test_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    plan = get_explain_output(plans.missing_dates(spark, small_data), capsys)
    assert "GreaterThanOrEqual(play_date,2025-08-01)" in plan
    assert "ReadSchema: struct<hall_id:bigint,play_date:date>" in plan
    assert "GreaterThanOrEqual(game,5000)" in get_explain_output(
        plans.setting_carryover(spark, small_data), capsys
    )


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(uri.removeprefix("file://")).is_relative_to(shared_dir) for uri in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
