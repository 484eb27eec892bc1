"""Tests for the enriched machine-day export: file contents, shuffle count and compression."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hallscope import plans
from hallscope.operators.skew import join_range_partitioned
from hallscope.session import MAX_GROUP_ROWS
from tests.helpers import (
    assert_matches_definition,
    parse_date,
    with_row_ids,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_shuffles import get_executed_plan, find_shuffles

DAYS = [parse_date(f"2026-03-{day:02d}") for day in range(1, 21)]
SEATS = [(1, unit) for unit in range(1, 41)] + [(2, 1), (3, 7)]
RESULTS = [
    (hall, 1, unit, date, 3000 + hall, 12, 9, 50 * unit)
    for hall, unit in SEATS
    for date in DAYS
]


@pytest.fixture
def data(tmp_path) -> str:
    halls = [(hall, f"hall {hall}", 1) for hall in (1, 2, 3)]
    return write_tables(tmp_path / "data", halls=halls, results=with_row_ids(RESULTS))


def list_exported_files(out_dir: Path) -> list[Path]:
    return list(out_dir.glob("enriched/000001/hall_id=*/part-*"))


@pytest.mark.parametrize(
    ("options", "opener"), [({}, gzip.open), ({"compression": "none"}, open)]
)
def test_exported_files_contain_header_and_returned_rows(
    spark, setting, data, tmp_path, options, opener
):
    setting(MAX_GROUP_ROWS, 100)
    enriched_df = plans.enrich_unit_days(spark, data, out_dir=tmp_path, **options)
    exported_rows = []
    for path in list_exported_files(tmp_path):
        with opener(path, "rt", encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == enriched_df.columns[1:] and len(records) <= 100
        exported_rows += [
            [path.parent.name.removeprefix("hall_id="), *record] for record in records
        ]
    assert sorted(exported_rows) == sorted(
        list(map(str, row)) for row in enriched_df.collect()
    )
    assert_matches_definition(enriched_df, "enrich_unit_days", data)


def test_results_are_shuffled_once_when_seats_are_too_large_to_broadcast(
    spark, setting, data, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    captured_plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, *_, **__: captured_plans.append(get_executed_plan(writer._df)),
    )
    plans.enrich_unit_days(spark, data)
    [plan] = captured_plans
    [shuffle] = find_shuffles(plan)
    assert "five_more" not in plan.partition(shuffle)[2]


def test_range_partitioned_join_matches_inner_join_on_missing_duplicate_and_null_keys(
    spark, tiny_tasks
):
    join_keys = [(1, 1), (1, 1), (1, 2), (2, 1), (3, 1), (None, 1), (1, None)]
    df = spark.createDataFrame(
        [(*key, n) for n, key in enumerate(join_keys)], "a INT, b INT, n INT"
    )
    lookup_rows = [
        (1, 1, "x"),
        (1, 1, "y"),
        (1, 2, None),
        (3, 1, "z"),
        (4, 1, "z"),
        (None, 1, "z"),
        (1, None, "z"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "a INT, b INT, name STRING")
    assert collect_sorted_tuples(
        join_range_partitioned(df, len(join_keys), lookup_df, ("a", "b"))
    ) == collect_sorted_tuples(df.join(lookup_df, ["a", "b"]))


@pytest.mark.parametrize(
    ("options", "suffix"), [({}, ".gz"), ({"compression": "none"}, ".csv")]
)
def test_saved_rows_are_rescored_without_shuffle(
    spark, setting, data, tmp_path, options, suffix
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rescored_df = plans.rescore_saved_csv(spark, data, out_dir=tmp_path, **options)
    assert {path.suffix for path in list_exported_files(tmp_path)} == {suffix}
    assert not find_shuffles(get_executed_plan(rescored_df))
    assert_matches_definition(rescored_df, "rescore_saved_csv", data)
