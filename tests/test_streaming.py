"""Check that streaming jobs produce the same tables regardless of arrival order or batch failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hallscope import Tables, streaming
from hallscope.session import MAX_BATCH_BYTES
from hallscope.streaming import runner
from tests.helpers import (
    assert_matches_definition,
    make_csv_body,
    collect_sorted_tuples,
)

UPSERT_JOBS = [
    streaming.stream_rate_refresh,
    streaming.stream_unit_last_seven,
    streaming.stream_hall_coverage,
    streaming.stream_page_harvest,
]


def fail_after_second_call(monkeypatch, target, method_name: str) -> None:
    """Simulate a stream failure after the second batch is written but before its checkpoint is committed."""
    original, calls = getattr(target, method_name), []

    def flaky_method(*args):
        calls.append(original(*args))
        if len(calls) == 2:
            raise OSError("lost contact")

    monkeypatch.setattr(target, method_name, flaky_method)


@pytest.mark.parametrize("job", [*UPSERT_JOBS, streaming.stream_high_setting_alerts])
def test_output_is_independent_of_arrival_order(spark, awkward_data, monkeypatch, job):
    original_wave_no = runner.wave_no
    monkeypatch.setattr(
        runner,
        "wave_no",
        lambda df, arrival_col, n_batches: original_wave_no(
            df, F.hash(arrival_col), n_batches
        ),
    )
    assert_matches_definition(
        job(spark, awkward_data, n_waves=4), job.__name__, awkward_data
    )


def test_replay_does_not_duplicate_alerts(spark, awkward_data, tmp_path):
    job = streaming.stream_high_setting_alerts
    first_run, second_run = (
        collect_sorted_tuples(job(spark, awkward_data, out_dir=tmp_path))
        for _ in range(2)
    )
    assert first_run and first_run == second_run
    assert (
        len(list(tmp_path.glob("alerts/progress/commits/[0-9]*")))
        >= runner.NUM_REPLAY_BATCHES
    )


def test_drop_folder_ingests_csv_files_incrementally(spark, awkward_data, tmp_path):
    (tmp_path / "in").mkdir()
    for expected_count, file_name in enumerate(
        ["南県_ＧＡＭＭＡ_2026-03-22.csv", "南県_ＧＡＭＭＡ_2020-01-01.csv"], 1
    ):
        Path(tmp_path, "in", file_name).write_bytes(
            make_csv_body("other,1,5,5,5,5").encode()
        )
        loaded_df = streaming.stream_load_drop_folder(
            spark, awkward_data, out_dir=tmp_path, drop_dir=tmp_path / "in"
        )
        assert loaded_df.count() == expected_count


def test_backlog_is_processed_in_bounded_batches(
    spark, setting, awkward_data, tmp_path
):
    setting(MAX_BATCH_BYTES, 1)
    Tables(spark, awkward_data)["results"].repartition(3).write.parquet(
        f"{tmp_path}/backlog"
    )
    rates_df = streaming.stream_rate_refresh(
        spark, awkward_data, out_dir=tmp_path, source_dir=tmp_path / "backlog"
    )
    assert_matches_definition(rates_df, "stream_rate_refresh", awkward_data)
    assert len(list(tmp_path.glob("live_rates/progress/commits/[0-9]*"))) == 3
