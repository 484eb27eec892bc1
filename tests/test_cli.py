"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from hallscope.cli import JOBS, build_parser, main
from tests.helpers import (
    MODEL,
    make_csv_body,
    parse_date,
    make_page_html,
    read_sheet,
    collect_sorted_tuples,
)


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_extract_filters_by_hall_period_and_model(spark, awkward_data, tmp_path):
    options = [
        "--hall",
        "ALPHA",
        "--period",
        "2026-03-01",
        "2026-03-02",
        "--family",
        "Oth",
    ]
    main(
        [
            "worklist_extract",
            "--data",
            awkward_data,
            *options,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    saved_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"),
        "row_pos",
        "hall_id",
        "model_name",
        "play_date",
    )
    assert saved_rows == [
        (1, 1, "other", parse_date("2026-03-02")),
        (2, 1, "other", parse_date("2026-03-01")),
    ]


def test_store_bootstrap_loads_rows_and_writes_sheets_idempotently(spark, tmp_path):
    files = {
        "lists/prefectures.csv": "\ufeffprefecture_name\r\n北県\r\n北県\r\n南県\r\n",
        "lists/hall_worklist.csv": 'hall_name,prefecture_name\n一号店,北県\n"二, 号店",南県\n三号店,西県\n',
        "lists/model_aliases.csv": f"alias_name,canonical_name\nalias,{MODEL}\n",
        "drop/北県_一号店_2026-03-09.csv": make_csv_body(f"{MODEL},1,100,30,0,0"),
        "drop/西県_三号店_2026-03-09.csv": make_csv_body(f"{MODEL},1,100,30,0,0"),
        "pages/北県/saved.html": make_page_html(
            "2026/03/09 一号店", [["alias", unit, 200, -6, 0, 0] for unit in (1, 2)]
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    folders = {
        "--lists-dir": "lists",
        "--drop-dir": "drop",
        "--saved-pages": "pages",
        "--out-dir": "store",
    }
    options = [
        "--run-date=2026-03-24",
        *(f"{flag}={tmp_path / folder}" for flag, folder in folders.items()),
    ]
    for run in ("first", "second"):
        main(["store_bootstrap", *options, "--save", f"{tmp_path}/{run}"])
    first_df, second_df = (
        spark.read.parquet(f"{tmp_path}/{run}") for run in ("first", "second")
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    assert collect_sorted_tuples(first_df.drop("hall_id")) == [
        (
            "北県",
            "一号店",
            2,
            1,
            1,
            1,
            parse_date("2026-03-09"),
            parse_date("2026-03-09"),
            300,
            24,
        ),
        ("南県", "二, 号店", 0, 0, 0, 0, None, None, 0, 0),
    ]
    assert read_sheet(
        tmp_path / "store", "DAY9", collect_sorted_tuples(first_df)[0][2]
    )[-1][:4] == ["total", "total", "300", "24"]


def test_error_message_names_missing_input(spark, awkward_data, tmp_path):
    with pytest.raises(FileNotFoundError, match="results.parquet"):
        main(["weekday_rate", "--data", str(tmp_path)])
    with pytest.raises(LookupError, match="nowhere"):
        main(["weekday_rate", "--data", awkward_data, "--hall", "nowhere"])
