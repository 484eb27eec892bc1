"""Helpers for building test data and comparing results."""

import csv
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hallscope.definitions import build_sql_definition
from hallscope.schemas import SCHEMAS

HEADER = "model_name,unit_no,game,medals,BB,RB"
PAGE_HEADERS = ["機種名", "台番号", "G数", "差枚", "BB", "RB"]
MODEL = "ポポランA"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    columns = {
        name: pa.array([row[n] for row in rows], _ARROW_TYPES[data_type])
        for n, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(list(rows), schema))


def evaluate(spark, column, values, data_type: str = "STRING") -> list:
    """Evaluate a column expression for each of ``values``, supplied as input column ``x``."""
    return [
        row[0]
        for row in make_df(spark, [(value,) for value in values], f"x {data_type}")
        .select(column)
        .collect()
    ]


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for a default prefecture, hall and model."""
    rows_by_table = {
        "prefectures": [(1, "北県")],
        "halls": [(1, "一号店", 1)],
        "models": [(1, MODEL)],
        **tables,
    }
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def with_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def make_timestamp(hours: float) -> datetime:
    return datetime(2026, 3, 22, tzinfo=UTC) + timedelta(hours=hours)


def make_csv_body(*lines: str, header: str = HEADER) -> str:
    return "\ufeff" + "\r\n".join([header, *lines, ""])


def make_page_html(title: str, rows, headers=PAGE_HEADERS) -> str:
    header_html = "".join(f'<th class="sorting">{header}</th>' for header in headers)
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    )
    return (
        f"<html><head><title>{title} データまとめ | site</title><script>var a = '<tr><td>1</td></tr>';</script></head>"
        "<body><table><tr><td>before</td></tr></table>"
        f'<div id="all_data_table_wrapper"><div><div><table><tr>{header_html}</tr></table></div>\n'
        f"<div><table><tr><th></th></tr>{rows_html}</table></div></div></div>"
        "<table><tr><td>after</td></tr></table></body></html>"
    )


def make_spec_body(settings=range(1, 7), constants: bool = True) -> str:
    rates_by_setting = {
        str(n): {
            "BB_RATE": f"1/{280 - 7 * n}.5",
            "RB_RATE": f"1/{470 - 36 * n}",
            "TOTAL_RATE": f"1/{177 - 9 * n}.25",
            "GRAPE_RATE": f"1/{6.2 - 0.07 * n:.2f}",
            "MACHINE_RATE": f"{95 + 2 * n}.5%",
        }
        for n in settings
    }
    payouts = {
        "bb": 240.5,
        "rb": 96,
        "replay": 0.41,
        "cherryOff": 0.06,
        "cherryOn": 0.04,
    }
    return json.dumps(
        {**rates_by_setting, "grape_contents": payouts}
        if constants
        else rates_by_setting
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run the statement in DuckDB, single-threaded because some joins fail intermittently with multiple threads."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=tolerance, abs=1e-14)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, build_sql_definition(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def read_sheet(out_dir, sheet: str, hall_id: int = 1) -> list[list[str]]:
    """Return the rows of a hall's sheet, or an empty list if the sheet does not exist."""
    path = Path(out_dir, "workbooks", f"hall_id={hall_id}", f"{sheet}.csv")
    return (
        list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
        if path.exists()
        else []
    )
