"""Tests for migrating data from a SQLite database."""

import sqlite3
from contextlib import closing

import pytest

from hallscope import Tables
from hallscope.cli import main
from hallscope.sources.database import read_database
from tests.helpers import MODEL, parse_date, collect_sorted_tuples

TABLES = {
    "prefectures (prefecture_id INTEGER PRIMARY KEY, name)": [(1, "北県")],
    "halls (hall_id INTEGER PRIMARY KEY, name, prefecture_id)": [],
    "models (model_id INTEGER PRIMARY KEY, name)": [(4, MODEL), (5, "𠮷")],
    "results (result_id INTEGER PRIMARY KEY, hall_id, model_id, unit_no, date, game, BB, RB, medals)": [
        *((n**3, 1, 4, n, "2026-03-01", 5000, 20, None, -n) for n in range(1, 40)),
        (10**12, 1, 5, 99, "2026-03-02", "unread", 1, 2, 3),
    ],
}


@pytest.fixture
def database(tmp_path):
    path = tmp_path / "old store #1.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        for table_ddl, rows in TABLES.items():
            placeholders = ", ".join("?" * (table_ddl.count(",") + 1))
            connection.execute(f"CREATE TABLE {table_ddl}")
            connection.executemany(
                f"INSERT INTO {table_ddl.split()[0]} VALUES ({placeholders})", rows
            )
    return path


def test_store_create_imports_database_without_modifying_it(spark, database, tmp_path):
    original_bytes = database.read_bytes()
    main(
        ["store_create", "--database", str(database), "--out-dir", f"{tmp_path}/store"]
    )
    store = Tables(spark, tmp_path / "store")
    assert collect_sorted_tuples(store["results"]) == [
        *(
            (n**3, 1, 4, n, parse_date("2026-03-01"), 5000, 20, None, -n)
            for n in range(1, 40)
        ),
        (10**12, 1, 5, 99, parse_date("2026-03-02"), None, 1, 2, 3),
    ]
    assert collect_sorted_tuples(store["models"]) == [(4, MODEL), (5, "𠮷")]
    assert (
        collect_sorted_tuples(store["prefectures"]) == [(1, "北県")]
        and collect_sorted_tuples(store["halls"]) == []
    )
    assert database.read_bytes() == original_bytes


def test_missing_database_raises_without_creating_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_database(spark, f"{tmp_path}/typo.db")
    assert not list(tmp_path.iterdir())
