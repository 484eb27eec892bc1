"""Read a legacy store from a single SQLite file.

The file must be on a mount shared by all executors and must not be modified during the read. Each
task opens it read-only and runs a primary key range scan over its own ID range.
"""

import sqlite3
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hallscope.schemas import SCHEMAS, STORE_TABLES
from hallscope.session import get_shuffle_partitions

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Store column names mapped to their SQLite names, where the two differ.
DATABASE_COLUMNS = {
    "prefecture_name": "name",
    "hall_name": "name",
    "model_name": "name",
    "play_date": "date",
}

_BATCH_ROWS = 50_000


def _scan_id_ranges(
    uri: str,
    statement: str,
    columns: Sequence[str],
    id_ranges: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        for id_range in (row for batch in id_ranges for row in batch.to_pylist()):
            cursor = connection.execute(statement, id_range)
            while rows := cursor.fetchmany(_BATCH_ROWS):
                yield pa.record_batch(
                    [pa.array(values, pa.string()) for values in zip(*rows)],
                    names=columns,
                )


def _read_table(spark: SparkSession, uri: str, name: str) -> DataFrame:
    """Read a table as strings, since SQLite is dynamically typed, then cast it. Invalid values become null."""
    with closing(sqlite3.connect(uri, uri=True)) as connection:
        min_id, max_id = (
            connection.execute(f"SELECT {agg}(rowid) FROM {name}").fetchone()[0] or 0
            for agg in ("min", "max")
        )
    n_partitions = get_shuffle_partitions(spark)
    step = (max_id - min_id) // n_partitions + 1
    id_ranges = spark.range(min_id, max_id + 1, step, n_partitions).selectExpr(
        "id AS low", f"id + {step - 1} AS high"
    )

    schema = StructType.fromDDL(SCHEMAS[name])
    select_list = ", ".join(
        f"CAST({DATABASE_COLUMNS.get(column, column)} AS TEXT)"
        for column in schema.names
    )
    scan = partial(
        _scan_id_ranges,
        uri,
        f"SELECT {select_list} FROM {name} WHERE rowid BETWEEN :low AND :high",
        schema.names,
    )
    raw_df = id_ranges.mapInArrow(
        scan, ", ".join(f"{column} STRING" for column in schema.names)
    )
    return raw_df.select(
        *(col(field.name).try_cast(field.dataType) for field in schema)
    )


def read_database(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the four SQLite tables with the Parquet store's schemas. Pass them to ``Tables`` as keyword arguments."""
    uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"
    return {name: _read_table(spark, uri, name) for name in STORE_TABLES}
