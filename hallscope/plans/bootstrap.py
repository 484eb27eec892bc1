"""Bootstrap a new store from manually maintained CSV lists, then run the initial load and reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from hallscope.defaults import MODEL_FAMILY, RUN_DATE
from hallscope.functions.rates import sum_columns
from hallscope.plans.daily import daily_run
from hallscope.plans.loading.catalog import register_halls
from hallscope.schemas import SCHEMAS, STORE_TABLES
from hallscope.session import run_concurrently
from hallscope.sinks.exports import write_csv
from hallscope.sinks.loader import Loader
from hallscope.sinks.store import Store
from hallscope.sources.lists import LIST_COLUMNS, read_list
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import empty_table, exists, resolve_output_folder

# Input tables that the initial run uses if they exist.
_OPTIONAL_INPUTS = ("drop_files", "saved_pages", "area_maps", "model_specs")


def _get_table_or_empty(given: Tables, name: str) -> DataFrame:
    return given[name] if given.parts(name) else empty_table(given.spark, SCHEMAS[name])


def _load_list(given: Tables, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.csv"
    if not exists(given.spark, path):
        write_csv(
            _get_table_or_empty(given, name).hint("rebalance"),
            path,
            byte_order_mark=True,
        )
    return read_list(given.spark, path, name)


def _summarize_store_by_hall(store: Store) -> DataFrame:
    """Return summary statistics of the loaded results for each hall in the store."""
    results = store.loaded_results()
    if (manifest := Loader(store).manifest()) is None:
        results = results.withColumn("harvested", lit(False))
    else:
        results = results.join(
            manifest.select("file_id", "harvested"), "file_id", "left"
        )
    hall_stats = results.groupBy("hall_id").agg(
        count("*").alias("n_results"),
        count_if("harvested").alias("n_from_pages"),
        count_distinct("play_date").alias("n_days"),
        count_distinct("model_id").alias("n_models"),
        F.min("play_date").alias("first_date"),
        F.max("play_date").alias("last_date"),
        *sum_columns("game", "medals"),
    )
    halls = store["halls"].join(store["prefectures"], "prefecture_id")
    return (
        halls.join(hall_stats, "hall_id", "left")
        .select("prefecture_name", "hall_name", *hall_stats.columns)
        .fillna(0)
    )


def store_bootstrap(
    spark: SparkSession,
    data: TableSource,
    *,
    out_dir: str | None = None,
    lists_dir: str | None = None,
    drop_dir: str | None = None,
    run_date: date = RUN_DATE,
    family: str = MODEL_FAMILY,
) -> DataFrame:
    """Create a store in an empty directory from CSV lists, load the available data and write the initial reports.

    ``lists_dir`` (default: ``lists`` under the store root) holds ``prefectures.csv``, ``hall_worklist.csv`` and
    ``model_aliases.csv``. A missing file is created there, seeded from the table of the same name if it exists,
    and is maintained by hand from then on. Halls, models and results in ``data`` are ignored. The job is
    idempotent: a rerun adds nothing and preserves all ids. Returns a load summary for each registered hall.
    """
    source_tables = Tables(spark, data)
    root = resolve_output_folder(spark, out_dir)
    list_dfs = run_concurrently(
        spark,
        *(
            partial(_load_list, source_tables, lists_dir or f"{root}/lists", name)
            for name in LIST_COLUMNS
        ),
    )
    inputs = dict(zip(LIST_COLUMNS, list_dfs)) | {
        name: _get_table_or_empty(source_tables, name) for name in _OPTIONAL_INPUTS
    }
    prefectures = inputs.pop("prefectures")
    store = Store(spark, root, Tables(spark, **inputs))
    run_concurrently(spark, *(partial(store.create, name) for name in STORE_TABLES))
    store.register("prefectures", prefectures)
    register_halls(spark, store, out_dir=root)
    daily_run(
        spark, store, out_dir=root, drop_dir=drop_dir, run_date=run_date, family=family
    )
    return _summarize_store_by_hall(store)
