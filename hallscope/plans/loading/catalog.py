"""Create the store and maintain its hall and model dimension tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from hallscope.functions.rates import sum_columns
from hallscope.operators.aliases import apply_aliases
from hallscope.operators.deliveries import good_records
from hallscope.operators.skew import ensure_min_partitions
from hallscope.schemas import STORE_TABLES
from hallscope.session import run_concurrently
from hallscope.sinks.exports import quarantine
from hallscope.sinks.store import Store
from hallscope.sources.daily_files import with_name_parts, with_records
from hallscope.sources.tables import TableSource, Tables
from hallscope.storage import materialize, resolve_output_folder


def store_create(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Create the store and migrate existing tables into it, then repeat the migration to verify it is complete.

    Returns the number of rows each pass added to each table, counted from the written tables.
    """
    source_tables = Tables(spark, data)
    store = Store(spark, resolve_output_folder(spark, out_dir))

    def migrate(name: str) -> DataFrame:
        row_counts = [store[name].count()]
        for _ in range(2):
            store.create(name)
            store.insert(name, source_tables[name])
            row_counts.append(store[name].count())
        return store[name].agg(
            lit(name).alias("table_name"),
            lit(row_counts[1] - row_counts[0]).cast("bigint").alias("first_added"),
            lit(row_counts[2] - row_counts[1]).cast("bigint").alias("second_added"),
            count("*").alias("stored_rows"),
            F.max(STORE_TABLES[name].id_column).alias("max_id"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(migrate, name) for name in STORE_TABLES)),
    )


def register_halls(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Add the worklist's halls to the store and return the status of each entry.

    Entries with an unknown prefecture are rejected and written to ``quarantine/worklist``.
    """
    store = Store(spark, resolve_output_folder(spark, out_dir), data)
    hall_key = ["hall_name", "prefecture_id"]

    def get_hall_ids(id_alias: str) -> DataFrame:
        return store["halls"].groupBy(*hall_key).agg(F.min("hall_id").alias(id_alias))

    prefecture_ids = (
        store["prefectures"]
        .groupBy("prefecture_name")
        .agg(F.min("prefecture_id").alias("prefecture_id"))
    )
    entries = materialize(
        store["hall_worklist"]
        .select("entry_id", "prefecture_name", "hall_name")
        .join(prefecture_ids, "prefecture_name", "left")
        .join(get_hall_ids("existing_hall_id"), hall_key, "left")
    )
    is_rejected = col("prefecture_id").isNull()
    reason = lit("no_prefecture").alias("reason")
    rejected_entries = entries.filter(is_rejected).select(
        "entry_id", "prefecture_name", "hall_name", reason
    )
    run_concurrently(
        spark,
        lambda: store.register("halls", entries),
        lambda: quarantine(rejected_entries, store.root, "worklist", ["entry_id"]),
    )
    status = (
        when(is_rejected, "no_prefecture")
        .when(col("existing_hall_id").isNotNull(), "existing")
        .when(col("entry_id") == col("first_entry_id"), "added")
        .otherwise("repeat")
    )
    return (
        entries.join(
            entries.groupBy(*hall_key).agg(F.min("entry_id").alias("first_entry_id")),
            hall_key,
            "left",
        )
        .join(get_hall_ids("hall_id"), hall_key, "left")
        .select(
            "entry_id", *hall_key, status.alias("status"), "existing_hall_id", "hall_id"
        )
    )


def register_models(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Add the model names found in delivered files to the store, preserving existing ids and assigning new ones.

    Names are matched exactly, without applying aliases. Returns every model after registration, with the
    number of valid records that reference it.
    """
    store = Store(spark, resolve_output_folder(spark, out_dir), data)
    valid_records = good_records(
        with_records(with_name_parts(ensure_min_partitions(store["drop_files"])))
    )
    model_names = materialize(
        valid_records.groupBy("model_name")
        .agg(count("*").alias("n_records"))
        .join(
            store.model_directory().withColumnRenamed("model_id", "given_model_id"),
            "model_name",
            "full",
        )
    )
    store.register("models", model_names)
    return model_names.join(store.model_directory(), "model_name").select(
        "model_name",
        col("given_model_id").isNull().alias("is_new"),
        "given_model_id",
        zeroifnull("n_records").alias("n_records"),
        "model_id",
    )


def merge_model_aliases(
    spark: SparkSession, data: TableSource, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the store so that every result references the canonical name of its model.

    Result ids and counters are unchanged. Returns merge statistics for each canonical model.
    """
    source_tables = Tables(spark, data)
    store = Store(spark, resolve_output_folder(spark, out_dir))
    run_concurrently(
        spark,
        *(
            partial(store.fill, name, source_tables[name])
            for name in ("prefectures", "halls", "models")
        ),
    )
    resolved_models = apply_aliases(
        source_tables["models"], source_tables["model_aliases"], into="target_name"
    )
    store.register(
        "models", resolved_models.select(col("target_name").alias("model_name"))
    )

    is_alias = col("model_name") != col("target_name")
    model_mapping = materialize(
        resolved_models.join(
            store.model_directory().toDF("target_name", "target_id"), "target_name"
        )
        .join(
            source_tables.model_directory().toDF("target_name", "given_id"),
            "target_name",
            "left",
        )
        .select(
            "model_id",
            "model_name",
            "target_name",
            "target_id",
            col("given_id").isNull().alias("is_new"),
        )
    )
    canonical_id = when(is_alias, col("target_id")).otherwise(col("model_id"))
    store.fill(
        "results",
        source_tables["results"]
        .join(model_mapping, "model_id", "left")
        .withColumn("model_id", canonical_id),
    )
    return (
        source_tables["results"]
        .groupBy("model_id", "hall_id")
        .agg(count("*").alias("n_results"))
        .join(model_mapping, "model_id")
        .groupBy("target_name")
        .agg(
            *sum_columns("n_results"),
            F.sum(when(is_alias, col("n_results")).otherwise(0)).alias("n_moved"),
            count_distinct("model_name").alias("n_spellings"),
            count_distinct("hall_id").alias("n_halls"),
            bool_or("is_new").alias("is_new"),
        )
    )
