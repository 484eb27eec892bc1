"""Resolve hall names by exact or substring match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from hallscope.functions.text import fold_ascii_case


def _match_aggregates() -> list:
    return [
        count("*").alias("n_matches"),
        F.min(struct("hall_id", "hall_name")).alias("found"),
    ]


def _search_fragments(fragments: DataFrame, halls: DataFrame) -> DataFrame:
    """For each distinct ``fragment``, aggregate the halls whose case-folded name contains it.

    Testing every fragment against every hall would need a cross join. Instead, each name is exploded
    into substrings of only the lengths being searched for, which are matched with an equi-join.
    """
    distinct_fragments = fragments.select("fragment").distinct()
    lengths = distinct_fragments.select(F.length("fragment").alias("length")).distinct()
    name = col("folded_name")
    length = col("length")
    starts = sequence(lit(1), F.length(name) - length + 1)
    substrings = array_distinct(
        transform(starts, lambda start: name.substr(start, length))
    )
    return (
        halls.withColumn("folded_name", fold_ascii_case("hall_name"))
        .withColumn("length", explode(sequence(lit(0), F.length(name))))
        .join(lengths, "length", "left_semi")
        .withColumn("fragment", explode(substrings))
        .join(distinct_fragments, "fragment", "left_semi")
        .groupBy("fragment")
        .agg(*_match_aggregates())
    )


def resolve_halls(
    entries: DataFrame, halls: DataFrame, prefectures: DataFrame
) -> DataFrame:
    """Add ``match_kind``, ``n_matches``, ``hall_id`` and ``resolved_name`` to each entry.

    An entry with a ``prefecture_name`` must match exactly. Otherwise its ``hall_name`` is matched as a
    substring, ignoring ASCII case. If several halls match, the lowest id is chosen. If none match,
    ``resolved_name`` falls back to the entry's ``hall_name``.
    """
    has_prefecture = coalesce("prefecture_name", lit("")) != ""
    join_keys = ["prefecture_name", "hall_name"]
    hall_lookup = (
        halls.join(prefectures, "prefecture_id")
        .groupBy(*join_keys)
        .agg(*_match_aggregates())
    )
    exact_results = entries.filter(has_prefecture).join(hall_lookup, join_keys, "left")

    fragment_entries = entries.filter(~has_prefecture).withColumn(
        "fragment", fold_ascii_case("hall_name")
    )
    fragment_results = fragment_entries.join(
        _search_fragments(fragment_entries, halls), "fragment", "left"
    ).drop("fragment")

    return exact_results.unionByName(fragment_results).select(
        *entries.columns,
        when(has_prefecture, "exact").otherwise("fragment").alias("match_kind"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
        "found.hall_id",
        coalesce("found.hall_name", "hall_name").alias("resolved_name"),
    )
