"""Compare the distributed operators with brute-force reference implementations."""

import json
import random

import pytest

from hallscope.operators.areas import (
    OTHER_AREA,
    assign_seat_areas,
    build_seat_lookup_keys,
)
from hallscope.operators.grids import aggregate_with_totals
from hallscope.operators.hall_search import resolve_halls
from hallscope.operators.keys import with_surrogate_keys
from hallscope.operators.overlaps import with_earlier_overlaps
from hallscope.operators.ranking import nulls_last, with_ranks
from hallscope.schemas import SCHEMAS
from hallscope.session import MAX_GROUP_ROWS
from hallscope.sources.floor_plans import FALLBACK_PLAN, parse_rules
from tests.helpers import parse_date, make_df, with_row_ids, collect_sorted_tuples

EXTREME_INTEGERS = [-(2**63), -(2**63) + 1, -(2**40), 2**31, 2**63 - 2, 2**63 - 1]


def make_random_rules(rng: random.Random, count: int) -> list[dict]:
    starts = [rng.randrange(-70, 70) for _ in range(count)]
    narrow_ranges = [(start, start + rng.randrange(-2, 12)) for start in starts]
    extreme_ranges = [(50, 2**63 - 2), (-(2**63) + 1, -60), (2**63 - 1, 2**63 - 1)]
    return [
        {"area": f"r{n}", "start": start, "end": end}
        for n, (start, end) in enumerate(narrow_ranges + extreme_ranges, 1)
    ]


@pytest.mark.parametrize(
    "max_rows",
    [3, 100, 10**6],
    ids=["all groups split", "one group split", "none split"],
)
def test_ranks_match_brute_force(spark, setting, max_rows):
    setting(MAX_GROUP_ROWS, max_rows)
    rng = random.Random(2)
    values = [None, 0, 0, 0, *range(-20, 20), *EXTREME_INTEGERS]
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice(values), unit)
        for unit in range(-150, 150)
    ]
    input_df = make_df(spark, rows, "hall BIGINT, value BIGINT, unit BIGINT")
    ranked_df = with_ranks(input_df, ["hall"], tied=["value"], place=["value", "unit"])

    def expected_rank(row, n_keys):
        group_rows = [
            other for other in rows if other[0] == row[0] and other[1] is not None
        ]
        return (
            None
            if row[1] is None
            else 1 + sum(other[:n_keys] < row[:n_keys] for other in group_rows)
        )

    assert collect_sorted_tuples(ranked_df, "unit", "tied", "place") == [
        (row[2], expected_rank(row, 2), expected_rank(row, 3)) for row in rows
    ]


@pytest.mark.parametrize("max_rows", [3, 10**6], ids=["split", "whole"])
def test_ranks_by_string_column_with_nulls_last(spark, setting, max_rows):
    setting(MAX_GROUP_ROWS, max_rows)
    sorted_rows = [
        ("", 1),
        ("Z", 2),
        ("Z", None),
        ("a", 1),
        ("ｚ", 1),
        ("𠮷", 1),
        (None, 5),
        (None, None),
    ]
    input_df = make_df(
        spark,
        [(1, *row) for row in reversed(sorted_rows)],
        "hall BIGINT, area STRING, unit BIGINT",
    )
    ranked_df = with_ranks(input_df, ["hall"], line_no=nulls_last("area", "unit"))
    assert collect_sorted_tuples(ranked_df, "line_no", "area", "unit") == with_row_ids(
        sorted_rows
    )


def test_range_join_matches_exact_seats_for_all_range_widths(spark):
    rng = random.Random(8)
    ranges = [
        sorted(rng.randrange(-(2**bits), 2**bits) for _ in range(2))
        for bits in range(1, 63)
    ]
    ranges += [
        (low, high)
        for low in (0, 1, 255, 256)
        for high in (510, 511, 512, 65534, 65535, 65536)
    ]
    seats = {
        (hall, unit)
        for hall, (start, end) in enumerate(ranges)
        for offset in (
            -1,
            0,
            *(
                rng.randrange(2**bits)
                for bits in range(1, (end - start).bit_length() + 1)
            ),
        )
        for unit in (start + offset, end - offset)
    }
    floor_plans = [
        json.dumps([{"area": "in", "start": start, "end": end}])
        for start, end in ranges
    ]
    assigned_df = assign_seat_areas(
        make_df(spark, seats, "hall_id BIGINT, unit_no BIGINT"),
        make_df(
            spark,
            [(hall, str(hall), 1) for hall in range(len(ranges))],
            SCHEMAS["halls"],
        ),
        make_df(
            spark,
            [(f"{hall}_area_map.json", plan) for hall, plan in enumerate(floor_plans)],
            SCHEMAS["area_maps"],
        ),
    )
    seats_in_range = [
        (hall, unit)
        for hall, unit in seats
        if ranges[hall][0] <= unit <= ranges[hall][1]
    ]
    assert collect_sorted_tuples(
        assigned_df.filter("area = 'in'"), "hall_id", "unit_no"
    ) == sorted(seats_in_range)


def test_seat_area_uses_first_matching_rule(spark):
    catch_all_rule = {"area": "all", "start": -(2**63), "end": 2**63 - 1}
    floor_plans = {
        "a": make_random_rules(random.Random(3), 25),
        "b": [catch_all_rule],
        "c": None,
    }
    files = [
        (f"{name}_area_map.json", json.dumps(rules))
        for name, rules in floor_plans.items()
        if rules
    ]
    units = [*range(-80, 80), *EXTREME_INTEGERS]
    assigned_df = assign_seat_areas(
        make_df(
            spark,
            [(hall, unit) for hall in (1, 2, 3, 4) for unit in units],
            "hall_id BIGINT, unit_no BIGINT",
        ),
        make_df(
            spark, with_row_ids((name, 1) for name in floor_plans), SCHEMAS["halls"]
        ),
        make_df(spark, files, SCHEMAS["area_maps"]),
    )

    def expected_area(rules, unit):
        return next(
            (
                rule["area"]
                for rule in rules or []
                if rule["start"] <= unit <= rule["end"]
            ),
            OTHER_AREA,
        )

    expected = [
        (hall, unit, expected_area(rules, unit))
        for hall, rules in enumerate(floor_plans.values(), 1)
        for unit in units
    ]
    assert collect_sorted_tuples(assigned_df, "hall_id", "unit_no", "area") == sorted(
        expected
    )
    assert set(
        collect_sorted_tuples(assigned_df.filter("hall_id = 3"), "map_file", "rule_pos")
    ) == {(None, None)}


def test_fallback_plan_join_keys_are_salted(spark):
    input_dfs = (
        make_df(
            spark,
            [(hall, unit) for hall in range(40) for unit in (1, 5000)],
            "hall_id BIGINT, unit_no BIGINT",
        ),
        make_df(spark, [(hall, str(hall), 1) for hall in range(40)], SCHEMAS["halls"]),
        make_df(
            spark,
            [(FALLBACK_PLAN, '[{"area": "a", "start": 1, "end": 999}]')],
            SCHEMAS["area_maps"],
        ),
    )
    rows_per_key = [
        row[-1]
        for row in build_seat_lookup_keys(*input_dfs)
        .groupBy("map_file", "copy", "bits", "block")
        .count()
        .collect()
    ]
    assert sum(rows_per_key) == 80 and max(rows_per_key) < 20
    assert set(
        collect_sorted_tuples(assign_seat_areas(*input_dfs), "unit_no", "area")
    ) == {(1, "a"), (5000, OTHER_AREA)}


def test_earlier_overlap_counts_match_brute_force(spark):
    rules = make_random_rules(random.Random(4), 300)
    valid_ranges = [
        (n, rule["start"], rule["end"])
        for n, rule in enumerate(rules, 1)
        if rule["start"] <= rule["end"]
    ]
    overlap_counts = {
        n: sum(m < n and low <= end and start <= high for m, low, high in valid_ranges)
        for n, start, end in valid_ranges
    }
    overlaps_df = with_earlier_overlaps(
        parse_rules(make_df(spark, [("plan", json.dumps(rules))], SCHEMAS["area_maps"]))
    )
    expected = [(n, overlap_counts.get(n, 0)) for n in range(1, len(rules) + 1)]
    assert (
        collect_sorted_tuples(overlaps_df, "rule_pos", "n_earlier_overlaps") == expected
    )


def test_substring_search_matches_brute_force(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("aAb%_𠮷Ｘｘ", k=rng.randrange(9))) for _ in range(60)]
    search_terms = [
        "".join(rng.choices("aAb%_𠮷Ｘｘ", k=rng.randrange(5))) for _ in range(80)
    ]
    resolved_df = resolve_halls(
        make_df(
            spark,
            with_row_ids((None, term, 1, 1, None) for term in search_terms),
            SCHEMAS["hall_worklist"],
        ),
        make_df(spark, with_row_ids((name, 1) for name in names), SCHEMAS["halls"]),
        make_df(spark, [(1, "北県")], SCHEMAS["prefectures"]),
    )
    matches = [
        [
            hall
            for hall, name in enumerate(names, 1)
            if term.replace("A", "a") in name.replace("A", "a")
        ]
        for term in search_terms
    ]
    expected = with_row_ids((len(ids), min(ids, default=None)) for ids in matches)
    assert (
        collect_sorted_tuples(resolved_df, "entry_id", "n_matches", "hall_id")
        == expected
    )


def test_group_named_total_does_not_collide_with_grand_total(spark):
    schema = "hall_id BIGINT, area STRING, day BIGINT, game BIGINT, medals BIGINT"
    input_df = make_df(spark, [(1, "total", 1, 10, None), (1, "x", 1, 5, 2)], schema)
    totals_df = aggregate_with_totals(input_df, ["area"], "day").filter("day IS NULL")
    assert collect_sorted_tuples(totals_df, "area", "game", "medals") == [
        ("total", 10, 0),
        ("x", 5, 2),
        (None, 15, 2),
    ]


def test_surrogate_keys_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_tuples(
            with_surrogate_keys(
                spark.range(0, 5000, 1, n_partitions), "new", ["id"], 100, 4
            )
        )
        for n_partitions in (1, 7)
    )
    keys = {key for _, key in single_partition}
    assert single_partition == multi_partition
    assert len(keys) == 5000 and min(keys) > 100 and max(keys) < 5600
