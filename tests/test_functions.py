"""Tests for column expressions, validated against plain Python. All malformed input is synthetic."""

import csv
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, to_json, trim

from hallscope.functions import csv_text, dates, distributions, html_text, rates, text
from tests.helpers import parse_date, evaluate, make_df

COUNTERS_SCHEMA = "game BIGINT, medals BIGINT, bb BIGINT, rb BIGINT"


def compute_rates(spark, rows, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in make_df(spark, rows, COUNTERS_SCHEMA).select(*columns).collect()
    ]


def test_rates_match_known_values(spark):
    rows = [(13384, 3500, 59, 57), (15445, 3200, 73, 50)]
    assert compute_rates(spark, rows, *rates.rate_columns().values()) == [
        (1.087, 234.8, 115.4),
        (1.069, 308.9, 125.6),
    ]


def test_undefined_rates_are_null_and_large_counters_do_not_overflow(spark):
    rows = [(0, 5, 0, 0), (None, 5, 1, 1), (2**63 - 1, 0, 2**63 - 1, 2**63 - 1)]
    assert compute_rates(spark, rows, *rates.rate_columns().values()) == [
        (None,) * 3,
        (None,) * 3,
        (1.0, 1.0, 0.5),
    ]


def test_ties_round_to_even(spark):
    rounded = evaluate(
        spark, rates.round_half_even(col("x"), 1), [0.25, 0.75, -0.25, 0.26], "DOUBLE"
    )
    assert rounded == [0.2, 0.8, -0.2, 0.3]


def test_is_hit_uses_rounded_rate(spark):
    rows = [(10000, 1486, 0, 0), (10000, 1484, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0)]
    assert compute_rates(spark, rows, rates.is_hit()) == [
        (True,),
        (False,),
        (True,),
        (False,),
    ]


@pytest.mark.parametrize(
    ("period", "start", "end"),
    [
        (dates.rate_period, "2023-07-31", "2023-12-31"),
        (dates.sheet_period, "2023-07-31", "2024-01-31"),
        (dates.half_year_period, "2023-07-01", "2024-01-31"),
        (dates.long_run_period, "2015-09-01", "2024-01-31"),
        (dates.history_period, "2023-12-24", "2024-01-31"),
        (
            lambda run_date: dates.history_period(run_date, 2),
            "2023-10-23",
            "2024-01-31",
        ),
        (dates.predict_period, "2023-11-25", "2024-01-31"),
        (dates.two_month_period, "2023-12-01", "2024-01-31"),
    ],
)
def test_periods_handle_year_boundary(spark, period, start, end):
    assert tuple(spark.range(1).select(*period(parse_date("2024-01-31"))).first()) == (
        parse_date(start),
        parse_date(end),
    )


def test_to_integer_parses_strictly(spark):
    texts = [
        "+5",
        "-007",
        str(-(2**63)),
        str(2**63),
        "1.0",
        "1e3",
        " 1",
        "1\n",
        "１",
        "",
        None,
    ]
    assert evaluate(spark, text.to_integer("x"), texts) == [
        5,
        -7,
        -(2**63),
        *[None] * 8,
    ]


def test_parse_json_strict_requires_single_complete_value(spark):
    json_strings = [" [1] ", "[1] x", "[1]]", "[1],[2]", "[1,]", "[1", "['a']", ""]
    assert evaluate(spark, to_json(text.parse_json_strict("x")), json_strings) == [
        "[1]",
        *[None] * 7,
    ]


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('ab,,"" 円', k=rng.randrange(1, 14))) for _ in range(2000)
    ]
    assert evaluate(spark, csv_text.split_fields(col("x")), lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_field_round_trips_arbitrary_text(spark):
    texts = ["plain", " a ", 'say "hi", twice', '"', "#1", "𠮷", "", "a\tb\rc\x01"]
    round_trip = csv_text.split_fields(csv_text.text_field(col("x")))
    assert evaluate(spark, round_trip, texts) == [[value] for value in texts]


def test_visible_text_strips_tags_before_decoding_entities(spark):
    cells = [
        "<b> a&lt;b&gt; </b>\n",
        "&amp;lt;",
        "&nbsp;&#x20BB7;&#39;&apos;　",
        "1 < 2",
        "&#99999999; &nosuch;",
    ]
    expected = ["a<b>", "&lt;", "𠮷''", "1 < 2", "&#99999999; &nosuch;"]
    assert evaluate(spark, html_text.visible_text(col("x")), cells) == expected


def test_element_content_ends_at_matching_closing_tag(spark):
    expected_by_html = {
        '<div><div id="t"><div>a</div><DIV>b</DIV>c</div>d</div>': "<div>a</div><DIV>b</DIV>c",
        "<section class='x' id='t' hidden><div>a</div></section><section>b</section>": "<div>a</div>",
        '<p id="t2">a</p><p data-id="t">b</p><p id=t>c</p>': "c",
        '<div id="t"><div>never closed': "<div>never closed",
        "<div>none</div>": "",
    }
    assert evaluate(
        spark, trim(html_text.extract_element_content(col("x"), "t")), expected_by_html
    ) == list(expected_by_html.values())


def test_table_parsing_allows_missing_end_tags_and_ignores_scripts(spark):
    html = "<table><tr><th>h<!-- <td>no</td> --><TR class=a><td>1<td><script>'<tr>'</script>2</table>"
    assert evaluate(
        spark, html_text.extract_table_rows(html_text.strip_non_markup("x")), [html]
    ) == [[["h"], ["1", "2"]]]


def test_log_factorial(spark):
    counts = [*range(300), 10**4, 10**9]
    expected = [pytest.approx(math.lgamma(count + 1), rel=1e-14) for count in counts]
    assert evaluate(
        spark, distributions.log_factorial(col("x")), [*counts, -1], "BIGINT"
    ) == [*expected, None]


@pytest.mark.parametrize("trials", [1, 7, 200, 5000])
def test_binomial_pmf_matches_exact_values(spark, trials):
    probability = Fraction(1, 16)
    counts = list(range(0, trials + 1, 1 + trials // 300))
    expected = [
        float(math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k))
        for k in counts
    ]
    column = distributions.binomial_pmf(col("x"), lit(trials), lit(float(probability)))
    actual = evaluate(spark, column, [-1, *counts, trials + 1], "BIGINT")
    assert actual == pytest.approx([0, *expected, 0], rel=1e-11, abs=1e-300)
