"""Compare the sources' column-expression parsers with Python's standard CSV, HTML and JSON parsers."""

import csv
import json
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from hallscope import plans
from tests.helpers import PAGE_HEADERS, assert_same_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_record(
    header: list[str], fields: list[str], columns: list[str], strip_pattern: str
) -> list:
    """Parse one row into its model name and numeric values. Missing numeric columns default to 0."""
    record = dict(zip(header, fields))
    numbers = (
        (
            parse_int64(re.sub(strip_pattern, "", record.get(name, "")))
            if name in header
            else 0
        )
        for name in columns[1:]
    )
    return [record.get(columns[0]), *numbers]


class ResultPageParser(HTMLParser):
    """Extract the page title and the rows inside the unit table's wrapper element."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.rows = []
        self.depth = 0
        self.inside = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "div" and (self.depth or ("id", "all_data_table_wrapper") in attrs):
            self.depth += 1
        elif tag == "tr" and self.depth:
            self.rows.append([])
        elif tag in ("td", "th") and self.depth:
            self.rows[-1].append("")
            self.inside = tag
        elif tag == "title" and not self.title:
            self.inside = tag

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1
        elif tag == self.inside:
            self.inside = None

    def handle_data(self, data):
        if self.inside == "title":
            self.title += data
        elif self.inside:
            self.rows[-1][-1] += data


def test_saved_pages_match_reference_html_parser(spark, data):
    aliases = {
        row["alias_name"]: row["canonical_name"] for row in table(data, "model_aliases")
    }
    latest_pages = {}
    for saved_page in sorted(
        table(data, "saved_pages"), key=lambda row: (row["fetched_at"], row["page_id"])
    ):
        parser = ResultPageParser(saved_page["html"] or "")
        rows = [[cell.strip() for cell in row] for row in parser.rows]
        records = [
            parse_record(rows[0], cells, PAGE_HEADERS, ",") for cells in rows[2:]
        ]
        title_match = re.search(r"(\d{4}/\d\d/\d\d) (.+?) データまとめ", parser.title)
        if (
            title_match
            and records
            and PAGE_HEADERS[0] in rows[0]
            and all(None not in record[1:] for record in records)
        ):
            latest_pages[
                f"{saved_page['prefecture_name']}_{title_match[2]}_{title_match[1].replace('/', '-')}.csv"
            ] = (saved_page["page_id"], records)
    expected = [
        (file_name, row_no, page_id, aliases.get(model_name, model_name), *numbers)
        for file_name, (page_id, records) in latest_pages.items()
        for row_no, (model_name, *numbers) in enumerate(records, 1)
    ]
    assert_same_rows(plans.harvest_pages(spark, data).collect(), expected)


def test_floor_plans_match_reference_json_parser(spark, data):
    def get_typed_field(rule, name: str, expected_type: type):
        return (
            rule[name]
            if isinstance(rule, dict) and type(rule.get(name)) is expected_type
            else None
        )

    expected = []
    for floor_plan in table(data, "area_maps"):
        try:
            rules = json.loads(floor_plan["body"])
        except ValueError:
            continue
        for position, rule in enumerate(rules if isinstance(rules, list) else [], 1):
            fields = (
                get_typed_field(rule, "area", str),
                get_typed_field(rule, "start", int),
                get_typed_field(rule, "end", int),
            )
            expected.append((floor_plan["file_name"], position, *fields))
    assert_same_rows(
        plans.area_rules(spark, data).drop("valid", "n_earlier_overlaps").collect(),
        expected,
    )
