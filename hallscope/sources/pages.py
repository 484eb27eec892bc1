"""Parse saved HTML result pages into their hall, date and per-unit results."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    exists,
    get,
    lit,
    lpad,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from hallscope.functions import any_null, html_text
from hallscope.functions.csv_text import (
    find_header_positions,
    format_number_field,
    text_field,
)
from hallscope.functions.text import BYTE_ORDER_MARK, regexp_extract_or_null, to_integer
from hallscope.operators.aliases import apply_aliases
from hallscope.operators.columns import with_columns_evaluated_once
from hallscope.operators.keys import first_per_key
from hallscope.sources.daily_files import NUMBER_HEADERS, daily_file_name

TABLE_ELEMENT = "all_data_table_wrapper"

# Column names mapped to their HTML table headers.
MODEL_HEADER = "機種名"
PAGE_HEADERS = {
    "unit_no": "台番号",
    "game": "G数",
    "medals": "差枚",
    "bb": "BB",
    "rb": "RB",
}

_DATE_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2}"
_TITLE_PATTERN = rf"(?s)({_DATE_PATTERN}) (.+?) データまとめ"
_URL_PATTERN = r"/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-(.+)-data/"


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``saved_pages`` table from HTML files stored in one folder per prefecture.

    Each file's modification time is used as ``fetched_at`` and its path as ``url``.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup=True)
        .load(folder)
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("page_id"),
        element_at(split("path", "/"), -2).alias("prefecture_name"),
        col("path").alias("url"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("html"),
    )


def _to_iso_date_string(date_string: Column) -> Column:
    return translate(date_string, "/", "-")


def extract_page_identifiers(pages: DataFrame, site: str) -> DataFrame:
    """Extract each page's date and hall from both its URL and its title."""
    year, month, day, slug = (
        regexp_extract_or_null("url", re.escape(site) + _URL_PATTERN, n)
        for n in (1, 2, 3, 4)
    )
    dash = lit("-")
    with_title = pages.withColumn(
        "title", html_text.title(html_text.strip_non_markup("html"))
    )
    return with_title.withColumn(
        "title", html_text.decode_entities(col("title"))
    ).select(
        "page_id",
        concat(year, dash, lpad(month, 2, "0"), dash, lpad(day, 2, "0")).alias(
            "url_date"
        ),
        upper(translate(slug, "-", "_")).alias("url_hall"),
        _to_iso_date_string(regexp_extract_or_null("title", _DATE_PATTERN, 0)).alias(
            "title_date"
        ),
        regexp_extract_or_null("title", _TITLE_PATTERN, 2).alias("title_hall"),
    )


def _extra_header_positions() -> Column:
    """Return the indexes of the headers that do not map to a known column."""
    known_headers = [MODEL_HEADER, *PAGE_HEADERS.values()]
    return array_compact(
        transform(
            "header", lambda header, index: when(~header.isin(known_headers), index)
        )
    )


def _extra_cells(cells: Column) -> Column:
    return transform("other_positions", lambda index: get(cells, index))


def _parse_unit_row(cells: Column) -> Column:
    """Parse a table row into a unit struct, using the page's header ``positions``."""
    positions = col("positions")

    def parse_number(name: str) -> Column:
        digits = replace(get(cells, positions[name]), lit(","))
        return when(positions[name] < 0, lit(0)).otherwise(to_integer(digits))

    return struct(
        get(cells, positions["model_name"]).alias("model_name"),
        *(parse_number(name).alias(name) for name in PAGE_HEADERS),
        _extra_cells(cells).alias("other_cells"),
    )


def _is_unreadable(unit: Column) -> Column:
    return any_null(*(unit[name] for name in PAGE_HEADERS))


def parse_pages(pages: DataFrame, only_halls: DataFrame | None = None) -> DataFrame:
    """Return one row per page with its ``hall_name``, ``file_name`` and array of ``units``.

    Validation is all-or-nothing per page: ``reason`` is null for an accepted page and holds the
    rejection reason otherwise. Only rejected pages keep their ``html``. Pages whose title names
    a hall outside ``only_halls`` are filtered out before their tables are parsed.
    """
    markup = col("markup")
    hall_key = ["prefecture_name", "hall_name"]
    with_title = with_columns_evaluated_once(
        pages.withColumn("markup", html_text.strip_non_markup("html")),
        title=html_text.title(markup),
    )
    with_title = with_title.withColumn("title", html_text.visible_text(col("title")))
    with_title = with_columns_evaluated_once(
        with_title, hall_name=regexp_extract_or_null("title", _TITLE_PATTERN, 2)
    )
    if only_halls is not None:
        selected_halls = only_halls.select(*hall_key, lit(True).alias("is_wanted"))
        with_title = with_title.join(selected_halls, hall_key, "left").filter(
            "is_wanted OR hall_name IS NULL"
        )
    with_table = with_columns_evaluated_once(
        with_title,
        table=html_text.extract_table_rows(
            html_text.extract_element_content(markup, TABLE_ELEMENT)
        ),
    )
    with_table = with_table.withColumn("header", get("table", 0))
    headers = {"model_name": MODEL_HEADER, **PAGE_HEADERS}
    with_positions = with_columns_evaluated_once(
        with_table,
        positions=find_header_positions("header", headers),
        other_positions=_extra_header_positions(),
    )
    parsed = with_columns_evaluated_once(
        with_positions,
        units=transform(F.slice("table", 3, size("table")), _parse_unit_row),
    )
    reason = (
        when(col("html").isNull(), "fetch_failed")
        .when(col("hall_name").isNull(), "no_title")
        .when(size("units") == 0, "no_data_rows")
        .when(col("positions.model_name") < 0, "no_model_column")
        .when(exists("units", _is_unreadable), "unreadable_number")
    )
    play_date = _to_iso_date_string(regexp_extract_or_null("title", _TITLE_PATTERN, 1))
    return parsed.withColumn("reason", reason).select(
        "page_id",
        "url",
        "fetched_at",
        "prefecture_name",
        "hall_name",
        daily_file_name(col("prefecture_name"), col("hall_name"), play_date).alias(
            "file_name"
        ),
        _extra_cells(col("header")).alias("other_headers"),
        "units",
        "reason",
        when(col("reason").isNotNull(), col("html")).alias("html"),
    )


def filter_accepted_pages(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages that passed validation."""
    return parsed.filter(col("reason").isNull()).drop("reason", "html")


def filter_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with their original columns and a ``reason``."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select(
        "page_id", "prefecture_name", "url", "fetched_at", "reason", "html"
    )


def get_latest_page_versions(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the most recently fetched one for each hall-day."""
    return first_per_key(pages, ["file_name"], [desc("fetched_at"), desc("page_id")])


def explode_page_units(
    pages: DataFrame, model_aliases: DataFrame, *extra_columns: str
) -> DataFrame:
    """Explode parsed pages into one row per unit, resolving model aliases to canonical names."""
    exploded = pages.select(
        "file_name",
        "page_id",
        *extra_columns,
        posexplode("units").alias("index", "unit"),
    )
    row_no = (col("index") + 1).cast("bigint").alias("row_no")
    return apply_aliases(
        exploded.select("file_name", row_no, "page_id", "unit.*", *extra_columns),
        model_aliases,
    )


def to_daily_files(units: DataFrame) -> DataFrame:
    """Serialize each page's units to a ``file_name`` and CSV ``body``. Each group holds only one page's rows."""
    line = concat_ws(
        ",",
        text_field(col("model_name")),
        *(format_number_field(col(name)) for name in NUMBER_HEADERS),
        transform("other_cells", text_field),
    )
    header = concat_ws(
        ",",
        lit(BYTE_ORDER_MARK + ",".join(["model_name", *NUMBER_HEADERS.values()])),
        transform("other_headers", text_field),
    )
    lines = sort_array(collect_list(struct("row_no", line.alias("line"))))["line"]
    return (
        units.groupBy("file_name", "other_headers")
        .agg(lines.alias("lines"))
        .select("file_name", concat_ws("\r\n", header, "lines", lit("")).alias("body"))
    )
