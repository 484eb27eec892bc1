"""Extract titles and table cells from saved HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    try_reflect,
    when,
)

from hallscope.functions import ColumnOrName
from hallscope.functions.text import strip


def _build_until_tag_pattern(tag: str) -> str:
    """Build a regex matching all text up to the next "<" followed by ``tag``. The lookahead runs only at a "<"."""
    return rf"[^<]*(?:<(?!{tag})[^<]*)*+"


_NON_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b"
    + _build_until_tag_pattern(r"/\1\s*>")
    + "(?:<[^>]*+>)?)"
)
_TITLE_PATTERN = r"(?is)<title\b[^>]*>(.*?)</title\s*>"
_ROW_PATTERN = r"(?i)<tr\b[^>]*>(" + _build_until_tag_pattern(r"/?tr\b") + ")"
_CELL_PATTERN = r"(?i)<t[dh]\b[^>]*>(" + _build_until_tag_pattern(r"/?t[dh]\b") + ")"
_TAG_PATTERN = r"</?[A-Za-z][^>]*>"


def strip_non_markup(html: ColumnOrName) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for tags."""
    return regexp_replace(html, _NON_MARKUP_PATTERN, "")


def title(html: Column) -> Column:
    """Return the raw content of the first title element, or an empty string if there is none."""
    return regexp_extract(html, _TITLE_PATTERN, 1)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character entities using the decoder bundled with Spark."""
    decoded = try_reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        replace(text, lit("&apos;"), lit("'")),
    )
    return coalesce(when(text.contains("&"), decoded), text)


def visible_text(fragment: Column) -> Column:
    """Convert an HTML fragment to plain text by stripping tags, decoding entities and trimming whitespace."""
    untagged = regexp_replace(fragment, _TAG_PATTERN, "")
    text = when(fragment.contains("&"), decode_entities(untagged)).when(
        fragment.contains("<"), untagged
    )
    cleaned = strip(text.otherwise(fragment))
    return when(fragment.rlike(r"\A[0-9,./+-]*+\z"), fragment).otherwise(cleaned)


def extract_element_content(html: Column, element_id: str) -> Column:
    """Return the inner HTML of the first element with the given id, or an empty string if there is none.

    The text after the opening tag is split at the "<" of every subsequent tag with the same name, and
    segments are consumed until the nesting depth returns to zero.
    """
    opening_tag_pattern = (
        rf"""(?s)<(\w++)[^<>]*?\s(?i:id)\s*=\s*(["']?){element_id}\2(?=[\s/>])[^>]*>"""
    )
    tag_name = regexp_extract(html, opening_tag_pattern, 1)
    split_pattern = concat(lit("<(?i)(?=/?"), tag_name, lit(r"[\s>])"))
    segments = split(
        concat(lit(" "), regexp_extract(html, f"{opening_tag_pattern}(.*)", 3)),
        split_pattern,
    )

    def make_state(depth: Column, segment_count: Column) -> Column:
        return struct(depth.alias("depth"), segment_count.alias("taken"))

    def update_state(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + when(segment.startswith("/"), -1).otherwise(1)
        is_closed = (acc["depth"] == 0) & (acc["taken"] > 0)
        return when(is_closed, acc).otherwise(
            make_state(depth, acc["taken"] + least(depth, lit(1)))
        )

    segment_count = aggregate(segments, make_state(lit(0), lit(0)), update_state)[
        "taken"
    ]
    return array_join(F.slice(segments, 1, segment_count), "<")


def extract_table_rows(html: Column) -> Column:
    """Extract all table rows, each as an array of the visible text of its cells."""
    return transform(
        regexp_extract_all(html, lit(_ROW_PATTERN), 1),
        lambda row: transform(
            regexp_extract_all(row, lit(_CELL_PATTERN), 1), visible_text
        ),
    )
