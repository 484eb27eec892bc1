"""Strict number and JSON parsing, plus string helpers shared by the sources."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from hallscope.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"

# Regexes for Unicode whitespace (including the ideographic space) and an unsigned decimal number.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def words(text: ColumnOrName) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_PATTERN}]+"), 0)


def fold_ascii_case(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that full-width letters remain case-sensitive."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def contains_fragment(text: ColumnOrName, substring: str) -> Column:
    """Return whether ``text`` contains ``substring``, ignoring ASCII case. Wildcards are matched literally."""
    return fold_ascii_case(text).contains(fold_ascii_case(lit(substring)))


def to_integer(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on invalid input or overflow."""
    return regexp_extract(text, r"\A[+-]?[0-9]+\z", 0).try_cast("bigint")


def to_decimal(text: ColumnOrName, prefix: str = "", suffix: str = "") -> Column:
    """Parse the unsigned decimal between ``prefix`` and ``suffix`` as a double, or null if there is no match."""
    return regexp_extract(
        text, rf"\A{prefix}({DECIMAL_PATTERN}){suffix}\z", 1
    ).try_cast("double")


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content, so the text is
    wrapped in an array with a sentinel element that is only reached if nothing else follows.
    """
    wrapped = try_parse_json(concat(lit("["), as_column(text), lit(',"end"]')))
    is_complete = try_variant_get(wrapped, "$[1]", "string") == "end"
    return when(is_complete, try_variant_get(wrapped, "$[0]", "variant"))


# Maps each JSON type to a regex of its Spark variant type names and the type to cast it to.
_JSON_KINDS = {
    "text": ("STRING", "string"),
    "integer": ("BIGINT", "bigint"),
    "number": ("BIGINT|DECIMAL|DOUBLE", "double"),
    "object": ("OBJECT", "variant"),
}


def get_json_field(variant: Column, path: Column | str, json_type: str) -> Column:
    """Return the field at ``path`` if it matches ``json_type``, otherwise null; e.g. ``"5"`` is not an integer."""
    type_pattern, target_type = _JSON_KINDS[json_type]
    field = try_variant_get(variant, path, "variant")
    return when(
        schema_of_variant(field).rlike(f"^(?:{type_pattern})"),
        field.try_cast(target_type),
    )
