"""Parse and format CSV lines whose schema varies between files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',("{_QUOTED_TEXT_PATTERN}"?+[^,]*+|[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    trailing_text = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, trailing_text)).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. An unterminated quoted field extends to the end of the line."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def find_header_positions(header_col: str, labels_by_name: Mapping[str, str]) -> Column:
    """Return a struct mapping each name to the zero-based index of its label in ``header_col``, or -1 if absent."""
    indexes = {
        name: array_position(header_col, label).cast("int") - 1
        for name, label in labels_by_name.items()
    }
    return struct(*(index.alias(name) for name, index in indexes.items()))


def text_field(text: Column) -> Column:
    """Format text as a CSV field. Null becomes empty, and line breaks become spaces to keep records on one line."""
    raw = coalesce(text.cast("string"), lit(""))
    escaped = replace(regexp_replace(raw, r"\r?\n", " "), lit('"'), lit('""'))
    return when(
        raw.rlike(r'^#|[",\p{Cntrl}]'), concat(lit('"'), escaped, lit('"'))
    ).otherwise(raw)


def format_number_field(value: Column) -> Column:
    """Format a number or date as a CSV field; these never need quoting."""
    return coalesce(value.cast("string"), lit(""))
