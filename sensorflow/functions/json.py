"""Typed reads of semi-structured JSON text.

Text is parsed once into a variant; text that is not one whole JSON value
becomes NULL, so every path of it reads as missing.  Paths are case-sensitive
and a JSON null reads as NULL.  Integers accept an integral number, or a number
or numeric text that is rounded half away from zero (a decimal cast rounds
HALF_UP); doubles accept a number or numeric text; strings accept a JSON string
and return it unchanged.  Values of other types read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# The parser ignores what follows a complete value.  In an array, the element after the text shows that nothing does.
_END = "end of text"
# What the casts would take for a number besides numbers, such as true, NaN or 1.5d, has other characters.
NUMBER_CHARACTERS = "-+. 0123456789eE"


def parse_json_text(text: Column) -> Column:
    """Variant of the JSON text, or NULL when the text as a whole is not one valid JSON value."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    ended = F.transform(
        F.array(parsed), lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))
    )
    return F.get(ended, F.lit(0))


def parse_json_sql(text: str) -> str:
    """Spark SQL of :func:`parse_json_text`."""
    ended = f"CASE WHEN try_variant_get(v, '$[1]', 'string') = '{_END}' THEN try_variant_get(v, '$[0]', 'variant') END"
    return f"""get(transform(array(try_parse_json(concat('[', {text}, ',"{_END}"]'))), v -> {ended}), 0)"""


def _number(variant: Column, path: str, kind: str) -> Column:
    others = F.translate(F.try_variant_get(variant, path, "string"), NUMBER_CHARACTERS, "")
    return F.when(others == "", F.try_variant_get(variant, path, kind))


def json_long(variant: Column, path: str) -> Column:
    """Path as bigint: integral numbers exactly, fractions rounded half away from zero."""
    return _number(variant, path, "decimal(20,0)").try_cast("bigint")


def json_int(variant: Column, path: str) -> Column:
    """Path as int, rounded like :func:`json_long`; out-of-range values give NULL."""
    return _number(variant, path, "decimal(20,0)").try_cast("int")


def json_double(variant: Column, path: str) -> Column:
    """Path as double from a number or numeric text."""
    return _number(variant, path, "double")


def json_string(variant: Column, path: str) -> Column:
    """Path as text from a JSON string, unchanged (case, spaces and Unicode kept)."""
    is_text = F.schema_of_variant(F.try_variant_get(variant, path, "variant")) == "STRING"
    return F.when(is_text, F.try_variant_get(variant, path, "string"))


# The same reads as Spark SQL text, for views defined in the catalog.
_NUMBER_SQL = (
    f"CASE WHEN translate(try_variant_get({{v}}, '{{p}}', 'string'), '{NUMBER_CHARACTERS}', '') = ''"
    " THEN try_variant_get({v}, '{p}', '{kind}') END"
)
_TEXT_SQL = (
    "CASE WHEN schema_of_variant(try_variant_get({v}, '{p}', 'variant')) = 'STRING' THEN try_variant_get({v}, '{p}', 'string') END"
)


def json_read_sql(reader, variant: str, path: str) -> str:
    """Spark SQL text of ``reader(variant, path)`` for one of the readers above."""
    if reader is json_string:
        return _TEXT_SQL.format(v=variant, p=path)
    if reader is json_double:
        return _NUMBER_SQL.format(v=variant, p=path, kind="double")
    number = _NUMBER_SQL.format(v=variant, p=path, kind="decimal(20,0)")
    return f"try_cast({number} AS {'BIGINT' if reader is json_long else 'INT'})"
