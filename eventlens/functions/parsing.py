"""Column expressions for turning raw delimited text into typed values.

Everything here is a plain ``Column`` built from Spark SQL functions, so it runs
inside whole-stage codegen and never leaves the JVM.

Field splitting follows the classic ``String.split`` rule that the feeds were
written against: split at every delimiter, then drop trailing empty fields. So
``"a,1,2,,"`` has three fields, ``",,"`` has none and the empty line has one
(the empty string).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator of the sensor and behaviour feeds.
COMMA = ","
# The six characters that the word feed treats as separators: space, tab, line
# feed, vertical tab, form feed and carriage return. Other Unicode spaces
# (U+00A0, U+3000) belong to words.
WHITESPACE = " \t\n\x0b\x0c\r"

# Numbers may be surrounded by spaces, tabs and carriage returns.
_PAD = "[ \\t\\r]*"
_INTEGER = f"^{_PAD}[+-]?[0-9]+{_PAD}\\z"
_DOUBLE = f"^{_PAD}[+-]?(NaN|Infinity|([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?){_PAD}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _char_class(chars: str) -> str:
    """A regex matching any one character of ``chars``."""
    if chars == COMMA:
        return COMMA
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def split_fields(text: Column | str, separators: str = COMMA) -> Column:
    """Split ``text`` at every single character of ``separators`` and drop
    trailing empty fields.

    A non-empty text made only of separators gives an empty array; an empty
    text gives ``[""]``; null gives null."""
    text = _col(text)
    stripped = F.rtrim(text, F.lit(separators))
    return (
        F.when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _char_class(separators), -1))
    )


def field(fields: Column, index: int) -> Column:
    """The 1-based ``index``-th field of an array of fields (null when absent)."""
    return F.try_element_at(fields, F.lit(index))


def parse_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """Parse an optionally signed run of ASCII digits, ignoring surrounding
    spaces, tabs and carriage returns. Anything else, or a value outside the
    target type, gives null."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number with optional fraction and exponent, or
    ``NaN``/``Infinity`` with an optional sign, ignoring surrounding spaces,
    tabs and carriage returns. Anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(_DOUBLE), t.try_cast("double"))


def decode_utf8(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def evaluate_once(df: DataFrame, keep: Sequence[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` and ``columns``, evaluating each new column once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that uses it (filters are pushed below projections), so an
    expression such as a field split, used by a filter and by several output
    columns, would run many times per row. Expressions are never substituted
    through a generator, so the columns are produced by a one-element
    ``inline``."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))
