"""Text functions: strict typing of integers landed as text, and name keys.

A landed integer field is accepted when, after removing leading and trailing
ASCII spaces and tabs, it is empty (the value is NULL) or an optional ``+`` or
``-`` followed by ASCII digits whose value fits the target type.  Everything
else -- decimals, exponents, hex, words, non-ASCII digits, other blanks such
as a non-breaking space, values out of range -- is rejected rather than
coerced.  A name key makes spellings of one name compare as equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a landed field: space and tab only.
ASCII_BLANKS = " \t"
# Whole-field pattern of a signed decimal integer; \z anchors at the very end,
# so a trailing line break does not slip through as it would with $.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def ascii_blank_trim(col: str | Column) -> Column:
    """The field with leading and trailing spaces and tabs removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(ASCII_BLANKS))


def int_text_value(col: str | Column, type_name: str = "int") -> Column:
    """Typed value of a landed integer field; NULL when blank, NULL or invalid."""
    trimmed = ascii_blank_trim(col)
    return F.when(trimmed.rlike(SIGNED_DIGITS), trimmed.try_cast(type_name))


def int_text_is_valid(col: str | Column, type_name: str = "int") -> Column:
    """True when the field is NULL, blank, or a signed integer within range.

    Never NULL, so it can split rows into a load and a quarantine.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = ascii_blank_trim(c)
    return c.isNull() | (trimmed == F.lit("")) | int_text_value(c, type_name).isNotNull()


# Characters stripped from both ends of a name before it is compared.
NAME_BLANKS = " \t\r\n"


def name_key(col: str | Column) -> Column:
    """A name without surrounding blanks, in a collation that folds its spellings together.

    Spellings that differ only in case, or in composed versus decomposed
    accents, compare and group as equal.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(F.trim(c, F.lit(NAME_BLANKS)), "UNICODE_CI")
