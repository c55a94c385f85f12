"""Column expressions for cleaning cells and classifying their kind.

These are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation and can be used in any projection or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" once a text cell is cleaned (case-sensitive).
MISSING_TOKENS = ["", "?", "NA", "N/A", "nan", "NaN"]

# A plain decimal number: optional sign, digits and/or a fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters stripped from both ends of a text cell: ASCII white space, then double quotes.
WHITE_SPACE = " \t\n\r\f\u000b"
QUOTE = '"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cell(c) -> Column:
    """Strip leading and trailing white space, then leading and trailing double quotes."""
    return F.btrim(F.btrim(_col(c), F.lit(WHITE_SPACE)), F.lit(QUOTE))


def clean_text(c) -> Column:
    """The cleaned text of a cell, NULL when it is missing.

    A cell is missing when it is NULL or when its stripped form is empty or
    one of ``MISSING_TOKENS``. Case and Unicode form are kept as they are.
    """
    s = strip_cell(c)
    return F.when(s.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(s)


def text_is_missing(c) -> Column:
    """True when a text cell is missing by the rule of :func:`clean_text`."""
    return clean_text(c).isNull()


def number_or_null(c) -> Column:
    """A numeric cell as double, with NaN turned into NULL."""
    d = _col(c).cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def number_is_missing(c) -> Column:
    """True when a numeric cell is NULL or NaN."""
    return number_or_null(c).isNull()


def is_plain_number(cleaned) -> Column:
    """True when a cleaned, present text cell spells a plain decimal number."""
    return _col(cleaned).rlike(PLAIN_NUMBER_PATTERN)


def parse_plain_number(cleaned) -> Column:
    """The double value of a cleaned cell that spells a plain number, else NULL."""
    c = _col(cleaned)
    return F.when(is_plain_number(c), c.try_cast("double"))


def cell_is_missing(c, data_type: str) -> Column:
    """Missing-cell test that picks the text or number rule from a Spark type name."""
    if data_type == "string":
        return text_is_missing(c)
    if data_type in ("double", "float"):
        return number_is_missing(c)
    return _col(c).isNull()


def kind_from_flags(n_present: Column, n_not_number: Column, n_not_binary: Column,
                    n_not_whole: Column) -> Column:
    """The kind of a column from counts gathered over its cells.

    'str' if any present cell is not a number, 'float' if no cell is present,
    'bool' if every value is 0 or 1, 'int' if every value is whole, else 'float'.
    """
    return (
        F.when(n_not_number > 0, F.lit("str"))
        .when(n_present == 0, F.lit("float"))
        .when(n_not_binary == 0, F.lit("bool"))
        .when(n_not_whole == 0, F.lit("int"))
        .otherwise(F.lit("float"))
    )


def numeric_kind_counts(value: Column, present: Column, numeric: Column | None = None):
    """Aggregates feeding :func:`kind_from_flags` for a parsed value column.

    ``value`` is the double value (NULL when missing or not numeric), ``present``
    tells whether the cell is present and ``numeric`` whether a present cell is a
    number (always true for numeric source columns).
    """
    numeric = F.lit(True) if numeric is None else numeric
    n_present = F.count_if(present)
    n_not_number = F.count_if(present & ~numeric)
    n_not_binary = F.count_if(present & numeric & ~value.isin(0.0, 1.0))
    n_not_whole = F.count_if(present & numeric & (value % 1 != 0))
    return n_present, n_not_number, n_not_binary, n_not_whole
