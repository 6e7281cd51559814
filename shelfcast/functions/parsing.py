"""Lenient parsing of raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quantity is an ASCII decimal: optional minus, digits 0-9, optional fraction.
QUANTITY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
WHITE_SPACE = " \t\n\r\f\v"


def parse_quantity(text: Column | str) -> Column:
    """Trim surrounding white space and read an ASCII decimal as double; anything else is NULL.

    Strict on purpose: ``1,5``, ``12 u``, ``n/a`` and full-width digits become NULL rather
    than a guessed number.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(col, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(QUANTITY_PATTERN), trimmed.cast("double"))


def is_unparseable(text: Column | str) -> Column:
    """True where text is present but is not a quantity (NULL text is not an error)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & ~F.btrim(col, F.lit(WHITE_SPACE)).rlike(QUANTITY_PATTERN)
