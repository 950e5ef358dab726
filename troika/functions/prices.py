"""Reading raw consumer price text.

Prices arrive as text with a decimal comma (``352,22``), sometimes a decimal
point or a whole number, padded with white space, and with junk such as
``n/a``, ``NaN``, ``1 200,00`` or ``12,34,5``. A value is accepted only when
the trimmed text is an optional sign, digits, and at most one decimal mark
followed by digits; anything else is NULL rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from troika.functions.text import strip_ws

PRICE_TYPE = "decimal(18,2)"

# Trimmed price text that reads as a number: sign, digits, one optional mark.
PRICE_PATTERN = r"^[+-]?[0-9]+([.,][0-9]+)?$"


def parse_price(raw: Column | str) -> Column:
    """Raw price text to ``decimal(18,2)``, halves rounded away from zero; NULL when unreadable."""
    text = strip_ws(F.col(raw) if isinstance(raw, str) else raw)
    number = F.regexp_replace(text, ",", ".").try_cast(PRICE_TYPE)
    return F.when(text.rlike(PRICE_PATTERN), number).cast(PRICE_TYPE)


def price_is_missing(raw: Column | str) -> Column:
    """True when the price text is NULL or empty after trimming."""
    text = strip_ws(F.col(raw) if isinstance(raw, str) else raw)
    return text.isNull() | (text == F.lit(""))
