"""Column expressions shared by the jobs: price parsing, exact rounding,
calendar arithmetic and tokenising. All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python worker."""

from troika.functions.dates import age_years, birth_date, birth_month, birth_month_wrap32, utc_year_month
from troika.functions.numeric import mean_cents_to_decimal, mean_half_away, ratio_half_away
from troika.functions.prices import parse_price, price_is_missing
from troika.functions.text import letter_trigrams, strip_ws, words

__all__ = [
    "age_years",
    "birth_date",
    "birth_month",
    "birth_month_wrap32",
    "utc_year_month",
    "mean_cents_to_decimal",
    "mean_half_away",
    "ratio_half_away",
    "parse_price",
    "price_is_missing",
    "letter_trigrams",
    "strip_ws",
    "words",
]
