"""Tokenisers for text lines.

Two rules exist, as in classic streaming word-count and trigram mappers:

* ``words``: lower-case the line, delete every character other than ``a-z``
  and the space (so ``don't`` is ``dont``), split at spaces, drop empties.
* ``letter_trigrams``: lower-case the line, split at every character outside
  ``a-z`` (so ``don't`` gives ``don`` and ``t``) and emit every overlapping
  3-letter substring of each run. A zero-width look-ahead regex does the
  splitting, the run-length check and the overlap in one expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by "strip": space, tab, carriage return, line feed.
STRIP_CHARS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs, CR and LF (plain ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(STRIP_CHARS))


def words(line: Column | str) -> Column:
    """Array of the line's words (may hold empty strings; filter them after exploding)."""
    letters = F.regexp_replace(F.lower(_col(line)), "[^a-z ]", "")
    return F.split(letters, " ")


def ngram_pattern(n: int) -> str:
    """Regex whose group 1 captures every overlapping run of ``n`` letters."""
    return f"(?=([a-z]{{{n}}}))"


def letter_trigrams(line: Column | str, n: int = 3) -> Column:
    """Array of overlapping ``n``-letter substrings of each ``a-z`` run, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(ngram_pattern(n)), 1)
