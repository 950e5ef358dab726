"""Text jobs: word counts, top words, letter trigrams and key/value sums.

Lines are tokenised with built-in regex expressions and exploded; counts use
partial (map-side) aggregation, so each task ships one row per distinct
token rather than one per occurrence, and top-k reports keep only k rows
per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troika.functions.text import letter_trigrams as trigram_array
from troika.functions.text import words
from troika.operators.relational import top_n, top_n_per_group
from troika.operators.sketches import frequent_items
from troika.session import materialize
from troika.sources.delimited import integer_field, split_key_value


def word_tokens(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (column ``word``), plus any ``keep`` columns."""
    exploded = lines.select(*keep, F.explode(words(text)).alias("word"))
    return exploded.where(F.length("word") > 0)


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of every word over all lines."""
    return word_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_book(lines: DataFrame, text: str = "value", book: str = "book") -> DataFrame:
    """Occurrences of every word within each book file."""
    return word_tokens(lines, text, (book,)).groupBy(book, "word").agg(F.count(F.lit(1)).alias("cnt"))


def _by_count(key: str) -> list[Column]:
    return [F.col("cnt").desc(), F.col(key).asc()]


def top_words(lines: DataFrame, n: int = 10, text: str = "value") -> DataFrame:
    """The n most frequent words, ties broken by word; ranked 1 to n."""
    return top_n(word_count(lines, text), _by_count("word"), n).select("rank", "word", "cnt")


def top_words_per_book(lines: DataFrame, n: int = 10, text: str = "value", book: str = "book") -> DataFrame:
    """The n most frequent words of each book, ties broken by word."""
    counts = word_count_per_book(lines, text, book)
    return top_n_per_group(counts, [book], _by_count("word"), n).select(book, "rank", "word", "cnt")


def ngram_tokens(lines: DataFrame, n: int = 3, text: str = "value") -> DataFrame:
    """One row per in-word letter n-gram occurrence (column ``ngram``)."""
    return lines.select(F.explode(trigram_array(text, n)).alias("ngram"))


def letter_ngrams(lines: DataFrame, n: int = 3, more_than: int = 300, text: str = "value") -> DataFrame:
    """In-word letter n-grams counted over all lines, kept when the total exceeds ``more_than``."""
    counts = ngram_tokens(lines, n, text).groupBy("ngram").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.where(F.col("cnt") > more_than)


def top_ngrams(lines: DataFrame, k: int = 10, n: int = 3, text: str = "value") -> DataFrame:
    """The k most frequent letter n-grams, ties broken by n-gram; ranked 1 to k."""
    counts = letter_ngrams(lines, n, 0, text)
    return top_n(counts, _by_count("ngram"), k).select("rank", "ngram", "cnt")


def approx_distinct_words(lines: DataFrame, log_size: int = 14, text: str = "value") -> DataFrame:
    """Approximate number of distinct words, from one pass with per-task HyperLogLog sketches.

    A sketch has 2 to the ``log_size`` registers: the standard error is under
    one percent, and small vocabularies are counted all but exactly.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("word", log_size))
    return word_tokens(lines, text).agg(F.coalesce(sketch, F.lit(0)).cast("double").alias("distinct_words"))


def approx_frequent_words(
    lines: DataFrame, support: float = 0.01, error: float = 0.005, text: str = "value"
) -> DataFrame:
    """Words holding at least ``support`` of all occurrences, from per-task bounded summaries.

    Every word at or above ``support`` is returned, none below
    ``support - error``, and each count is at most ``error`` x N below the truth.
    """
    return frequent_items(word_tokens(lines, text), "word", support, error)


def key_value_sum(lines: DataFrame, text: str = "value") -> DataFrame:
    """Sum the integer values per key of tab-separated ``key<TAB>value`` lines.

    A line is stripped and split at its first tab; lines without a tab or
    with an empty key contribute nothing. A value counts when, stripped, it
    is an optional sign and digits fitting 64 bits; a key whose values never
    count has a NULL total.
    """
    kv = split_key_value(lines, "\t", text).where(F.col("rest").isNotNull() & (F.length("key") > 0))
    return kv.groupBy(F.col("key").alias("pair_key")).agg(F.sum(integer_field(F.col("rest"))).alias("total"))


def top_keys(lines: DataFrame, n: int = 10, text: str = "value") -> DataFrame:
    """The n keys with the largest totals, ties by key; keys without a counting value are skipped."""
    totals = key_value_sum(lines, text).where(F.col("total").isNotNull())
    return top_n(totals, [F.col("total").desc(), F.col("pair_key").asc()], n).select("rank", "pair_key", "total")


def count_lines(counts: DataFrame, key: str, sep: str = "\t") -> Column:
    """``key<sep>count`` text lines, as a counting reducer writes them."""
    return F.concat(F.col(key), F.lit(sep), F.col("cnt").cast("string"))


__all__ = [
    "approx_distinct_words",
    "approx_frequent_words",
    "count_lines",
    "key_value_sum",
    "letter_ngrams",
    "ngram_tokens",
    "top_keys",
    "top_ngrams",
    "top_words",
    "top_words_per_book",
    "word_count",
    "word_count_per_book",
    "word_tokens",
]


def trigram_share_by_book(lines: DataFrame, more_than: int = 300, text: str = "value", book: str = "book") -> DataFrame:
    """Per book: its trigram occurrences and the share that are corpus-frequent trigrams.

    The text is tokenised once into per-book trigram counts; each
    trigram's corpus total then comes from a window over those counts
    (one row per book and trigram, so never more rows per trigram than
    there are books), and a trigram is frequent when its total exceeds
    ``more_than``. A book written in another language shows a low share.
    ``frequent_share`` is rounded to 4 places; books without trigrams get NULL.
    """
    per_book = (
        lines.select(book, F.explode(trigram_array(text, 3)).alias("ngram"))
        .groupBy(book, "ngram")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    total = F.sum("cnt").over(Window.partitionBy("ngram"))
    marked = per_book.select(book, "cnt", (total > more_than).alias("_frequent"))
    totals = marked.groupBy(book).agg(
        F.sum("cnt").alias("trigrams"),
        F.sum(F.when(F.col("_frequent"), F.col("cnt")).otherwise(0)).alias("frequent_trigrams"),
    )
    all_books = lines.select(book).distinct()
    return all_books.join(totals, book, "left").select(
        book,
        F.coalesce("trigrams", F.lit(0)).cast("long").alias("trigrams"),
        F.coalesce("frequent_trigrams", F.lit(0)).cast("long").alias("frequent_trigrams"),
        F.when(F.col("trigrams") > 0, F.round(F.col("frequent_trigrams") / F.col("trigrams"), 4)).alias("frequent_share"),
    )


# A word in more books than this has its number of books sent to every task, instead of its counts to one.
COMMON_WORD_BOOKS = 100_000


def book_keywords(lines: DataFrame, n: int = 10, common: int = COMMON_WORD_BOOKS, text: str = "value", book: str = "book") -> DataFrame:
    """The ``n`` words that set each book apart: their count times ln(all books / books with the word).

    Words of every book weigh nothing and never appear. There are few words in
    more than ``common`` books, so these are looked up in a broadcast table; a
    word's counts are never gathered in one task.
    """
    counts = materialize(word_count_per_book(lines, text, book))
    spread = materialize(counts.groupBy("word").agg(F.count("*").alias("books")))
    everywhere = spread.where(F.col("books") > common)
    known = counts.join(F.broadcast(everywhere), "word", "left")
    rare = known.where("books is null").drop("books").join(spread.where(F.col("books") <= common), "word")
    books = counts.agg(F.count_distinct(book)).scalar()
    weight = F.round(F.col("cnt") * F.log(books / F.col("books")), 6)
    weighed = known.where("books is not null").unionByName(rare).withColumn("weight", weight).where("weight > 0")
    return top_n_per_group(weighed, [book], [F.desc("weight"), F.asc("word")], n).select(book, "rank", "word", "cnt", "books", "weight")


def word_index(lines: DataFrame, text: str = "value", book: str = "book") -> DataFrame:
    """For every word and book with it, the numbers of the lines where it stands, ascending and each once."""
    words_of = word_tokens(lines, text, (book, "line_no"))
    return words_of.groupBy("word", book).agg(F.array_sort(F.collect_set("line_no")).alias("lines"))
