"""Streaming jobs: running counts and price statistics over arriving files.

Each job has a streaming transformation (``*_updates``) and a runner that
drives it to the end of the available input and returns the current result.
Rerunning with the same ``work_dir`` resumes from the checkpoint: files
already processed are skipped and new files are added to the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troika.functions.dates import utc_year_month
from troika.functions.numeric import mean_cents_to_decimal
from troika.functions.prices import parse_price
from troika.functions.text import letter_trigrams, words
from troika.operators.relational import is_small
from troika.plans.price_series import latest_first, readable
from troika.functions.dates import birth_month
from troika.session import join_path
from troika.streaming.core import compact, latest_rows, run_to_completion, stream_table, written_batches

# Micro-batches of updates to collect before folding them into a snapshot.
COMPACT_EVERY = 50

# Largest number of new files one micro-batch takes, so a large backlog is worked off in
# bounded, separately committed batches (a restart repeats at most one of them).
FILES_PER_BATCH = 1000

PRICES_SCHEMA = "city_id int, product_id int, price string"
DEMOGRAPHY_SCHEMA = (
    "user_id bigint, create_date bigint, birth_days int, gender int, "
    "country_id bigint, city_id int, login_region int"
)
LINES_SCHEMA = "book string, line_no int, value string"


DATED_PRICES_SCHEMA = "obs_id bigint, city_id int, product_id int, price_day int, price string"


def _dirs(work_dir: str) -> tuple[str, str]:
    return join_path(work_dir, "out"), join_path(work_dir, "checkpoint")


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running occurrences per word over a stream of text lines."""
    tokens = lines.select(F.explode(words("value")).alias("word")).where(F.length("word") > 0)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def trigram_updates(lines: DataFrame, n: int = 3) -> DataFrame:
    """Running occurrences per in-word letter n-gram over a stream of text lines."""
    grams = lines.select(F.explode(letter_trigrams("value", n)).alias("ngram"))
    return grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("cnt"))


def birth_month_updates(demography: DataFrame) -> DataFrame:
    """Running rows per birth month (NULL bucket included) over a demography stream."""
    month = birth_month("birth_days").cast("int").alias("month")
    return demography.groupBy(month).agg(F.count(F.lit(1)).alias("cnt"))


def price_stat_updates(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Running min, max, exact sum and count of readable prices per watchlisted product."""
    ids = watchlist.select("product_id")
    ids = F.broadcast(ids) if is_small(ids) else ids
    values = prices.select("product_id", parse_price("price").alias("value")).join(ids, "product_id", "left_semi")
    return values.groupBy("product_id").agg(
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        F.sum("value").alias("total"),
        F.count("value").alias("n"),
    )


def registration_updates(demography: DataFrame) -> DataFrame:
    """Profiles created per UTC month, by event time; every row counts, however late it comes.

    The state is one row per month, so it stays small without a watermark,
    which would drop late rows. Rows without a date are counted under NULL.
    """
    return demography.groupBy(utc_year_month(F.col("create_date")).alias("reg_month")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def streaming_word_count(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the word-count stream over ``source`` to the end of its input; returns current counts."""
    out, ckpt = _dirs(work_dir)
    run_to_completion(word_count_updates(stream_table(spark, source, LINES_SCHEMA, files_per_batch)), out, ckpt)
    compact(spark, out, ["word"], ["cnt"], compact_every)
    return latest_rows(spark, out, ["word"], ["cnt"])


def streaming_letter_trigrams(
    spark: SparkSession,
    source: str,
    work_dir: str,
    more_than: int = 300,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the trigram stream; returns trigrams whose running total exceeds ``more_than``.

    The threshold is applied to the totals, never to single batches.
    """
    out, ckpt = _dirs(work_dir)
    run_to_completion(trigram_updates(stream_table(spark, source, LINES_SCHEMA, files_per_batch)), out, ckpt)
    compact(spark, out, ["ngram"], ["cnt"], compact_every)
    return latest_rows(spark, out, ["ngram"], ["cnt"]).where(F.col("cnt") > more_than)


def streaming_birthdays_by_month(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the birth-month stream; returns the current histogram."""
    out, ckpt = _dirs(work_dir)
    run_to_completion(birth_month_updates(stream_table(spark, source, DEMOGRAPHY_SCHEMA, files_per_batch)), out, ckpt)
    compact(spark, out, ["month"], ["cnt"], compact_every)
    return latest_rows(spark, out, ["month"], ["cnt"])


def streaming_price_stat(
    spark: SparkSession,
    source: str,
    watchlist: DataFrame,
    work_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the price statistics stream; returns price_stat over everything processed so far."""
    out, ckpt = _dirs(work_dir)
    prices = stream_table(spark, source, PRICES_SCHEMA, files_per_batch)
    run_to_completion(price_stat_updates(prices, watchlist), out, ckpt)
    compact(spark, out, ["product_id"], ["min_price", "max_price", "total", "n"], compact_every)
    cur = latest_rows(spark, out, ["product_id"], ["min_price", "max_price", "total", "n"])
    return cur.select(
        "product_id",
        "min_price",
        "max_price",
        mean_cents_to_decimal(F.col("total"), F.col("n")).alias("price_avg"),
    )


def incremental_price_ingest(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Append arriving price rows, typed, to a staged Parquet table exactly once; returns the table."""
    out, ckpt = _dirs(work_dir)
    prices = stream_table(spark, source, PRICES_SCHEMA, files_per_batch)
    typed = prices.select("city_id", "product_id", parse_price("price").alias("price"))
    run_to_completion(typed, out, ckpt, sink="append")
    return spark.read.parquet(out)


def streaming_registrations_windowed(
    spark: SparkSession,
    source: str,
    work_dir: str,
    lateness_days: int = 400,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the monthly registration stream by event time; returns counts per 'YYYY-MM'.

    ``closed`` tells months that ended more than ``lateness_days`` before the
    newest one began: few more rows are to be expected there. Those that do
    come are counted all the same.
    """
    out, ckpt = _dirs(work_dir)
    demography = stream_table(spark, source, DEMOGRAPHY_SCHEMA, files_per_batch)
    run_to_completion(registration_updates(demography), out, ckpt)
    compact(spark, out, ["reg_month"], ["cnt"], compact_every)
    months = latest_rows(spark, out, ["reg_month"], ["cnt"])
    start = F.to_date(F.concat("reg_month", F.lit("-01")))
    newest = months.agg(F.max(start).alias("_newest"))
    closed = F.add_months(start, 1) < F.date_sub("_newest", lateness_days)
    return months.crossJoin(F.broadcast(newest)).select("reg_month", "cnt", F.coalesce(closed, F.lit(False)).alias("closed"))


def latest_prices(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Keep the latest price of each product in each city while observations arrive; returns the table.

    Each micro-batch is reduced to its latest row per city and product and
    stored; the latest among all batches is the price. Latest goes by day, then
    by observation number, so late, repeated and corrected rows fall into place
    in whatever order they come. Nothing is kept in memory between batches.
    """
    out, ckpt = _dirs(work_dir)
    keys, values = ["city_id", "product_id"], ["price_day", "obs_id", "value"]

    def reduced(batch: DataFrame) -> DataFrame:
        return readable(batch).groupBy(*keys).agg(F.max(latest_first()).alias("latest")).select(*keys, "latest.*")

    arriving = stream_table(spark, source, DATED_PRICES_SCHEMA, files_per_batch)
    run_to_completion(arriving, out, ckpt, output_mode="append", prepare=reduced)
    if not written_batches(spark, out):
        return spark.createDataFrame([], "city_id int, product_id int, price_day int, price decimal(18,2)")
    compact(spark, out, keys, values, compact_every, order=values)
    return latest_rows(spark, out, keys, values, order=values).select(*keys, "price_day", F.col("value").alias("price"))
