"""Streaming jobs equal their batch counterparts whatever the batching, across restarts."""

import os

from troika.plans import demographics, prices, text
from troika.streaming import jobs as streaming


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files under ``folder``, one file per write."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, p in enumerate(pieces):
        p.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _rows(df):
    """Rows in a total order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _landing(work_dir, pieces, upto):
    """A landing folder holding the first ``upto`` files, as if they had arrived."""
    land = os.path.join(work_dir, "landing")
    os.makedirs(land, exist_ok=True)
    for i, p in enumerate(pieces[:upto]):
        target = os.path.join(land, f"f{i}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, src), target)
    return land


def test_word_count_stream_survives_restart(spark, data_root, work_dir):
    lines = spark.read.parquet(f"{data_root}/odd/book_lines.parquet")
    pieces = _split(lines, os.path.join(work_dir, "src"), 4)
    state = os.path.join(work_dir, "state")
    land = _landing(work_dir, pieces, 2)
    streaming.streaming_word_count(spark, land, state, files_per_batch=1)
    land = _landing(work_dir, pieces, 4)
    got = streaming.streaming_word_count(spark, land, state, files_per_batch=1)
    assert _rows(got) == _rows(text.word_count(lines))


def test_trigram_threshold_applies_to_totals(spark, data_root, work_dir):
    lines = spark.read.parquet(f"{data_root}/odd/book_lines.parquet")
    land = _landing(work_dir, _split(lines, os.path.join(work_dir, "src"), 3), 3)
    got = streaming.streaming_letter_trigrams(spark, land, os.path.join(work_dir, "state"), files_per_batch=1)
    assert _rows(got) == _rows(text.letter_ngrams(lines, 3, 300))


def test_price_stat_stream_equals_batch(spark, data_root, work_dir):
    p = spark.read.parquet(f"{data_root}/odd/prices.parquet")
    w = spark.read.parquet(f"{data_root}/odd/watchlist.parquet")
    pieces = _split(p, os.path.join(work_dir, "src"), 3)
    state = os.path.join(work_dir, "state")
    streaming.streaming_price_stat(spark, _landing(work_dir, pieces, 1), w, state, files_per_batch=1)
    got = streaming.streaming_price_stat(spark, _landing(work_dir, pieces, 3), w, state, files_per_batch=1)
    assert _rows(got) == _rows(prices.price_stat(p, w))


def test_ingest_stream_is_exactly_once(spark, data_root, work_dir):
    p = spark.read.parquet(f"{data_root}/odd/prices.parquet")
    pieces = _split(p, os.path.join(work_dir, "src"), 3)
    state = os.path.join(work_dir, "state")
    streaming.incremental_price_ingest(spark, _landing(work_dir, pieces, 2), state, files_per_batch=1)
    # A rerun with nothing new, then with the last file, must not duplicate rows.
    streaming.incremental_price_ingest(spark, _landing(work_dir, pieces, 2), state, files_per_batch=1)
    got = streaming.incremental_price_ingest(spark, _landing(work_dir, pieces, 3), state, files_per_batch=1)
    assert got.count() == p.count()
    assert _rows(got) == _rows(prices.priced(p).withColumnRenamed("value", "price"))


def test_birthdays_stream_equals_batch(spark, data_root, work_dir):
    d = spark.read.parquet(f"{data_root}/odd/demography.parquet")
    land = _landing(work_dir, _split(d, os.path.join(work_dir, "src"), 3), 3)
    got = streaming.streaming_birthdays_by_month(spark, land, os.path.join(work_dir, "state"), files_per_batch=1)
    assert _rows(got) == _rows(demographics.birthdays_by_month(d))


def test_registrations_stream_counts_late_rows_and_rows_without_a_date(spark, data_root, work_dir):
    d = spark.read.parquet(f"{data_root}/odd/demography.parquet")
    land = _landing(work_dir, _split(d, os.path.join(work_dir, "src"), 3), 3)
    got = {r.reg_month: r.cnt for r in streaming.streaming_registrations_windowed(
        spark, land, os.path.join(work_dir, "state"), files_per_batch=1).collect()}
    exact = {r.reg_month: r.cnt for r in demographics.registrations_by_month(d).collect()}
    assert got == exact
    assert sum(got.values()) == d.count()


def test_compaction_keeps_results(spark, data_root, work_dir):
    from troika.streaming.core import latest_snapshot

    lines = spark.read.parquet(f"{data_root}/odd/book_lines.parquet")
    pieces = _split(lines, os.path.join(work_dir, "src"), 5)
    state = os.path.join(work_dir, "state")
    streaming.streaming_word_count(spark, _landing(work_dir, pieces, 3), state, files_per_batch=1, compact_every=2)
    first = latest_snapshot(spark, os.path.join(state, "out"))
    assert first is not None
    got = streaming.streaming_word_count(spark, _landing(work_dir, pieces, 5), state, files_per_batch=1, compact_every=2)
    assert latest_snapshot(spark, os.path.join(state, "out")) > first
    assert _rows(got) == _rows(text.word_count(lines))
