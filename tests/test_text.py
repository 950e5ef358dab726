"""Text jobs against brute-force Python counts on small made-up lines."""

import re
from collections import Counter

from troika.plans import text


LINES = [
    ("b1", 1, "The cat and THE hat; the end."),
    ("b1", 2, "don't stop\t42 apples café naïve"),
    ("b1", 3, ""),
    ("b1", 4, "The cat and THE hat; the end."),
    ("b2", 1, "zebra zebra apple " * 50),
    ("b2", 2, "ﬁsh ﬂy Straße"),
    ("b2", 3, "x" * 3000),
]


def _df(spark):
    return spark.createDataFrame(LINES, "book string, line_no int, value string")


def _words(line):
    return [w for w in re.sub(r"[^a-z ]", "", line.lower()).split(" ") if w]


def _trigrams(line):
    out = []
    for run in re.split(r"[^a-z]+", line.lower()):
        out.extend(run[i : i + 3] for i in range(len(run) - 2))
    return out


def test_word_count_matches_python(spark):
    exp = Counter(w for _, _, line in LINES for w in _words(line))
    got = {r.word: r.cnt for r in text.word_count(_df(spark)).collect()}
    assert got == dict(exp)
    assert got["dont"] == 1 and "caf" in got


def test_word_count_per_book_sums_to_word_count(spark):
    per_book = Counter()
    for r in text.word_count_per_book(_df(spark)).collect():
        per_book[r.word] += r.cnt
    assert per_book == Counter({r.word: r.cnt for r in text.word_count(_df(spark)).collect()})


def test_top_words_breaks_ties_by_word(spark):
    exp = Counter(w for _, _, line in LINES for w in _words(line))
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.rank, r.word, r.cnt) for r in text.top_words(_df(spark)).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def test_top_words_per_book(spark):
    got = text.top_words_per_book(_df(spark), n=2).orderBy("book", "rank").collect()
    assert [(r.book, r.rank, r.word) for r in got] == [("b1", 1, "the"), ("b1", 2, "and"), ("b2", 1, "zebra"), ("b2", 2, "apple")]


def test_trigram_threshold_is_strict(spark):
    # "abc" 301 times and "xyz" exactly 300 times.
    rows = [("b", i, "abc") for i in range(301)] + [("b", 1000 + i, "xyz") for i in range(300)]
    df = spark.createDataFrame(rows, "book string, line_no int, value string")
    got = {r.ngram: r.cnt for r in text.letter_ngrams(df, 3, 300).collect()}
    assert got == {"abc": 301}


def test_all_trigrams_match_python(spark):
    exp = Counter(g for _, _, line in LINES for g in _trigrams(line))
    got = {r.ngram: r.cnt for r in text.letter_ngrams(_df(spark), 3, 0).collect()}
    assert got == dict(exp)


def test_key_value_sum_skips_malformed_lines(spark):
    # Made-up mapper output with malformed lines.
    lines = [
        "a\t1", " a\t2 ", "a\tx", "a\t1.5", "a\t", "b\t1\t1", "b\t-3", "\tb\t5", "no tab", "", "A\t7",
        "k \t 4", "big\t9223372036854775807", "over\t9223372036854775808",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.pair_key: r.total for r in text.key_value_sum(df).collect()}
    # The leading tab of "\tb\t5" is stripped first, so it counts 5 for b.
    assert got == {"a": 3, "b": 2, "A": 7, "k ": 4, "big": 9223372036854775807, "over": None}
    top = [(r.rank, r.pair_key) for r in text.top_keys(df, n=3).orderBy("rank").collect()]
    assert top == [(1, "big"), (2, "A"), (3, "k ")]


def test_key_value_job_round_trips_odd_keys(spark, work_dir):
    import os

    from troika import jobs

    # Made-up mapper output with a carriage return and spaces inside keys.
    lines = ["a\rb\t2", "a\rb\t3", "k  k\t1", "x\tabc", "\tlead\t4"]
    folder = os.path.join(work_dir, "tables")
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(os.path.join(folder, "pair_lines.parquet"))
    got = {r.pair_key: r.total for r in jobs.key_value_sum(spark, folder).collect()}
    assert got == {"a\rb": 5, "k  k": 1, "x": None, "lead": 4}
