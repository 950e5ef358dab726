"""Find secrets in texts and remove false positives with a random forest.

Every long run of characters that could be a key is a candidate, and so is
whatever follows a word such as key, token or password. A forest learned from
labelled findings tells keys from checksums, ids, names and plain words by the
candidate's length, how its characters follow each other, how much of it the
corpus's common words cover, the path of the document and the words around.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import stage

# Labelled findings that the forest is fitted on at most.
MAX_TRAINING = 20_000
# Common words that count as a dictionary; all tasks get them.
DICTIONARY = 20_000
THRESHOLD = 0.5
# A longer quote with spaces in it may be a sentence as well as a value.
SENTENCE = 256
_LONG = re.compile(r"(?<![\w+/-])(?=[+/_-]*[0-9A-Za-z])[\w+/-]{16,}={0,2}", re.ASCII)
_NAME = re.compile(
    r"pass(?:w|phrase|code|key|(?![a-z]))|pwd|kennwort|secret|token|key|credential|bearer|auth(?![a-z])|authorization",
    re.ASCII | re.IGNORECASE,
)
# The value follows at once, or after a few words and a colon, an equals sign or "is".
_LEADS = [
    re.compile(r"[\w-]*[\"'`]?[ \t]+(?![:=])"),
    re.compile(r"[^\n:=]{0,40}?(?:[:=]+>?|\bis\b)\s{0,8}", re.IGNORECASE),
]
_QUOTES = "\"'`"
_GROUPS = re.compile(r"[A-Za-z]{4}(?: [A-Za-z]{4}){3}(?!\w)")
_RUN_OF_TEXT = re.compile(r"\S+")
_DELIMITER = re.compile(r"[\"'`,;&<>(){}\[\]]")
_WORD = re.compile(r"[^\W\d_]+")
_RUN = re.compile(r"[a-z]+")
# Words and path parts are hashed into so many columns each.
_BUCKETS = 24


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words of 3 to 12 letters in all texts."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,12}"), F.lit(0))).alias("word")
    return stage(docs.select(word).groupBy("word").agg(F.count("*").alias("n")), "secret_words")


def common_words(counts: DataFrame, size: int = DICTIONARY) -> set[str]:
    """The most frequent of the counted words."""
    return {r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(size).select("word").collect()}


def transitions(counts: DataFrame) -> dict[str, float]:
    """Log chance of each pair of successive characters in all counted words; there are only so many pairs."""
    places = F.sequence(F.lit(1), F.char_length("word") - 1)
    pair = F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("pair")
    pairs = {r["pair"]: r["n"] for r in counts.select(pair, "n").groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    first: Counter[str] = Counter()
    for two, n in pairs.items():
        first[two[0]] += n
    return {two: math.log(n / first[two[0]]) for two, n in pairs.items()}


def covered(value: str, words: set[str]) -> float:
    """Share of the characters of ``value`` that dictionary words of three and more letters cover."""
    total = 0
    for run in _RUN.findall(value.lower()):
        at = 0
        while at < len(run) - 2:
            size = next((n for n in range(min(12, len(run) - at), 2, -1) if run[at : at + n] in words), 0)
            total += size
            at += size or 1
    return total / len(value)


def _hashed(words: list[str]) -> list[float]:
    out = [0.0] * _BUCKETS
    for w in words:
        out[xxhash.xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % _BUCKETS] = 1.0
    return out


def _quoted(text: str, at: int, unclosed: dict[str, int]) -> tuple[int, int] | None:
    """What stands in quotes from ``at`` on, within the line; ``unclosed`` remembers where no quote was left."""
    mark = text[at : at + 1]
    if not mark or mark not in _QUOTES or unclosed.get(mark, -1) > at:
        return None
    line = text.find("\n", at)
    line = len(text) if line < 0 else line
    end = text.find(mark, at + 2, line)
    if end < 0:
        unclosed[mark] = line
        return None
    return at + 1, end


def _values(text: str, starts: set[int]) -> set[tuple[int, int]]:
    """The values without quotes that begin at ``starts``, each to the next white space and to the first delimiter.

    Where several begin in one piece of text and end together, the first and the
    last of them count, so that all values together are hardly longer than the text.
    """
    ends: dict[int, list[int]] = {}
    run, delimiter = None, None
    for start in sorted(starts):
        if run is None or start >= run.end():
            run = _RUN_OF_TEXT.match(text, start)
            stripped = run.start() + len(run[0].rstrip(".,;:!?\"'`)]}>"))
            delimiter = None
        if delimiter is None or delimiter < start:
            found = _DELIMITER.search(text, start, run.end())
            delimiter = found.start() if found else run.end()
        for end in {run.end(), stripped, delimiter}:
            if end > start:
                ends.setdefault(end, []).append(start)
    return {(start, end) for end, begun in ends.items() for start in (begun[0], begun[-1])}


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``, whatever its length.

    Where a value without quotes ends is not certain, as punctuation may belong
    to it. It is given up to the next white space, without punctuation at its
    end, and up to the first delimiter.
    """
    found = {m.span() for m in _LONG.finditer(text)}
    starts: set[int] = set()
    unclosed: dict[str, int] = {}
    seen: set[int] = set()
    for name in _NAME.finditer(text):
        for lead in _LEADS:
            if not (led := lead.match(text, name.end())) or led.end() in seen:
                continue
            at = led.end()
            seen.add(at)
            if quoted := _quoted(text, at, unclosed):
                found.add(quoted)
                if quoted[1] - quoted[0] <= SENTENCE:
                    continue
            if groups := _GROUPS.match(text, at):
                found.add(groups.span())
            at += text[at : at + 1] in tuple(_QUOTES)
            if not text[at : at + 1].isspace() and at < len(text):
                starts.add(at)
    return sorted(found | _values(text, starts))


def candidates(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, start, value, features`` of every candidate in ``docs(doc_id, path, text)``, given its ``word_counts``."""
    shared = docs.sparkSession.sparkContext.broadcast((common_words(counts), transitions(counts)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, chance = shared.value
        for b in batches:
            rows = []
            for doc_id, path, text in zip(b["doc_id"], b["path"], b["text"], strict=True):
                for start, end in spans(text or ""):
                    value = text[start:end]
                    low = value.lower()
                    before = _WORD.findall((text[max(0, start - 40) : start]).lower())[-3:]
                    after = _WORD.findall((text[end : end + 20]).lower())[:1]
                    steps = [chance.get(a + c, -9.0) for a, c in zip(low, low[1:], strict=False)]
                    shares = [n / len(value) for n in Counter(value).values()]
                    features = [
                        float(len(value)),
                        sum(steps) / max(1, len(steps)),
                        covered(value, known),
                        -sum(p * math.log2(p) for p in shares),
                        sum(map(str.isdigit, value)) / len(value),
                        sum(map(str.isupper, value)) / len(value),
                        float(sum(not c.isalnum() for c in value)),
                        *_hashed(before[-2:]),
                        *_hashed(after),
                        *_hashed(_WORD.findall((path or "").lower())),
                    ]
                    rows.append((doc_id, start, value, features))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "value", "features"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("path").cast("string"), F.col("text").cast("string"))
    return rows.mapInPandas(run, "doc_id long, start int, value string, features array<double>")


def train(found: DataFrame, findings: DataFrame, max_training: int = MAX_TRAINING) -> RandomForestClassificationModel | None:
    """A forest fitted on labelled ``findings(doc_id, value, is_secret)``; None unless both labels occur."""
    labels = findings.where("is_secret is not null").groupBy("doc_id", "value").agg(F.max(F.col("is_secret").cast("int")).alias("label"))
    known = found.join(labels, ["doc_id", "value"]).select(
        "doc_id", "start", F.col("label").cast("double").alias("label"), array_to_vector("features").alias("vector")
    )
    sample = stage(known.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(max_training), "secret_training")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="vector", labelCol="label", numTrees=40, maxDepth=8, seed=7)
    return forest.fit(sample)


def find_secrets(docs: DataFrame, findings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Candidates in ``docs(doc_id, path, text)`` with the forest's verdict.

    Returns ``doc_id, start, length, value_sha256, score, is_secret``; the values
    themselves are not passed on. Candidates are runs of 16 and more ASCII
    letters, digits and ``+/-_``, and values of any kind and length after a word
    such as key, token or password; they can overlap.
    With no usable labels every candidate counts as a secret, with a null
    score. Null texts have no candidates.
    """
    found = stage(candidates(docs, word_counts(docs)), "secrets")
    model = train(found, findings)
    own = ["doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256")]
    if model is None:
        return found.select(*own, F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    scored = model.transform(found.withColumn("vector", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.select(*own, score.alias("score"), (score >= threshold).alias("is_secret"))
