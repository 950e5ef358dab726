"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own and its neighbours' features and the label of
the line before it decide, and the chance that a line is good comes from a
forward and a backward pass over the document. The score of a document is the
mean of these chances, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troika.llm.staging import stage

# Labelled documents, and lines of them, that the weights are fitted on at most.
MAX_TRAINING = 3000
MAX_LINES = 400_000
# Successive lines that are learned from as one chain; longer documents give several.
CHAIN = 400
# Documents times lines that go through the passes together.
MAX_CELLS = 500_000
THRESHOLD = 0.3
_SYMBOLS = b"!#$%&*+<=>@[\\]^_`{|}~"
_OWN = 11
# A line's own features, those of the lines before and after it, and a constant.
N_FEATURES = 3 * _OWN + 1


def _byte_classes() -> np.ndarray:
    table = np.zeros((5, 256), np.uint8)
    table[0, ord("A") : ord("Z") + 1] = 1
    table[1, ord("a") : ord("z") + 1] = 1
    table[2, ord("0") : ord("9") + 1] = 1
    table[3, list(_SYMBOLS)] = 1
    table[4, list(b" \t\r")] = 1
    return table


_CLASSES = _byte_classes()


def own_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Each line's own features, and the lengths of the lines of ``text``; a null or empty text is one empty line."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    length = np.maximum(sizes, 1)
    upper, lower, digit, symbol, space = (np.add.reduceat(c[data], starts, dtype=np.int64) for c in _CLASSES)
    seen: set[bytes] = set()
    repeats = np.zeros(len(lines))
    variety = np.ones(len(lines))
    stutter = np.zeros(len(lines))
    for i, line in enumerate(lines):
        words = line.split()
        if words:
            repeats[i] = line in seen
            variety[i] = len(set(words)) / len(words) ** 0.9
            stutter[i] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
            seen.add(line)
    own = np.stack(
        [
            upper / np.maximum(upper + lower, 1),
            digit / length,
            np.minimum(symbol / length * 4, 1),
            symbol > 0,
            space / length,
            np.minimum(length / (space + 1) / 20, 2),
            np.log1p(sizes) / 8,
            repeats,
            variety,
            stutter,
            sizes == 0,
        ],
        axis=1,
    )
    return own, sizes


def line_features(text: str | None) -> np.ndarray:
    """All features of the lines of ``text``: their own, those of the lines before and after, and a constant."""
    own, _ = own_features(text)
    edge = np.zeros((1, _OWN))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))])


def gains(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What label good adds to each line: its features, as ``line_features`` has them, times their weights."""
    out = own @ weights[:_OWN] + weights[3 * _OWN]
    out[1:] += own[:-1] @ weights[_OWN : 2 * _OWN]
    out[:-1] += own[1:] @ weights[2 * _OWN : 3 * _OWN]
    return out


def _passes(gain: np.ndarray, turns: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log sums, documents x lines x 2.

    ``gain`` is what label good adds to each line (documents x lines, padded),
    ``turns`` what each pair of successive labels adds, ``size`` the lines of
    each document.
    """
    docs, most = gain.shape
    emit = np.stack([np.zeros_like(gain), gain], axis=2)
    forward, backward = np.zeros((docs, most, 2)), np.zeros((docs, most, 2))
    forward[:, 0] = emit[:, 0]
    for t in range(1, most):
        both = forward[:, t - 1, :, None] + turns
        forward[:, t] = np.logaddexp(both[:, 0], both[:, 1]) + emit[:, t]
    for t in range(most - 2, -1, -1):
        both = turns + (emit[:, t + 1] + backward[:, t + 1])[:, None, :]
        step = np.logaddexp(both[:, :, 0], both[:, :, 1])
        backward[:, t] = np.where((t + 1 < size)[:, None], step, 0)
    return forward, backward


def _padded(sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every line in a table with one row per document."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)


def _groups(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Numbers of up to ``most`` documents of like length that take little room when padded; a long one stands alone."""
    groups: list[list[int]] = [[]]
    for i in np.argsort(sizes, kind="stable"):
        if groups[-1] and (len(groups[-1]) == most or (len(groups[-1]) + 1) * sizes[i] > MAX_CELLS):
            groups.append([])
        groups[-1].append(int(i))
    return [np.array(g) for g in groups if g]


def good_chances(gained: list[np.ndarray], turns: np.ndarray) -> list[np.ndarray]:
    """For each document the chance of each line to be good, from its lines' gains."""
    size = np.array([len(g) for g in gained])
    out: list[np.ndarray] = [np.empty(0)] * len(gained)
    for part in _groups(size, 64):
        rows, cols = _padded(size[part].tolist())
        gain = np.zeros((len(part), size[part].max()))
        gain[rows, cols] = np.concatenate([gained[i] for i in part])
        forward, backward = _passes(gain, turns, size[part])
        forward += backward
        chance = 1 / (1 + np.exp(np.clip(forward[..., 0] - forward[..., 1], -500, 500)))
        for k, i in enumerate(part):
            out[i] = chance[k, : size[i]]
    return out


def fit(features: list[np.ndarray], labels: list[int], steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights that make the labels likely, each line taking its document's label.

    Gradient ascent with momentum on the mean log-likelihood per document, the
    long documents counting as much as the short ones. All lines are learned
    from; documents of more than ``CHAIN`` lines give several chains. Without
    documents all weights are zero and every line is as likely good as bad.
    """
    weights = np.zeros(N_FEATURES + 4)
    if not features:
        return weights
    # A chain's lines weigh as much as all lines of its document do.
    chains = [
        (f[at : at + CHAIN], label, 1 / len(f) / len(features))
        for f, label in zip(features, labels, strict=True)
        for at in range(0, len(f), CHAIN)
    ]
    groups = []
    for part in _groups(np.array([len(c) for c, _, _ in chains]), 200):
        lines, label, weight = zip(*[chains[i] for i in part], strict=True)
        groups.append((np.vstack(lines), np.array([len(c) for c in lines]), np.array(label, float), np.array(weight)))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        slope = -decay * weights
        turns = weights[-4:].reshape(2, 2)
        for stacked, size, label, weight in groups:
            rows, cols = _padded(size.tolist())
            gain = np.zeros((len(size), size.max()))
            gain[rows, cols] = stacked @ weights[:-4]
            forward, backward = _passes(gain, turns, size)
            ends = forward[np.arange(len(size)), size - 1]
            whole = np.logaddexp(ends[:, 0], ends[:, 1])
            chance = np.exp(forward[..., 1] + backward[..., 1] - whole[:, None])
            slope[:-4] += ((label[rows] - chance[rows, cols]) * weight[rows]) @ stacked
            if size.max() > 1:
                emit = np.stack([np.zeros_like(gain), gain], axis=2)
                pair = forward[:, :-1, :, None] + turns + (emit + backward)[:, 1:, None, :] - whole[:, None, None, None]
                inside = (np.arange(1, size.max()) < size[:, None])[..., None, None]
                expected = np.where(inside, np.exp(np.minimum(pair, 0)), 0).sum(axis=1)
                seen = np.zeros_like(expected)
                seen[np.arange(len(size)), label.astype(int), label.astype(int)] = size - 1
                slope[-4:] += ((seen - expected) * weight[:, None, None]).sum(axis=0).ravel()
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights = weights + 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING, max_lines: int = MAX_LINES) -> np.ndarray:
    """Weights fitted on labelled documents that aren't held out, each with all of its lines.

    The sample has up to ``max_training`` documents, chosen by a hash of the id,
    and up to ``max_lines`` lines: a document that would go beyond is passed
    over. Line features are made where the texts are; the driver gets these
    numbers and no text.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out(F.col("doc_id")))
    per_label = known.groupBy("doc_id").agg(F.max("quality").alias("_label"))
    sample = per_label.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.xxhash64("doc_id", "text").alias("key"), "_label", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, label, text in zip(b["key"], b["_label"], b["text"], strict=True):
                made = line_features(text).astype(np.float32)
                yield pd.DataFrame({"key": [key], "label": [label], "size": [len(made)], "lines": [made.tobytes()]})

    made = stage(texts.mapInPandas(run, "key long, label int, size long, lines binary"), "quality_training")
    chosen, room = [], max_lines
    for row in sorted(made.select("key", "size").distinct().collect()):
        if row["size"] <= room:
            chosen.append(row["key"])
            room -= row["size"]
    rows = made.where(F.col("key").isin(chosen)).dropDuplicates(["key"]).collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["lines"])))
    features = [np.frombuffer(r["lines"], np.float32).reshape(-1, N_FEATURES).astype(float) for r in rows]
    return fit(features, [r["label"] for r in rows])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, 0 to 1; a column of that name is replaced.

    Repeated rows get equal scores, and no rows give none. A text is scored
    whole; a million lines take about a minute and less than 1 GB.
    """
    kept = [c for c in docs.columns if c != "score"]

    @F.pandas_udf("double")
    def mean_chance(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            means = []
            for at in range(0, len(batch), 512):
                gained, lengths = [], []
                for text in batch.iloc[at : at + 512]:
                    own, sizes = own_features(text)
                    gained.append(gains(own, weights))
                    lengths.append(sizes)
                chances = good_chances(gained, weights[-4:].reshape(2, 2))
                means += [float(np.average(c, weights=n + 1)) for c, n in zip(chances, lengths, strict=True)]
            yield pd.Series(means, dtype=float)

    return docs.select(*kept, mean_chance(F.col("text").cast("string")).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that score at least ``THRESHOLD``, unchanged."""
    marked = score(docs, train(docs, labels))
    return marked.where(F.col("score") >= THRESHOLD).select(*docs.columns)
