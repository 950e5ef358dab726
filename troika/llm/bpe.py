"""Exact byte-pair encoding by guessing tokens and checking each pair of neighbours.

Merging a word pair by pair is slow, and most words can do without: the longest
known tokens from left to right are often the right ones already. A sequence of
tokens is what merging would give if every two neighbours, merged on their own,
come out as those two tokens again. So all words of a batch are guessed, all
their neighbours are looked up at once in a sorted table of checked pairs, and
only words with a pair that fails are merged.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words whose tokens a task remembers.
MAX_REMEMBERED = 800_000
# Tokens from which on a word is merged with a heap.
LONG_WORD = 100
# Texts encoded together.
BATCH = 256
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder for a lower-casing vocabulary with end-of-word tokens, from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.ids))
        self.symbols = _byte_symbols()
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.checked = np.empty(0, np.int64)
        self.fits = np.empty(0, bool)
        self.words: dict[str, tuple[bytes, str]] = {}

    def _symbols(self, word: str) -> str:
        return "".join([self.symbols[b] for b in word.encode("utf-8", "surrogatepass")])

    def merge(self, tokens: list[int]) -> list[int]:
        """Merge neighbours, lowest rank and then leftmost first, until no pair is known."""
        if len(tokens) >= LONG_WORD:
            return self._merge_long(tokens)
        tokens, get, none = list(tokens), self.ranks.get, (len(self.ranks), -1)
        found = [get(pair, none) for pair in zip(tokens, tokens[1:], strict=False)]
        while found:
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            tokens[at : at + 2] = [best[1]]
            # Only the pairs on either side of the merged token change.
            del found[at]
            if at:
                found[at - 1] = get((tokens[at - 1], tokens[at]), none)
            if at < len(found):
                found[at] = get((tokens[at], tokens[at + 1]), none)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a heap of pairs over a linked list, so that the time grows with the length only."""
        tokens, n = list(tokens), len(tokens)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = []

        def push(i: int, j: int) -> None:
            if i >= 0 and j < n and (found := self.ranks.get((tokens[i], tokens[j]))):
                heapq.heappush(heap, (found[0], i, tokens[i], tokens[j], found[1]))

        for i in range(n - 1):
            push(i, i + 1)
        while heap:
            _, i, left, right, merged = heapq.heappop(heap)
            j = after[i]
            # A pair is out of date once one of its tokens has been merged.
            if j >= n or tokens[i] != left or tokens[j] != right:
                continue
            tokens[i], tokens[j] = merged, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            push(before[i], i)
            push(i, after[i])
        return [t for t in tokens if t >= 0]

    def start(self, word: str) -> list[int]:
        """The tokens that merging starts from: one per byte, the last one an end of word."""
        return [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]

    def guess(self, word: str) -> list[int]:
        """The longest known tokens from left to right; ``word`` is in byte symbols."""
        out, at, n = [], 0, len(word)
        ids, end, longest = self.ids, self.end, self.longest
        while at < n:
            token = ids.get(word[at:] + end) if n - at <= longest else None
            if token is not None:
                out.append(token)
                break
            for stop in range(min(n - 1, at + longest), at, -1):
                token = ids.get(word[at:stop])
                if token is not None:
                    break
            else:
                raise ValueError(f"the vocabulary lacks a token for {word[at]!r}")
            out.append(token)
            at = stop
        return out

    def _pair_fits(self, pair: int) -> bool:
        """Whether merging the characters of both tokens gives these two tokens."""
        left, right = divmod(pair, 1 << 32)
        text = self.names[left] + self.names[right]
        if text.endswith(self.end) and len(text) > len(self.end):
            symbols = self.start(text[: -len(self.end)])
        else:
            symbols = [self.ids[c] for c in text]
        return self.merge(symbols) == [left, right]

    def _fitting(self, pairs: np.ndarray) -> np.ndarray:
        """One boolean for each pair; pairs not seen before are checked once and remembered in order."""
        new = np.setdiff1d(pairs, self.checked)
        if len(new):
            fits = np.fromiter(map(self._pair_fits, new.tolist()), bool, len(new))
            at = np.searchsorted(self.checked, new)
            self.checked, self.fits = np.insert(self.checked, at, new), np.insert(self.fits, at, fits)
        return self.fits[np.searchsorted(self.checked, pairs)]

    def encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of every word, each given in lower case and split off already."""
        texts = [self._symbols(w) for w in words]
        tokens = [self.guess(t) for t in texts]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter((t for ts in tokens for t in ts), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(tokens)), sizes)
        inside = owner[:-1] == owner[1:]
        pairs = ((flat[:-1] << 32) | flat[1:])[inside]
        if len(pairs):
            for i in np.unique(owner[:-1][inside][~self._fitting(pairs)]).tolist():
                tokens[i] = self.merge(self.start(texts[i]))
        return tokens

    def split_words(self, text: str) -> list[str]:
        """Lower-cased words of ``text``; special tokens stand whole among them."""
        parts = self.split.split(text) if self.split else [text]
        words: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                words.append(part)
            elif part:
                # A capital sigma becomes the same small letter everywhere, at the end of words too.
                words += _WORD.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def encode(self, texts: Iterable[str | None]) -> list[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the decoded text."""
        split = [self.split_words(t or "") for t in texts]
        if len(self.words) > MAX_REMEMBERED:
            self.words.clear()
        known = self.words
        new = {w for words in split for w in words if w not in known}
        plain = [w for w in new if w not in self.special]
        for word, ids in zip(plain, self.encode_words(plain), strict=True):
            known[word] = np.array(ids, "<u4").tobytes(), self.decode(ids)
        for word in new.intersection(self.special):
            known[word] = np.array([self.special[word]], "<u4").tobytes(), word
        out = []
        for words in split:
            found = [known[w] for w in words]
            out.append((b"".join([f[0] for f in found]), " ".join([f[1] for f in found])))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own text with a space between them, as the vocabulary names no decoder."""
        return " ".join([self.names[i] for i in ids])


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordBpe:
    """One encoder per worker process, so that tasks share the words it remembers."""
    return WordBpe(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row, given the vocabulary file's text.

    ``ids`` is a binary column of little-endian 32-bit integers. A null text
    counts as empty and gives no ids. Texts are encoded whole, in tasks that
    share nothing but the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for b in batches:
            for at in range(0, len(b), BATCH):
                part = b.iloc[at : at + BATCH]
                done = encoder.encode(part["text"])
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": [d[0] for d in done], "decoded": [d[1] for d in done]})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(run, f"doc_id {kind}, ids binary, decoded string")


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row."""
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


