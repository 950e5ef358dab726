"""Packing and byte-level encoding against plain Python and the tokenizers library, on made-up rows."""

import os
import random

import pytest
from tokenizers import Tokenizer

from troika.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def best_fit_decreasing(lengths, limit):
    """Number of sequences when each length, longest first, goes to the smallest gap that holds it."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else limit) - n)
    return len(gaps)


def packed(spark, lengths, limit):
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").repartition(3)
    rows = packing.pack(pieces, limit).collect()
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= limit for n in sequences.values())
    return len(sequences)


@pytest.mark.parametrize("kind", ["even", "short", "middle", "equal"])
def test_packs_about_as_well_as_best_fit_decreasing(spark, kind):
    r = random.Random(6)
    draw = {"even": lambda: r.randint(1, 200), "short": lambda: r.randint(1, 30), "middle": lambda: r.randint(40, 90), "equal": lambda: 67}[kind]
    lengths = [draw() for _ in range(800)]
    assert packed(spark, lengths, 200) <= best_fit_decreasing(lengths, 200) * 1.02 + 1


def test_few_rows(spark):
    assert packed(spark, [10, 10], 10) == 2
    assert packed(spark, [1], 10) == 1
    empty = packing.pack(spark.createDataFrame([], "doc_id long, length long, offset string"), 10)
    assert empty.columns == ["doc_id", "length", "sequence_id", "offset"]
    assert empty.count() == 0


TEXTS = [
    None, "", " ", "a", "Don't they're  go \n\n now!\t", "x<|endoftext|> y<|endoftext|>", "naïve Ünïcode 東京タワー ½ ٣٤    é",
    "\x1c\x1f a\x85b", "🙂👍🏽 12345abc__--==", "word " * 3000, "z" * 5000, "end  ",
]


def test_pieces_match_the_tokenizers_library(spark):
    with open(VOCABULARY, encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {}
    for r in sorted(packing.token_pieces(docs, definition, 512).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = found.setdefault(r["doc_id"], [])
        assert (r["start"], r["length"]) == (len(ids), len(r["ids"]) // 4)
        assert r["length"] == 512 or r["piece"] == 0
        ids += [int.from_bytes(r["ids"][i : i + 4], "little") for i in range(0, len(r["ids"]), 4)]
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
