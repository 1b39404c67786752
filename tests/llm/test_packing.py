"""Packed sequences: capacities, gapless places, exact ids, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordermart.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _expected(texts, path, most):
    tokenizer = Tokenizer.from_file(path)
    rows = set()
    for doc_id, value in texts:
        ids = [*tokenizer.encode(value or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), most)):
            part = ids[start:start + most]
            rows.add((doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    return rows


def _best_fit(lengths, most):
    """Sequences that best fit needs when it places piece by piece, longest first."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else most) - length)
    return len(room)


def test_pieces_keep_all_ids_and_fill_sequences(spark, tokenizer_json):
    rng = random.Random(1)
    odd = [None, "", " \n ", "Don't STOP 123!! <|endoftext|> x<|startoftext|>y", "a b c ́d ΣΣ İ", "\x1c\x1dx\x85y​z"]
    made = [" ".join(rng.choices(["the", "Größe", "naïve", "foo-bar", "x1y22", "été"], k=rng.randrange(900))) for _ in range(80)]
    texts = list(enumerate([*odd, *made, "word " * 3000]))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    rows = packing.pack(docs, tokenizer_json, packing.Limits(max_tokens=512)).collect()
    assert {tuple(r)[:5] for r in rows} == _expected(texts, tokenizer_json, 512)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= _best_fit([r.length for r in rows], 512)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(rng.integers(1, 200, 3000), return_counts=True)
    limits = packing.Limits(256, max_documents=4, max_attention=45_000, score=score)
    steps = packing.place(lengths, counts, limits)
    pieces = np.repeat(lengths[::-1], counts[::-1])
    bins = defaultdict(list)
    for number, length in enumerate(pieces.tolist()):
        before, each, first, _ = steps[np.searchsorted(steps[:, 0], number, "right") - 1].tolist()
        bins[first + (number - before) // each].append(length)
    assert sum(map(len, bins.values())) == len(pieces)
    for content in bins.values():
        assert sum(content) <= 256 and len(content) <= 4 and sum(x * x for x in content) <= 45_000


def test_empty_table(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, tokenizer_json).collect() == []


def test_every_letter_gets_the_ids_of_the_whole_tokenizer(tokenizer_json):
    """Some letters change their length or gain marks in lower case."""
    tokenizer = Tokenizer.from_file(tokenizer_json)
    letters = [c for c in map(chr, range(0x30000)) if c.isalpha()]
    texts = [" ".join(f"{c}b {c} a{c}" for c in letters[i:i + 500]) for i in range(0, len(letters), 500)]
    ids = [np.frombuffer(x, "<u4").tolist() for x in packing.encode(pa.array(texts), open(tokenizer_json).read())]
    assert ids == [[*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
