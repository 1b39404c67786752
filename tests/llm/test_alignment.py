"""Token alignment against a byte-by-byte version that encodes whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm import alignment

# Made-up texts: repeated words, shared characters, byte fallback, odd white space.
TEXTS = {
    1: "The cat saw the other cat.", 2: "the  cat\n\n sat", 3: None, 4: "", 5: "▁ is no space", 6: " ",
    7: "日本語 🎉🎉 naïve coöperation ｆull 𝔘nicode", 8: "<|endoftext|> </s> <0x0A> <unk>", 9: "x" * 3000,
    10: "a b  c   d \t e f 　 g ", 11: "tab\tline\r\n\x00 bell\x07", 12: "the cat", 13: "é ‍👩‍👩‍👧 ok",
}


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(models, texts):
    by_bytes, by_pieces = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    by_bytes.encode_special_tokens = True
    found, held = {}, Counter()
    for key, text in texts:
        a = by_bytes.encode(" " + text, add_special_tokens=False) if text else None
        b = by_pieces.encode(text) if text else []
        raw = (" " + (text or "")).encode()
        a_ids = a.ids if a else []
        a_raw = [bytes(alignment.LETTERS[c] for c in t) for t in a.tokens] if a else []
        b_raw = [alignment.piece_bytes(by_pieces.id_to_piece(i)) for i in b]
        if b"".join(a_raw) != raw or b"".join(b_raw) != raw:
            found[key] = None
            continue
        owner_a = [i for i, t in enumerate(a_raw) for _ in t]
        owner_b = [i for i, t in enumerate(b_raw) for _ in t]
        links = [(a_ids[x], b[y]) for x, y in sorted(set(zip(owner_a, owner_b)))]
        groups, left, right = [], [], []
        for at in range(len(raw)):
            last = at + 1 == len(raw)
            end_a, end_b = last or owner_a[at + 1] != owner_a[at], last or owner_b[at + 1] != owner_b[at]
            left += [a_ids[owner_a[at]]] * end_a
            right += [b[owner_b[at]]] * end_b
            if end_a and end_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        held.update(set(links))
        found[key] = len(a_ids), len(b), groups, links
    best = {}
    for (first, _), n in held.items():
        best[first] = max(best.get(first, 0), n)
    return {
        key: (0,) * 6 + ("",) if own is None else (
            own[0], own[1], len(own[2]), len(own[3]), sum(held[p] == best[p[0]] for p in own[3]),
            sum(held[p] for p in own[3]), hashlib.sha256(";".join(own[2]).encode()).hexdigest(),
        ) for key, own in found.items()
    }


def test_equals_whole_text_version(spark, models):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id long, text string, pairs string")
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs.repartition(3), *models).collect()}
    want = plain(models, TEXTS.items())
    assert got == want
    assert want[5] == (0, 0, 0, 0, 0, 0, "") and want[7][0] > 0 and want[11][0] > 0


def test_sample_texts_equal_whole_text_version(spark, models, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    got = {r[0]: tuple(r)[1:] for r in alignment.align_tokens(docs, *models).collect()}
    assert got == plain(models, rows)


def test_repeated_null_and_missing_rows(spark, models):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    got = alignment.align_tokens(docs, *models).collect()
    assert len(got) == 3 and {r["count_sum"] for r in got} == {6}
    assert alignment.align_tokens(docs.limit(0), *models).collect() == []
