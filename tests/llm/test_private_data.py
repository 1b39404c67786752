"""Personal data: the patterns against plain regular expressions, and what the field adds.

All numbers and addresses here are made up for the tests.
"""

import hashlib
import os
import re

import numpy as np
import pytest

from ordermart.llm import private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return out


ODD = [
    None, "", "a@b.c@d.e f@@g.h i@j k@l.m.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.4", "+1+2 (3) 4-5.6 789012 +1 ((((", "x_y@z.w_v@u.t",
    "4539 1488 0343 6467-1 4539148803436467 ٣٤ 12", "é+44 20 7946 0958é a.b%c+d-@e-f.g-h..", "@", "+12345678.", "0-0-0-0-0-0-0-0-0-0-0-0-0",
]


def test_patterns_equal_plain_expressions(data_root, spark):
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(list("0123459 .-+()@ab_"), 60)) for _ in range(3000)]
    stored = [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect()]
    for text in ODD + made + stored:
        assert [(private_data.KINDS[k], a, b) for k, a, b in private_data.base_spans(text or "")] == plain(text), text


@pytest.fixture(scope="module")
def field(spark, data_root):
    return private_data.fit(spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")))


def added(field, text):
    return [(private_data.KINDS[k], text[a:b]) for k, a, b in private_data.added_spans(field, [(text, private_data.base_spans(text))])[0]]


def test_labels_follow_alike_mentions(field):
    assert added(field, "Order 555-3824 is due.") == []
    assert added(field, "Call +1 (743) 555-3824 now. Later ring 555-3824 again.") == [("phone", "555-3824")]
    assert added(field, "From john.smith7@example.com: yours, john.smith7 of sales") == [("email", "john.smith7")]


def test_entries_in_unusual_forms_are_found_in_other_texts(field, spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("doc_id >= 500 and text is not null")
    hits = wanted = wrong = 0
    for row in docs.select("doc_id", "text").limit(200).collect():
        text, made = private_data.written(row.text.split()[:300], np.random.default_rng(row.doc_id))
        base = private_data.base_spans(text)
        mentions = private_data.mentions(text)
        truth = private_data.labels(mentions, made + base)
        got = private_data.labels(mentions, base + private_data.added_spans(field, [(text, base)])[0])
        missed = private_data.labels(mentions, base)
        for t, g, m in zip(truth, got, missed):
            wanted += t != private_data.NONE and m == private_data.NONE
            hits += t == g != m
            wrong += g not in (t, m)
    assert hits > 0.7 * wanted and wrong < 0.05 * hits, (hits, wanted, wrong)


def test_result_on_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, ODD[2], "x"), (2, ODD[2], "x"), (99, "7" * 200_000, "x"), (98, "a" * 200_000 + "@", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = private_data.find_private_data(df).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        base = [f"{k}:{a}:{b}" for k, a, b in plain(texts.get(r.doc_id, ODD[2]))] if r.doc_id not in (98, 99) else []
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in private_data.KINDS]
        assert set(base) <= set(r.spans.split(","))
    assert private_data.find_private_data(df.limit(0)).collect() == []
    assert private_data.find_private_data(df.where("doc_id is null")).count() == 1
