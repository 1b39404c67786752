"""The compression classifier on held-out documents."""

import os
import zlib

from ordermart.llm import quality_model


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = {r.doc_id: r for r in quality_model.score(docs, quality_model.fit(docs, labels)).collect()}
    assert len(out) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in out.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out.values())
    rated = [(r.quality, out[r.doc_id].predicted) for r in labels.collect() if out[r.doc_id].held_out]
    good = [p for q, p in rated if q == 1]
    bad = [p for q, p in rated if q == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 9), (2, "", 9), (None, "x y", 9), (4, "fine text " * 500, 9), (4, "fine text " * 500, 9)],
        "doc_id long, text string, score int",
    )
    labels = spark.createDataFrame([(4, 1), (2, 0), (None, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.fit(docs, labels)
    rows = quality_model.score(docs, model).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "2", "4", "4", "None"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality_model.score(docs.limit(0), None).collect() == []
