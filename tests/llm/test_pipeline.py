"""The stages on made-up documents, and every job on the small sample."""

import os

import corpus_pipeline
import pytest

from ordermart.llm import queries


def test_each_stage_has_its_effect(spark):
    def prose(topic, n=120):
        return " ".join(f"{topic}{i * 7919 % 1000}" for i in range(n))

    shared = prose("shared", 40)
    rows = [
        (1, prose("a")), (2, prose("a") + " end"), (3, prose("b") + " " + shared), (4, prose("c") + "\n" + shared),
        (5, "buy now " * 60), (6, None), (7, ""), (8, shared),
    ]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        texts.append({r.doc_id: r.text for r in docs.collect()})
    assert set(texts[0]) == {1, 2, 3, 4, 8}
    assert set(texts[1]) == {1, 3, 4, 8}
    assert texts[2] == {1: prose("a"), 3: prose("b") + " " + shared, 4: prose("c")}
    assert texts[3] == texts[2]
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {1, 3, 4}


def test_removed_passages_leave_line_breaks(spark):
    shared = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"  a\n\n  {shared}\n"), (2, "def f():\n    return 1\n"), (3, f"b\n  c\n{shared}\n  d\te\n"),
            (4, f"\u00e9\n{shared}\n"), (5, f"{shared}\n x\n y")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    texts = {1: rows[0][1], 2: rows[1][1], 3: "b\n  c\nd\te\n", 4: "\u00e9\n", 5: "x\n y"}
    assert got == {i: (t, len(t)) for i, t in texts.items()}


def test_sequences_follow_the_mix_of_sources(spark):
    # Made-up texts: as much of each source, but in short and in long documents.
    rows = [(i, "word " * 100, "short") for i in range(4000)] + [(10_000 + i, "word " * 2000, "long") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    numbers = {r.sequence_id for r in packed}
    assert numbers == set(range(len(numbers)))
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == 4200
    for quarter in range(4):
        own = [r for r in packed if r.sequence_id * 4 // len(numbers) == quarter]
        share = sum(r.length for r in own if r.doc_id < 10_000) / sum(r.length for r in own)
        assert 0.4 < share < 0.6


@pytest.mark.parametrize("job", [
    queries.substring_dedup, queries.quality_scores, queries.repeated_bytes, queries.packed_sequences,
    queries.repetition_rules, queries.near_duplicates, queries.text_chances, queries.mixed_sources, queries.page_text,
])
def test_jobs_return_a_row_for_each_input(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.001")
    table, key = ("pages", "page_id") if job is queries.page_text else ("documents", "doc_id")
    rows = job(spark, folder).collect()
    assert {r[key] for r in rows} == {r[key] for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()}
    assert job is queries.packed_sequences or len(rows) == len({r[key] for r in rows})


def test_whole_pipeline(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 0


def test_stages_on_clashing_names_repeated_rows_and_no_rows(spark):
    # Made-up columns that carry the names of the operators' own.
    names = ["tag", "spans", "kept", "n_words", "n_removed", "kept_sha256", "slot", "place", "source"]
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words, *names), (1, words, *names), (2, f"other {words[::-1]}", *names)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        none = stage(spark, docs.limit(0), "")
        assert none.columns == docs.columns and none.count() == 0
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
    assert sorted(map(tuple, docs.collect())) == sorted(rows[1:])
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()} == {1, 2}
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0
