"""All measures of the repetition rules against a comparison of all windows of a text."""

import random
import re

from ordermart.llm import quality_rules as rules

SCHEMA = "doc_id long, text string"


def windows(words, size):
    """Places of the words that lie in a window found twice or more."""
    places = {}
    for at in range(len(words) - size + 1):
        places.setdefault(tuple(words[at:at + size]), []).append(at)
    return {at + i for found in places.values() if len(found) > 1 for at in found for i in range(size)}


def longest_repeat(words):
    best = 0
    for a in range(len(words)):
        for b in range(a + 1, len(words)):
            n = 0
            while b + n < len(words) and words[a + n] == words[b + n]:
                n += 1
            best = max(best, n)
    return best if best >= rules.WINDOW else 0


def expected(doc_id, value):
    words = re.findall(r"[^\x20\x09-\x0D]+", value or "")
    lines = [x for x in (value or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n, repeated, passages, longest = len(words), len(windows(words, 5)), len(windows(words, 20)), longest_repeat(words)
    failed = n < 10 or 100 * repeated > 20 * n
    kept = not failed and 100 * passages <= 10 * n and longest <= 100
    return (doc_id, n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value or "")), len(lines) - len(set(lines)),
            repeated, failed, kept, passages, longest)


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "\x85", "a b", "<p>", "50%", "🙂"]
    texts = [None, "", " \t\n\x0b", "one", "a " * 40, "x\nx\n \n \nx y\r\nx y\r", "no line\x1cbreak\x1d here\x85"]
    for _ in range(120):
        value = rng.choices(words, k=rng.randrange(5, 320))
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(value)), rng.randrange(3, 45)
            put = rng.randrange(len(value))
            value[put:put] = value[at:at + size]
        texts.append("".join(w + rng.choice("      \n\t") for w in value))
    return texts


def test_measures_equal_a_comparison_of_all_windows(spark):
    texts = list(enumerate(made_up_texts())) + [(None, "no id"), (4, "a " * 40)]
    rows = [tuple(r) for r in rules.quality_rules(spark.createDataFrame(texts, SCHEMA)).collect()]
    want = [expected(*t) for t in texts]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert 10 < sum(r[7] for r in want) < 115


def test_a_very_long_text_is_judged_whole(spark):
    unlike = " ".join(f"word{i}" for i in range(300_000))
    passage = " ".join(f"again{i}" for i in range(101))
    docs = spark.createDataFrame([(1, unlike), (2, f"{passage} {unlike} {passage}")], SCHEMA)
    got = {r.doc_id: (r.kept, r.longest_repeat, r.covered_words) for r in rules.quality_rules(docs).collect()}
    assert got == {1: (True, 0, 0), 2: (False, 101, 202)}


def test_accepted_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(20))), 3), (2, "short", 4)], "doc_id long, text string, kept int")
    assert [tuple(r)[2] for r in rules.accepted(docs).collect()] == [3]
    assert rules.accepted(docs.limit(0)).collect() == [] and rules.quality_rules(docs.limit(0)).collect() == []
