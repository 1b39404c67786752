"""Quality rules on repetition inside a document, from its suffix array of words.

Suffixes that are neighbours in suffix order share the longest prefixes; an interval of
suffixes with a common prefix is a substring that repeats. The deepest interval that holds
a suffix gives the longest repeat that starts there, and the union of these repeats is the
repeated part of the text. A document is rejected when too much of it is repeated or when
one repeat is too long, besides two plain rules: too few words, or too many words inside
repeated five-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import suffix, text

MIN_WORDS = 10
WINDOW = 5
MAX_WINDOW_PERCENT = 20
#: Repeats of at least this many words count towards the covered share.
PASSAGE = 20
MAX_COVERED_PERCENT = 10
MAX_LONGEST = 100

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, covered_words long, longest_repeat long"
)


def repeated_lines(value: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in (value or "").split("\n") if line.strip(text.SPACES)]
    return len(lines) - len(set(lines))


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one span."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text.text_bytes(batch.column("text"))
    starts, ends, first_word = text.words(data, offsets)
    n_words = np.diff(first_word)
    row = np.repeat(np.arange(len(n_words)), n_words)
    # A row's number is part of each symbol, so nothing repeats across documents.
    symbols = text.mix(text.word_hashes(data, starts, ends) + text.mix(row.astype(np.uint64)))
    found, shared = suffix.repeated_suffixes(symbols, WINDOW)
    deepest = np.maximum(shared, np.append(shared[1:], 0)) if len(found) else shared
    longest = np.zeros(len(n_words), np.int64)
    np.maximum.at(longest, row[found], deepest)

    def repeated(least: int) -> np.ndarray:
        keep = deepest >= least
        return text.row_sums(covered(found[keep], deepest[keep], len(row)), first_word)

    in_windows, in_passages = repeated(WINDOW), repeated(PASSAGE)
    failed = (n_words < MIN_WORDS) | (100 * in_windows > MAX_WINDOW_PERCENT * n_words)
    kept = ~failed & (100 * in_passages <= MAX_COVERED_PERCENT * n_words) & (longest <= MAX_LONGEST)
    characters = ~text.IS_SPACE[data] & ((data & 0xC0) != 0x80)
    return pa.RecordBatch.from_pydict({
        "doc_id": batch.column("doc_id").cast(pa.int64()),
        "n_words": n_words.astype(np.int64),
        "word_chars": text.row_sums(characters, offsets),
        "n_symbols": text.row_sums(_SYMBOL[data], offsets),
        "n_dup_lines": pa.array([repeated_lines(x) for x in batch.column("text").to_pylist()], pa.int64()),
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": kept,
        "covered_words": in_passages,
        "longest_repeat": longest,
    })


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row of measures per document, with the verdict ``kept``.

    Reads ``doc_id`` and ``text``; other columns do not matter. Null and empty texts have no
    words and are rejected; rows are judged one by one, so repeated rows and ids give
    repeated results, and an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(measure, text.slices(batches))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``quality_rules`` keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            yield batch.filter(measure(batch).column("kept"))

    return docs.mapInArrow(run, docs.schema)
