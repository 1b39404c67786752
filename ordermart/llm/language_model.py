"""Scoring text with a Katz backoff model of word pairs.

A word after a known one has its pair count, discounted as Good and Turing estimate; what
the discounts free goes to the words never seen there, in proportion to their own chance.
Both parts of every distribution sum to one exactly.

* Single words: every word of the training texts has its own discounted count; words never
  seen share what is left. The most frequent ones are a table of bounded size that every task
  holds, and the counts of all others are joined to the shards that need them.
* Pairs: tokens are sent to shards by their first word, several thousand packed in one row.
  The shards first count their pairs, to which one set of discounts is fitted, and then score
  their tokens. Shards hold about equally many tokens: the pairs of a word with too many of
  them are dealt out by the next word, and what they add up to is put together in between.

Scores don't depend on the size of the table or of the shards.

A text starts after, and ends with, an end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text
from ordermart.session import work_dir

#: Words in the table at most, and pair tokens in a shard, about. They bound a task's memory.
TABLE_WORDS = 1_000_000
SHARD_TOKENS = 1_000_000
#: Counts above this are trusted as they are.
DISCOUNTED = 5

END = np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The table of frequent words, most frequent first, and what the corpus adds up to."""

    hashes: np.ndarray  # sorted
    codes: np.ndarray  # place in the table of each hash
    counts: np.ndarray  # by place
    chances: np.ndarray  # by place, and last that of a word never seen
    tokens: int
    types: int
    weights: np.ndarray = np.zeros(DISCOUNTED + 2)  # chance for each time a word occurs, by its count

    def code(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the table, or beyond it that in the second array returned, which
        has the hashes of all other words."""
        known = np.zeros(len(hashes), bool)
        codes = np.empty(len(hashes), np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            codes[known] = self.codes[at[known]]
        others, place = np.unique(hashes[~known], return_inverse=True)
        codes[~known] = len(self.hashes) + place
        return codes, others

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """The chance of single words from their counts."""
        return np.where(counts > 0, discounted(counts, self.weights), self.chances[-1])


class Pairs(NamedTuple):
    """What the pairs of all shards add up to: the discounts, and for each word whose pairs are
    dealt out over several shards its tokens, discounted tokens and next words' own chances."""

    share: np.ndarray
    first: np.ndarray
    total: np.ndarray
    kept: np.ndarray
    seen: np.ndarray


def frequencies(counts: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """How often each count up to ``DISCOUNTED + 1`` occurs, and last all larger ones."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), words, DISCOUNTED + 3).astype(float)


def discounts(of: np.ndarray) -> np.ndarray:
    """The share that stays of each count up to ``DISCOUNTED`` (and all of larger ones), by
    Good and Turing's estimate as Katz scales it, from the counts' frequencies. Where too few
    counts make that fall outside 0 to 1, half a count is taken off."""
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / of[1]
        kept = ((r + 1) * of[r + 1] / (r * of[r]) - tail) / (1 - tail)
    good = np.isfinite(kept) & (kept > 0) & (kept < 1)
    return np.concatenate([[1.0], np.where(good, kept, 1 - 0.5 / r), [1.0]])


def discounted(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    return counts * share[np.minimum(counts, DISCOUNTED + 1)]


def doc_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a batch, each text's end included, and where texts start."""
    data, offsets = text.text_bytes(batch.column("text"))
    data = _LOWER[data]
    starts, ends, first = text.words(data, offsets)
    hashes = np.insert(text.word_hashes(data, starts, ends), first[1:], END)
    return hashes, first + np.arange(len(first))


def learn_words(training: DataFrame) -> tuple[Words, DataFrame]:
    """Counts all words of the training texts; returns the table and the other words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            words, n = np.unique(doc_tokens(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")
    ).checkpoint()
    # How many words have each count: few rows, as a corpus of n words has under sqrt(2n) counts.
    sizes = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()), reverse=True)
    tokens, types = sum(n * words for n, words in sizes), sum(words for _, words in sizes)
    held, least = 0, 1
    for n, words in sizes:
        if held + words > TABLE_WORDS:
            least = n + 1
            break
        held += words
    table = counts.where(F.col("n") >= least).toArrow()
    hashes, n = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.lexsort((hashes, -n))
    hashes, n = hashes[order], n[order]
    by_hash = np.argsort(hashes)
    each, of = np.array(sizes, np.int64).reshape(-1, 2).T
    weights = discounts(frequencies(each, of)) / max(1, tokens)
    # The end of a text alone may be all there is; something is always left for other words.
    weights *= min(1.0, (1 - 1 / (tokens + 1)) / max((discounted(each, weights) * of).sum(), 1e-300))
    rest = 1 - (discounted(each, weights) * of).sum()
    chances = np.append(discounted(n, weights), rest)
    return Words(hashes[by_hash], by_hash, n, chances, tokens, types, weights), counts.where(F.col("n") < least)


def split(first: np.ndarray, words: Words) -> np.ndarray:
    """Over how many parts the pairs of each first word, given by its code, are dealt out."""
    parts = np.ones(len(first), np.int64)
    known = first < len(words.counts)
    parts[known] = -(-words.counts[first[known]] // SHARD_TOKENS)
    return parts


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


def count_pairs(pair: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different pairs, their counts, and the second word's own chance in each."""
    types, example, n = np.unique(pair, return_index=True, return_counts=True)
    return types, n, alone[example]


def score_shard(
    first: np.ndarray, second: np.ndarray, learned: np.ndarray, words: Words,
    alone: np.ndarray | None = None, pairs: Pairs | None = None,
) -> np.ndarray:
    """The log10 chance of each second word after its first, from the pairs marked as learned.

    ``alone`` has the second words' own chances, by default those of the table. All pairs of a
    first word are in the same shard, but for those that ``pairs`` has the sums of; without it,
    this is the only shard.
    """
    if alone is None:
        alone = words.chances[np.minimum(second, len(words.counts))]
    pair = first << 32 | second
    types, n, chance = count_pairs(pair[learned], alone[learned])
    if pairs is None:
        pairs = Pairs(discounts(frequencies(n)), *4 * [np.zeros(0, np.int64)])
    kept = discounted(n, pairs.share)
    contexts, of = np.unique(types >> 32, return_inverse=True)
    own = ~np.isin(contexts, pairs.first)
    contexts, total, mass, seen = (
        np.append(here[own], everywhere) for here, everywhere in zip(
            (contexts, *(np.bincount(of, x, len(contexts)) for x in (n, kept, chance))), pairs[1:]
        )
    )
    order = np.argsort(contexts)
    contexts, total, mass, seen = contexts[order], total[order], mass[order], seen[order]
    # A context whose counts are all trusted still leaves one part for new words.
    unit = np.minimum(1 / total, 1 / (total + 1) * total / mass)
    out = alone.copy()
    at, known = look_up(contexts, first)
    out[known] *= ((1 - unit * mass) / (1 - seen))[at[known]]
    place, known = look_up(types, pair)
    out[known] = kept[place[known]] * unit[at[known]]
    return np.log10(out)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learns from the texts for which ``held_out`` is false and scores all.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (of single words with half a count added to each) and
    ``score``, both as log10 of the whole text's chance. Reads ``doc_id`` and ``text``, in
    which A to Z are lower-cased. Null and empty texts are an end token alone, a null
    ``held_out`` counts as false, repeated rows give repeated results and an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    work_dir(spark)
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    words, others = learn_words(rows.where(~F.col("held_out")))
    shared = spark.sparkContext.broadcast(words)
    shards = words.tokens // SHARD_TOKENS + 1
    floor = words.tokens + 0.5 * (words.types + 1)

    size = len(words.counts)

    def pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Codes of tokens and of the ones before them, their shards, each text's row and
        length, and the words outside the table."""
        table = shared.value
        hashes, starts = doc_tokens(batch)
        second, rare = table.code(hashes)

        def before(values: np.ndarray) -> np.ndarray:
            out = np.roll(values, 1)
            out[starts[:-1]] = values[-1]  # an end token, as at the end of every text
            return out

        first = before(second)
        shard = text.mix(before(hashes) ^ hashes % split(first, table).astype(np.uint64)) % np.uint64(shards)
        keys, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "held_out"))
        return *(x.astype(np.int32) for x in (first, second, shard)), keys, held, np.diff(starts), rare

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in text.packs(batches, pairs):
            before = 0
            for first, second, *_, rare in found:
                for codes in (first, second):
                    codes[codes >= size] += before
                before += len(rare)
            first, second, shard, keys, held, sizes, rare = map(np.concatenate, zip(*found))
            order = np.argsort(shard, kind="stable")
            first, second, row = first[order], second[order], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            # The rows' keys travel once, and come back with the scores of all shards.
            number = int((keys.view(np.uint64) * text.powers(len(keys))).sum() >> np.uint64(1))
            packed = [(number % shards, number, None, None, None, keys.tobytes(), None)]
            for at in np.flatnonzero(np.diff(bounds)).tolist():
                own = slice(bounds[at], bounds[at + 1])
                both = np.concatenate([first[own], second[own]])
                outside = both >= size
                used, place = np.unique(both[outside], return_inverse=True)
                both[outside] = size + place
                here, n = np.unique(row[own], return_counts=True)
                n = np.where(held[here], -n, n)  # below zero for texts that are held out
                packed.append((at, number, *map(text.pack, np.split(both, 2)), rare[used - size].tobytes(), text.pack(here), text.pack(n)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*packed), 2 * [pa.int64()] + 5 * [pa.binary()])],
                ["shard", "pack", "first", "second", "words", "rows", "n"],
            )

    def wanted(all_pairs: bool) -> Callable:
        """Finds the words outside the table that come second in each shard, or only those after
        first words whose pairs are dealt out."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text.slices(batches):
                first, second, shard, *_, rare = pairs(batch)
                use = second >= size
                if not all_pairs:
                    use &= split(first, shared.value) > 1
                found = np.unique(shard[use].astype(np.int64) << 32 | second[use] - size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found >> 32), pa.array(rare[found & 0xFFFFFFFF].view(np.int64))], ["shard", "word"]
                )

        return find

    def by_shard(texts: DataFrame, all_pairs: bool, work: Callable, schema: str) -> DataFrame:
        """Calls ``work`` with the tokens of each shard and its words outside the table."""
        texts = texts.select("row", "text", "held_out")
        tokens = texts.mapInArrow(
            spread, "shard long, pack long, first binary, second binary, words binary, rows binary, n binary"
        )
        counts = texts.mapInArrow(wanted(all_pairs), "shard long, word long").join(others, "word")
        return tokens.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(work, schema)

    def unpacked(shard: pa.Table, counts: pa.Table) -> tuple[np.ndarray, ...]:
        """First and second words of a shard, and the second ones' own chances."""
        own = [np.frombuffer(v, np.uint64) for v in shard.column("words").to_pylist()]
        rare, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_inverse=True)
        codes = []
        for column in ("first", "second"):
            before, parts = 0, []
            for value, known in zip(shard.column(column).to_pylist(), own):
                part = text.unpack(value)
                outside = part >= size
                part[outside] = size + place[part[outside] - size + before]
                before += len(known)
                parts.append(part)
            codes.append(np.concatenate([np.zeros(0, np.int64), *parts]))
        word, example = np.unique(counts.column("word").to_numpy().view(np.uint64), return_index=True)
        at, known = look_up(word, rare)
        n = np.zeros(len(rare), np.int64)
        n[known] = counts.column("n").to_numpy()[example][at[known]]
        table = shared.value
        return *codes, np.append(table.chances[:size], table.chance(n))[codes[1]]

    def learn(shard: pa.Table, counts: pa.Table) -> pa.Table:
        """How often each count of a pair occurs in the shard, and then the same, and the next
        words' own chances, for each first word whose pairs are dealt out."""
        first, second, alone = unpacked(shard.filter(shard.column("n").is_valid()), counts)
        types, n, chance = count_pairs(first << 32 | second, alone)
        context = types >> 32
        out = [(-1, int(n.sum()), frequencies(n).tolist(), 0.0)]
        for word in np.unique(context[split(context, shared.value) > 1]).tolist():
            own = context == word
            out.append((word, int(n[own].sum()), frequencies(n[own]).tolist(), float(chance[own].sum())))
        return pa.table(dict(zip(("first", "total", "times", "seen"), map(pa.array, zip(*out)))))

    found = by_shard(
        rows.where(~F.col("held_out")), False, learn, "first long, total long, times array<double>, seen double"
    ).collect()  # a row for each shard, and for each part of a word that is dealt out
    times = np.array([r.times for r in found if r.first < 0]).reshape(-1, DISCOUNTED + 3).sum(axis=0)
    share = discounts(times)
    dealt = [r for r in found if r.first >= 0]
    firsts, of = np.unique(np.array([r.first for r in dealt], np.int64), return_inverse=True)
    off = np.append(np.arange(DISCOUNTED + 1) * (1 - share[:-1]), [0, 0])  # what is taken off each count
    total, kept, seen = (np.bincount(of, np.array(x, float), len(firsts)) for x in (
        [r.total for r in dealt], [r.total - off @ r.times for r in dealt], [r.seen for r in dealt]
    ))
    learned = spark.sparkContext.broadcast(Pairs(share, firsts, total, kept, seen))

    def score(shard: pa.Table, counts: pa.Table) -> pa.Table:
        keys = shard.filter(shard.column("n").is_null()).select(["pack", "rows"])
        shard = shard.filter(shard.column("n").is_valid())
        out = [(p, r, None) for p, r in zip(*(keys.column(c).to_pylist() for c in ("pack", "rows")))]
        if len(shard):
            first, second, alone = unpacked(shard, counts)
            sizes = [text.unpack(v) for v in shard.column("n").to_pylist()]
            n = np.concatenate(sizes)
            logs = score_shard(first, second, np.repeat(n > 0, np.abs(n)), shared.value, alone, learned.value)
            sums = np.add.reduceat(logs, np.cumsum(np.abs(n)) - np.abs(n)).astype(np.float32)
            parts = np.split(sums, np.cumsum([len(c) for c in sizes])[:-1])
            out += zip(shard.column("pack").to_pylist(), shard.column("rows").to_pylist(), (p.tobytes() for p in parts))
        return pa.table({c: pa.array(v, t) for c, v, t in zip(("pack", "rows", "sums"), zip(*out), (pa.int64(), pa.binary(), pa.binary()))})

    def add(pack: pa.Table) -> pa.Table:
        """The scores of a pack's rows over all shards. Copies of a pack have equal scores."""
        keys, rows, sums = None, [], []
        for row, part in zip(pack.column("rows").to_pylist(), pack.column("sums").to_pylist()):
            if part is None:
                keys = np.frombuffer(row, np.int64)
            else:
                rows.append(text.unpack(row))
                sums.append(np.frombuffer(part, np.float32))
        total = np.bincount(np.concatenate(rows), np.concatenate(sums), len(keys))
        return pa.table({"row": keys, "score": total})

    scores = by_shard(rows, True, score, "pack long, rows binary, sums binary").groupBy("pack").applyInArrow(
        add, "row long, score double"
    )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words outside the table."""
        table = shared.value
        logs = np.append(np.log10((table.counts + 0.5) / floor), 0)
        for batch in text.slices(batches):
            hashes, starts = doc_tokens(batch)
            code = np.minimum(table.code(hashes)[0], len(table.counts))
            known = code < len(table.counts)
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            keys = batch.column("row").to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array(keys), pa.array(text.mix(keys.view(np.uint64)).view(np.int64)), pa.array(np.diff(starts)),
                pa.array(text.row_sums(known, starts)), pa.array(np.add.reduceat(logs[code], starts[:-1])),
            ], names)
            outside = np.flatnonzero(~known)
            none = np.zeros(len(outside), np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[row[outside]]), pa.array(hashes[outside].view(np.int64)), pa.array(none), pa.array(none), pa.array(none * 0.0),
            ], names)

    names = ["row", "word", "n_tokens", "n_known", "base"]
    alone = rows.select("row", "text").mapInArrow(single, "row long, word long, n_tokens long, n_known long, base double")
    outside = F.col("n_tokens") == 0
    count = F.coalesce("n", F.lit(0))
    alone = alone.join(others, "word", "left").select(
        "row", "n_tokens", F.when(outside, (count > 0).cast("long")).otherwise(F.col("n_known")).alias("n_known"),
        F.when(outside, F.log10((count + 0.5) / floor)).otherwise(F.col("base")).alias("base"), F.lit(0.0).alias("score"),
    )
    none = F.lit(0).cast("long")
    sums = alone.unionByName(
        scores.select("row", none.alias("n_tokens"), none.alias("n_known"), F.lit(0.0).alias("base"), "score")
    ).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    # Equal rows have one sum over all of them, so each gets its part.
    copies = rows.groupBy("row", "doc_id", "held_out").agg(F.count(F.lit(1)).alias("copies"))

    def part(column: str) -> Column:
        return F.col(column) / F.col("copies")

    return copies.join(sums, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "held_out", part("n_tokens").cast("long").alias("n_tokens"), part("n_known").cast("long").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), part("base").alias("base_score"), part("score").alias("score"),
    )
