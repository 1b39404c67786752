"""Interleaving the sources of a corpus to target weights by Pfair scheduling.

Each source's documents, in a fixed shuffled order, are cut into blocks of equal text. With
weight w, block k of a source is released at time k / w (rounded down) and due at
(k + 1) / w (rounded up). One block is run per time slot, always the released one with the
earliest deadline, and then every source is within one block of its share at all times.

Weights are whole parts of a period, after which the schedule repeats. So one period is
worked out per set of active sources, and any document finds its slot from its own block
number. When a source runs out, the others go on with their weights scaled up: every
document is placed exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 65_536
PERIOD = 10_000
#: Without given weights, a source weighs as its size to this power: small ones count more.
EXPONENT = 0.5
#: Each source is summed up in this many parts, so that no source is held in one task.
PARTS = 4_096


def shares(weights: list[float], period: int) -> list[int]:
    """The period's slots dealt out by weight, each within one slot of its exact part. Only a
    source whose part is less than one slot gets more, namely one."""
    period, total = max(period, 2 * len(weights)), sum(weights)
    exact = [w / total * period for w in weights]
    out = [max(1, int(x + 1e-9)) for x in exact]
    while (rest := period - sum(out)) != 0:
        step = 1 if rest > 0 else -1
        by_gap = sorted((s for s in range(len(out)) if out[s] + step > 0), key=lambda s: step * (out[s] - exact[s]))
        for s in by_gap[:abs(rest)]:
            out[s] += step
    return out


def one_period(parts: list[int]) -> list[list[int]]:
    """For each source, the slots of its blocks in one period: earliest deadline first."""
    period = sum(parts)
    released: list[list[tuple[int, int]]] = [[] for _ in range(period)]
    for source, part in enumerate(parts):
        for k in range(part):
            released[k * period // part].append((-(-(k + 1) * period // part), source))
    due: list[tuple[int, int]] = []
    slots: list[list[int]] = [[] for _ in parts]
    for slot in range(period):
        for block in released[slot]:
            heapq.heappush(due, block)
        slots[heapq.heappop(due)[1]].append(slot)
    return slots


def schedule(blocks: list[int], weights: list[float], period: int = PERIOD) -> list[list[tuple]]:
    """For each source, its stretches of the schedule: first block, first slot, the period's
    length, and the slots of its blocks in a period. A stretch ends when a source runs out."""
    left, time = list(blocks), 0
    stretches: list[list[tuple]] = [[] for _ in blocks]
    while active := [s for s, n in enumerate(left) if n]:
        parts = shares([weights[s] for s in active], period)
        slots, length = one_period(parts), sum(parts)
        whole = min(left[s] // part for s, part in zip(active, parts))
        for s, own, part in zip(active, slots, parts):
            stretches[s].append((blocks[s] - left[s], time, length, own))
            left[s] -= whole * part
        # The last, partial period ends with the first source that has no block left.
        if all(left[s] for s in active):
            end = min(own[left[s] - 1] for s, own in zip(active, slots) if left[s] <= len(own)) + 1
            for s, own in zip(active, slots):
                left[s] -= int(np.searchsorted(own, end))
            time += end
        time += whole * length
    return stretches


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS,
        period: int = PERIOD, size: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``block``, the row's block within its source,
    and ``slot``, its place in the mixed order; ``place`` orders the rows of a slot.

    Reads ``doc_id``, ``source`` and the text column ``size``. Null is a source of its own;
    null and empty texts fall into the block of the text before them. Sources without a
    given weight get the least one given. Repeated rows are placed once each, an empty table
    gives an empty one, and columns named like the three new ones are replaced. The number
    of sources must be small enough for a table of them on Spark's driver.
    """
    own = [c for c in docs.columns if c not in ("block", "slot", "place")]
    chars = F.coalesce(F.length(size), F.lit(0)).cast("long")
    sized = docs.select(*own, chars.alias("_chars"), F.xxhash64("doc_id").alias("_order"))
    sized = sized.withColumn("_part", F.pmod("_order", F.lit(PARTS)))
    parts = sized.groupBy("source", "_part").agg(F.sum("_chars").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("_sum").alias("n")).collect()}
    names = sorted(totals, key=lambda name: (name is not None, name))
    wanted = [totals[n] ** EXPONENT or 1.0 for n in names] if not weights else [
        weights.get(n, min(weights.values())) for n in names
    ]
    stretches = dict(zip(names, schedule([totals[n] // block_chars + 1 for n in names], wanted, period)))

    within = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "_chars").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = (
        sized.withColumn("place", F.sum("_chars").over(within) - F.col("_chars"))
        .join(parts.select(F.col("source").alias("_source"), F.col("_part").alias("_own"), "_before"),
              F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_own")))
        .withColumn("place", F.col("place") + F.col("_before"))
        .select(*own, "place")
        .withColumn("block", F.floor(F.col("place") / block_chars))
    )
    return placed.withColumn("slot", _slots(stretches)("source", "block")).select(*own, "block", "slot", "place")


def _slots(stretches: Mapping[str | None, list[tuple]]):
    """The slot of a block, for columns of sources and block numbers."""

    @F.arrow_udf("long")
    def slot(source: pa.Array, block: pa.Array) -> pa.Array:
        numbers = block.to_numpy(zero_copy_only=False)
        coded = source.dictionary_encode(null_encoding="encode")
        codes, out = coded.indices.to_numpy(zero_copy_only=False), np.zeros(len(numbers), np.int64)
        for code, name in enumerate(coded.dictionary.to_pylist()):
            own, rows = stretches[name], np.flatnonzero(codes == code)
            stretch = np.searchsorted([s[0] for s in own], numbers[rows], "right") - 1
            for at in np.unique(stretch).tolist():
                (first, time, length, slots), here = own[at], rows[stretch == at]
                periods, rest = np.divmod(numbers[here] - first, len(slots))
                out[here] = time + periods * length + np.array(slots)[rest]
        return pa.array(out)

    return slot
