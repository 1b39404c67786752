"""City names with typing errors, and the names that were meant.

Names within two edits of each other share a text that is left of both after taking out two
characters at most. Each name is filed under all such texts of its beginning, so that only
names that meet there are compared, never all names of a state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.integrity import normal_city

# Characters of a name that its index texts are made from. Two edits anywhere in a name change
# its beginning by two characters at most, so long names need no more texts than others.
BEGINNING = 14
EDITS = 2
# How many times the rows of a misspelt name the right one has at least.
MORE_ROWS = 10


def city_names(places: DataFrame) -> DataFrame:
    """Counts rows of ``state, city`` under the normal form of both, as ``state, name, rows``.
    Further columns of the places are kept apart. Rows without a state or city are left out."""
    others = [c for c in places.columns if c not in ("state", "city")]
    filled = places.where("state IS NOT NULL AND city IS NOT NULL")
    spelt = filled.groupBy(F.upper(F.trim("state")).alias("state"), "city", *others).agg(F.count(F.lit(1)).alias("rows"))
    return spelt.withColumn("name", normal_city("city")).groupBy("state", "name", *others).agg(F.sum("rows").alias("rows"))


def _without_one(texts: Column) -> Column:
    """All texts of an array, and each of them without one of its characters."""
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.concat(
        F.array(t),
        F.transform(
            F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
        ),
    ))))


def misspelt_names(names: DataFrame) -> DataFrame:
    """Names that lie within two edits (a character added, removed or replaced) of another name
    of their state with at least ten times the rows: ``state, name, correct_name, edits, rows``.

    ``names`` holds ``state, name, rows``; rows of one name are added up. The name with the
    fewest edits is taken as meant, then that with the most rows, then the smallest.
    """
    counted = names.groupBy("state", "name").agg(F.sum("rows").alias("rows"))
    texts = F.array(F.substring("name", 1, BEGINNING))
    for _ in range(EDITS):
        texts = _without_one(texts)
    filed = counted.withColumn("_text", F.explode(texts))
    meant = filed.where(F.col("rows") >= MORE_ROWS).select(
        "state", "_text", F.col("name").alias("correct_name"), F.col("rows").alias("_rows")
    )
    near = filed.join(meant, ["state", "_text"]).where(
        (F.col("_rows") >= MORE_ROWS * F.col("rows")) & (F.abs(F.length("name") - F.length("correct_name")) <= EDITS)
    )
    edits = F.levenshtein("name", "correct_name", EDITS)
    best = F.min(F.struct(edits.alias("edits"), (-F.col("_rows")).alias("order"), "correct_name"))
    return near.where(edits > 0).groupBy("state", "name", "rows").agg(best.alias("_best")).select(
        "state", "name", "_best.correct_name", "_best.edits", "rows"
    )
