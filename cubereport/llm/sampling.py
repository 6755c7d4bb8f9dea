"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_weights(counts: dict, size: int) -> dict:
    """How many rows of its class each sampled row stands for, if ``size`` rows are drawn.

    Classes are drawn in proportion to their rows, but at least a fifth of an even
    share of the sample is kept for each; a smaller class is drawn whole.
    """
    total, least = sum(counts.values()), size // (5 * max(1, len(counts)))
    if total <= size:
        return dict.fromkeys(counts, 1.0)
    rare = {c: min(n, least) for c, n in counts.items() if n * size < least * total}
    common = (total - sum(counts[c] for c in rare)) / (size - sum(rare.values()))
    return {c: n / rare[c] if c in rare else common for c, n in counts.items()}


def hashed_sample(rows: DataFrame, key: str, size: int, by: str | None = None) -> DataFrame:
    """At most ``size`` rows, those whose key has the smallest hash.

    With ``by``, a column without nulls, rare classes are drawn more densely, as
    ``class_weights`` says, and the column ``weight`` is added. Rows that cannot be
    in the sample are filtered out where they are read, so that each task sends its
    share of the sample only, however many tasks there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000_007)) / 1_000_000_007
    if by is None:
        share = (1.2 * size + 50) / max(1, rows.count())
        return rows.where(place < share).orderBy(place, key).limit(size)
    weights = class_weights({r[0]: r[1] for r in rows.groupBy(by).count().collect()}, size)
    if not weights:
        return rows.withColumn("weight", F.lit(1.0)).limit(0)
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col(by)]
    rank = F.when(F.col("weight") > 1, place * F.col("weight")).otherwise(0.0)
    return rows.withColumn("weight", weight).where(rank < 1.2 + 50 / size).orderBy(rank, place, key).limit(size)
