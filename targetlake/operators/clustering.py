"""Grouping of rows by how alike they are in several measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(df: DataFrame, traits: Sequence[str]) -> list[Column]:
    """Each trait with mean 0 and standard deviation 1 over the rows that have it.

    A missing value, and every value of a constant trait, is 0: it tells nothing."""
    stats = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in traits for f in (F.avg, F.stddev_pop)]).first()
    out = []
    for c in traits:
        mean, deviation = stats[f"avg_{c}"], stats[f"stddev_pop_{c}"]
        varies = deviation is not None and deviation > 1e-9 * max(1.0, abs(mean))
        out.append(F.coalesce((F.col(c) - mean) / deviation, F.lit(0.0)) if varies else F.lit(0.0))
    return out


def _distances(point: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[sum((x - F.lit(float(c))) ** 2 for x, c in zip(point, centre)) for centre in centres])


def profile_groups(df: DataFrame, traits: Sequence[str], name: str, groups: int = 3, rounds: int = 100) -> DataFrame:
    """``df`` with the number of each row's group, by k-means over its scaled traits.

    The first centres are the means of equally large slices of the rows in order of the sum
    of their traits, so a rerun gives the same groups.  A group that loses all its rows starts again
    at the row farthest from any centre.  Each round is one aggregate of a row per group; store
    ``df`` before if it is costly to compute.  Rows with equal traits share a group."""
    point = scaled(df, traits)
    rows = df.select(*[x.alias(f"x{i}") for i, x in enumerate(point)])
    axes = [F.col(f"x{i}") for i in range(len(traits))]
    total = sum(axes[1:], axes[0])
    cuts = rows.agg(F.percentile(total, F.array(*[F.lit(i / groups) for i in range(1, groups)]))).first()[0] or []
    number = sum((F.when(total > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    centres: list[tuple] = [(0.0,) * len(traits)] * groups
    for _ in range(rounds):
        near = _distances(axes, centres)
        far = F.max(F.struct(F.array_min(near).alias("distance"), F.array(*axes).alias("point")))
        found = rows.groupBy(number.alias("number")).agg(*[F.avg(x) for x in axes], far).collect()
        after: list[tuple | None] = [None] * groups
        for row in found:
            after[row[0]] = tuple(row[1:-1])
        if None in after and found:
            after[after.index(None)] = tuple(max(row[-1] for row in found)["point"])
        after = [new or old for new, old in zip(after, centres)]
        moved = max(abs(a - b) for new, old in zip(after, centres) for a, b in zip(new, old))
        centres = after
        near = _distances(axes, centres)
        number = (F.array_position(near, F.array_min(near)) - 1).cast("int")
        if moved < 1e-9:
            break
    near = _distances(point, centres)
    return df.withColumn(name, (F.array_position(near, F.array_min(near)) - 1).cast("int"))
