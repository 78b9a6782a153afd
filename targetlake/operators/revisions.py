"""What changed between two versions of a table.

Rows are compared as multisets: a repeated row counts as often as it occurs, NULL equals
NULL and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revised_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """One row per key whose rows differ between two versions, in any column or in number.

    Beside the keys: ``situacao`` (``novo``, ``removido`` or ``alterado``), the key's rows in each
    version (``linhas_antes``, ``linhas_depois``) and its non-NULL values of ``measure`` there,
    ascending (``taxas_antes``, ``taxas_depois``).  Equal rows are counted before anything is
    gathered, so a key gathers its different rows only.
    """
    columns = before.columns
    sides = before.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        after.select(*columns, F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))

    def values(side: str):
        repeated = F.when(F.col(measure).isNotNull(), F.array_repeat(F.col(measure), F.col(side).cast("int")))
        return F.array_sort(F.flatten(F.collect_list(repeated)))

    found = rows.groupBy(*keys).agg(
        F.max(F.col("__old") != F.col("__new")).alias("__differs"),
        F.sum("__old").alias("linhas_antes"),
        F.sum("__new").alias("linhas_depois"),
        values("__old").alias("taxas_antes"),
        values("__new").alias("taxas_depois"),
    )
    situation = F.when(F.col("linhas_antes") == 0, "novo").when(F.col("linhas_depois") == 0, "removido").otherwise("alterado")
    return found.where("__differs").select(
        *keys, situation.alias("situacao"), "linhas_antes", "linhas_depois", "taxas_antes", "taxas_depois"
    )


def compare_rows(stored: DataFrame, rebuilt: DataFrame, flag: str, tolerance: float = 1e-9) -> DataFrame:
    """Every row of ``stored``, with whether ``rebuilt`` holds it equally often, and the rows that
    only ``rebuilt`` has, with false.

    Doubles are equal within a relative ``tolerance``.  Rows alike in everything else are
    sorted by their doubles; a step beyond the tolerance begins a new kind of row, and the
    rows of each kind are counted on both sides.
    """
    doubles = [c for c, kind in stored.dtypes if kind == "double"]
    exact = [F.col(c) for c in stored.columns if c not in doubles] + [F.col(c).isNull() for c in doubles]
    sides = stored.withColumn("__stored", F.lit(1)).unionByName(rebuilt.select(*stored.columns).withColumn("__stored", F.lit(0)))
    order = Window.partitionBy(*exact).orderBy(*[F.round(c, 6) for c in doubles], *doubles, F.lit(0))
    apart = F.lit(False)
    for c in doubles:
        last = F.lag(c).over(order)
        apart = apart | F.coalesce(F.abs(F.col(c) - last) > tolerance * F.greatest(F.abs(c), F.abs(last)), F.lit(False))
    kinds = sides.withColumn("__step", apart.cast("int")).withColumn("__kind", F.sum("__step").over(order))
    same = Window.partitionBy(*exact, "__kind")
    counted = kinds.withColumn("__n", F.count(F.lit(1)).over(same)).withColumn("__held", F.sum("__stored").over(same))
    return counted.where("__stored = 1 or __held = 0").select(*stored.columns, (F.col("__n") == 2 * F.col("__held")).alias(flag))
