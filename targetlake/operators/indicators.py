"""Indicator operators: own-period targets, target metrics, segment pivots,
segment gaps and ranked reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetlake.functions.columns import all_null, nan_to_null, own_period_value, recode


def period_columns(df: DataFrame, prefix: str) -> dict[int, str]:
    """The wide per-period columns ``<prefix><period>`` of a frame, by period."""
    pattern = re.compile(re.escape(prefix) + r"(\d+)$")
    found = {}
    for name in df.columns:
        m = pattern.match(name)
        if m:
            found[int(m.group(1))] = name
    return found


def period_target(
    df: DataFrame,
    period: str = "ano",
    prefix: str = "meta_alfabetizacao_",
    output: str = "meta_alfabetizacao",
    drop_wide: bool = True,
) -> DataFrame:
    """Read each row's own-period target out of wide per-period columns.

    The value of ``<prefix><period>`` for the row's period; NULL when the
    period is NULL or has no column.  NaN counts as NULL.  A literal map per
    row, so no shuffle and no UDF.
    """
    wide = period_columns(df, prefix)
    out = df.withColumn(output, nan_to_null(own_period_value(period, wide)) if wide else F.lit(None).cast("double"))
    return out.drop(*wide.values()) if drop_wide else out


def target_metrics(
    df: DataFrame,
    actual: str = "taxa_alfabetizacao",
    target: str = "meta_alfabetizacao",
    participation: str = "percentual_participacao",
    threshold: float = 85.0,
) -> DataFrame:
    """Coverage flags, a low-reliability flag and the deficit.

    ``possui_resultado``/``possui_meta``: the actual/target is present.
    ``baixa_confiabilidade``: participation strictly below ``threshold``; a
    missing participation gives false, so the three flags are never NULL.
    ``deficit_meta`` = actual - target, negative when behind, NULL if either
    side is missing.
    """
    return df.withColumns(
        {
            "possui_resultado": F.col(actual).isNotNull(),
            "possui_meta": F.col(target).isNotNull(),
            "baixa_confiabilidade": F.coalesce(F.col(participation) < F.lit(threshold), F.lit(False)),
            "deficit_meta": F.col(actual) - F.col(target),
        }
    )


def segment_pivot(
    df: DataFrame,
    keys: Sequence[str],
    segment: str,
    suffixes: Mapping[str, str],
    measures: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pivot measures by segment into ``<measure>_<suffix>`` columns.

    ``suffixes`` maps segment values (exact text) to column suffixes; other
    segments are ignored.  Each cell is the mean of the non-NULL values of
    that segment's rows (duplicates counted each time).  Rows whose cells are
    all NULL are dropped.  ``carry`` columns are functionally dependent on the
    keys and are kept (their greatest value).

    This is one hash aggregate with conditional means, so partial aggregation
    runs before the shuffle and a hot key costs one row per task.
    """
    seg = "__segment"
    base = df.withColumn(seg, recode(segment, suffixes)).where(F.col(seg).isNotNull())
    aggs: list[Column] = []
    names: list[str] = []
    for m in measures:
        for suffix in dict.fromkeys(suffixes.values()):
            name = f"{m}_{suffix}"
            aggs.append(F.avg(F.when(F.col(seg) == suffix, nan_to_null(F.col(m)))).alias(name))
            names.append(name)
    aggs += [F.max(c).alias(c) for c in carry]
    return base.groupBy(*keys).agg(*aggs).where(~all_null(names))


def segment_gap(
    df: DataFrame,
    measures: Sequence[str],
    minuend: str = "municipal",
    subtrahend: str = "estadual",
) -> DataFrame:
    """``gap_<m>_<minuend>_<subtrahend>`` = ``<m>_<minuend>`` - ``<m>_<subtrahend>``
    for each measure; NULL when either side is NULL."""
    return df.withColumns(
        {
            f"gap_{m}_{minuend}_{subtrahend}": F.col(f"{m}_{minuend}") - F.col(f"{m}_{subtrahend}")
            for m in measures
        }
    )


def ranked(
    df: DataFrame,
    order: Sequence[Column],
    limit: int | None = None,
    position: str = "posicao",
) -> DataFrame:
    """Number rows from 1 in ``order``; keep the first ``limit`` when given.

    With a limit, Spark runs a per-task top-k before gathering, so only
    ``limit`` rows per task cross the network.
    """
    src = df.orderBy(*order).limit(limit) if limit is not None else df
    w = Window.orderBy(*order)
    return src.withColumn(position, F.row_number().over(w)).select(
        position, *[c for c in df.columns]
    )
