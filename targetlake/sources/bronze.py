"""Bronze: append-only, versioned snapshots of the landing tables.

Every run appends the whole table under a new ``ingest_id`` partition (and the
period, where the table has one), so history is never overwritten.  The latest
snapshot per period is found from the partition columns alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from targetlake.operators.conform import run_timestamp, stamp_lineage
from targetlake.session import with_setting
from targetlake.sources.tables import WriteStats

OPEN_FILES = 16  # periods a task writes at once; rows of further periods are sorted


def new_ingest_id(run_ts: dt.datetime | None = None) -> str:
    """A unique ingest id that sorts by run time (microseconds, then a random tail)."""
    ts = run_timestamp(run_ts).astimezone(dt.timezone.utc)
    return f"{ts:%Y%m%dT%H%M%S%f}Z-{uuid.uuid4().hex[:8]}"


def append_snapshot(
    df: DataFrame,
    path: str,
    ingest_id: str,
    run_ts: dt.datetime | None = None,
    period: str = "ano",
) -> WriteStats:
    """Append ``df`` unchanged plus ``data_ingestao_datalake`` as a new snapshot.

    Partitioned by ``period`` (when the table has it; NULL periods get their
    own partition) and ``ingest_id``.  Appends only: earlier snapshots are not
    touched.  The row count and the distinct non-NULL periods written (a
    handful of values) are observed during the write itself; the periods come
    back sorted in ``WriteStats.extra["periods"]``.
    """
    out = stamp_lineage(df, run_ts).withColumn("ingest_id", F.lit(ingest_id))
    has_period = period in df.columns
    parts = [period, "ingest_id"] if has_period else ["ingest_id"]
    obs = Observation(f"append-{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if has_period:
        metrics.append(F.array_sort(F.collect_set(F.col(period))).alias("periods"))
    out = out.observe(obs, *metrics)
    # With a file open for each of the few periods, tasks need not sort their rows by period first.
    with with_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES):
        out.write.format("parquet").mode("append").partitionBy(*parts).save(path)
    try:
        got = dict(obs.get)
    except Exception:
        got = {"rows": df.count()}
        if has_period:
            got["periods"] = sorted(r[0] for r in df.select(period).where(F.col(period).isNotNull()).distinct().collect())
    periods = list(got.get("periods") or []) if has_period else None
    return WriteStats(rows=int(got.get("rows", 0) or 0), partitions=0, extra={"periods": periods})


def latest_snapshot(snapshots: DataFrame, period: str = "ano") -> DataFrame:
    """Per period (NULL being one value), the whole snapshot with the greatest
    ``ingest_id`` that holds that period.

    Rows deleted by a later load disappear, because the newer snapshot is taken
    whole; a period missing from a newer load keeps its older snapshot.  The
    choice, one id per period, is made from the partition columns alone and then
    filters on them by value, so older snapshots are never opened.
    """
    if period not in snapshots.columns:
        return snapshots.where(F.col("ingest_id") == F.lit(snapshots.agg(F.max("ingest_id")).first()[0]))
    chosen = F.lit(False)
    for value, newest in snapshots.groupBy(period).agg(F.max("ingest_id")).collect():
        same = F.col(period).isNull() if value is None else F.col(period) == F.lit(value)
        chosen = chosen | (same & (F.col("ingest_id") == F.lit(newest)))
    return snapshots.where(chosen)
