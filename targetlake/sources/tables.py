"""Silver and Gold table storage on Parquet folders.

* :func:`write_partitions` overwrites only the partitions present in the new
  rows (dynamic partition overwrite); other partitions stay as they were.
* :func:`read_table` reads a table whole or for some periods, restoring the
  partition columns with their declared types; the period filter becomes a
  partition filter, so other periods are never listed or read.
* :func:`read_optional` is the same, but a table that does not exist yet reads
  as an empty frame of the declared schema.
* :func:`replace_slice` rewrites an unpartitioned table from itself through a
  staging copy, so the table is never lost mid-write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class WriteStats:
    """Rows written, distinct partition-value combinations written, and any
    extra metrics observed during the write."""

    rows: int
    partitions: int
    extra: dict | None = None


def _not_null(columns: Sequence[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "dynamic",
    extra_metrics: dict | None = None,
    counted: bool = True,
) -> WriteStats | None:
    """Write ``df`` as Parquet under ``path``.

    With ``partition_by`` and ``mode="dynamic"`` only the partitions present in
    ``df`` are replaced.  Rows with a NULL partition value are not written (no
    partition is ever named for NULL).  ``mode="overwrite"`` replaces the whole
    table; ``mode="append"`` adds files.

    The rows are rebalanced on the partition columns before writing: adaptive
    execution splits a partition that holds a large share of the rows over
    several tasks while keeping few files per partition.  Row and partition
    counts are observed during the write itself, without a second pass.  Streaming
    micro-batches, where they cannot always be read back, write with ``counted=False``
    and get none.
    """
    parts = list(partition_by)
    data = df.where(_not_null(parts)) if parts else df
    obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if parts:
        metrics.append(F.size(F.collect_set(F.struct(*parts))).alias("partitions"))
    metrics += [m.alias(name) for name, m in (extra_metrics or {}).items()]
    if counted:
        data = data.observe(obs, *metrics)
    if parts:
        data = data.hint("rebalance", *parts)
    writer = data.write.format("parquet")
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        writer = writer.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)
    if not counted:
        return None
    got = _observed(obs, df, parts, extra_metrics)
    rows = int(got.get("rows", 0) or 0)
    extra = {name: got.get(name) for name in (extra_metrics or {})}
    partitions = int(got.get("partitions", 0) or 0) if parts else 1
    return WriteStats(rows=rows, partitions=partitions, extra=extra)


def _observed(obs: Observation, df: DataFrame, parts: Sequence[str], extra_metrics: dict | None) -> dict:
    """The metrics observed during a write.

    Inside some streaming micro-batches the observed row cannot be read back;
    the same figures are then computed from the written rows instead.
    """
    try:
        return dict(obs.get)
    except Exception:
        data = df.where(_not_null(parts)) if parts else df
        aggs = [F.count(F.lit(1)).alias("rows")]
        if parts:
            aggs.append(F.count_distinct(F.struct(*parts)).alias("partitions"))
        aggs += [m.alias(name) for name, m in (extra_metrics or {}).items()]
        return data.agg(*aggs).first().asDict()


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    periods: Sequence[int] | None = None,
    period: str = "ano",
) -> DataFrame:
    """Read a stored table, optionally only some periods.

    With ``schema`` the partition columns come back with the declared types
    (and columns in the declared order) rather than inferred ones.
    """
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    if periods is not None:
        df = df.where(F.col(period).isin(list(periods)))
    return df


def read_optional(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    periods: Sequence[int] | None = None,
    period: str = "ano",
) -> DataFrame:
    """:func:`read_table`, but a missing table reads as an empty typed frame."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema, periods, period)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table folder exists (using the session's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (a staging copy)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def remove_own_files(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    """Delete files by name from a folder this process created in the same run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    with ThreadPoolExecutor(16) as pool:  # a store answers many requests at once
        list(pool.map(lambda name: fs.delete(path(folder, name), False), names))


def replace_slice(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    schema: T.StructType,
    period: str = "ano",
    sort: bool = True,
) -> WriteStats:
    """Replace the periods present in ``new_rows`` of an unpartitioned table.

    The result is the stored rows whose period is not among the new rows'
    periods (a NULL period is kept), plus all new rows, sorted by period with
    NULLs last.  Spark cannot overwrite a path it is reading from, so the
    merged result is first written to a staging folder next to the table,
    then copied over the table from there, and the staging copy is removed.
    If the copy fails, the staging folder still holds the complete result.
    """
    current = read_optional(spark, path, schema)
    new = new_rows.select(*schema.fieldNames())
    periods = new.select(period).where(F.col(period).isNotNull()).distinct()
    kept = current.join(F.broadcast(periods), current[period].eqNullSafe(periods[period]), "left_anti")
    merged = kept.unionByName(new)
    if sort:
        merged = merged.orderBy(F.col(period).asc_nulls_last())
    staging = f"{path.rstrip('/')}__staging_{uuid.uuid4().hex[:12]}"
    write_partitions(merged, staging, (), mode="overwrite")
    staged = read_table(spark, staging, schema)
    if sort:
        staged = staged.orderBy(F.col(period).asc_nulls_last())
    stats = write_partitions(staged, path, (), mode="overwrite")
    remove_own_folder(spark, staging)
    return stats


def available_periods(df: DataFrame, period: str = "ano") -> DataFrame:
    """Distinct non-NULL periods of a table, ascending."""
    return df.select(period).where(F.col(period).isNotNull()).distinct().orderBy(period)
