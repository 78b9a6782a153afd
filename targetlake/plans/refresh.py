"""Refreshing the lake from what is new in Bronze, and auditing what changed.

The lake records which load each Silver table and year was built from.  A refresh compares
the record with the newest loads in Bronze and rebuilds only what differs: those Silver
years, then the Gold tables that depend on them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetlake.operators.conform import run_timestamp
from targetlake.operators.revisions import revised_keys
from targetlake.plans import literacy as L
from targetlake.plans import pipeline as P
from targetlake.plans.lake import LiteracyLake
from targetlake.plans.schemas import SILVER_SCHEMAS
from targetlake.sources.tables import read_optional, read_table, replace_slice, table_exists, write_partitions

LOADS_SCHEMA = "tabela string, ano int, ingest_id string"
RESULT_KEYS = ("ano", "id_municipio", "serie", "rede")


def _loads_path(layout: P.LakeLayout) -> str:
    return os.path.join(layout.root, "control", "cargas")


def newest_loads(spark: SparkSession, layout: P.LakeLayout) -> dict[tuple[str, int], str]:
    """The newest Bronze load of each table and year that has Silver output.

    Taken from the partition columns.  Rows without a year never reach Silver."""
    out = {}
    for table in L.SILVER_TABLES:
        if table_exists(spark, layout.bronze(table)):
            loads = read_table(spark, layout.bronze(table)).where("ano is not null").groupBy(F.col("ano").cast("int"))
            out |= {(table, year): newest for year, newest in loads.agg(F.max("ingest_id")).collect()}
    return out


def built_loads(spark: SparkSession, layout: P.LakeLayout) -> dict[tuple[str, int], str]:
    """The load that each stored Silver table and year was last built from."""
    schema = spark.createDataFrame([], LOADS_SCHEMA).schema
    loads = read_optional(spark, _loads_path(layout), schema).groupBy("tabela", "ano").agg(F.max("ingest_id"))
    return {(table, year): load for table, year, load in loads.collect()}


def rebuild_silver_years(lake: LiteracyLake, layout: P.LakeLayout, table: str, years: list[int]) -> None:
    """Replace some years of a Silver table whole: states that the new rows lack disappear."""
    conformed = lake.conformed(table)
    annotated = conformed.annotated.where(F.col("ano").isin(years)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = L.split_conformed(annotated, conformed.accepted.columns)
        P.write_quarantine(split.quarantined, layout, "silver", table, whole=False)
        if not L.SILVER_PARTITIONS[table]:
            replace_slice(lake.spark, layout.silver(table), split.accepted, SILVER_SCHEMAS[table])
            return
        inner = [c for c in L.SILVER_PARTITIONS[table] if c != "ano"]
        for year in years:
            rows = split.accepted.where(F.col("ano") == year).drop("ano")
            write_partitions(rows, os.path.join(layout.silver(table), f"ano={year}"), inner, mode="overwrite")
    finally:
        annotated.unpersist()


def refresh_from_bronze(spark: SparkSession, layout: P.LakeLayout, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the Silver tables and years that a newer Bronze load holds, then the Gold tables
    and years that depend on them; all of them in an empty lake.

    Other partitions keep their files.  Loads of lookup tables and of tables without Silver output
    rebuild nothing.  What was built is recorded last, so a refresh that stops midway is done
    again by the next.  Returns every stored table and year: ``camada``, ``tabela``, ``ano``,
    ``linhas`` and whether this refresh rewrote it (``reconstruido``).
    """
    run_ts = run_timestamp(run_ts)
    newest, built = newest_loads(spark, layout), built_loads(spark, layout)
    changed = sorted(key for key, load in newest.items() if built.get(key) != load)
    rewritten: dict[str, set[int]] = {}
    if changed:
        lake = LiteracyLake(spark, None, run_ts, source=P.bronze_source(spark, layout))
        silver = sorted({table for table, _ in changed})
        P.side_by_side(*[lambda t=t: rebuild_silver_years(lake, layout, t, [y for table, y in changed if table == t]) for t in silver])
        P.incremental_refresh(spark, layout, lake.table("ibge_uf_map"), changed, run_ts)
        record = spark.createDataFrame([(*key, newest[key]) for key in changed], LOADS_SCHEMA)
        write_partitions(record.coalesce(1), _loads_path(layout), (), mode="append")
        for table, year in changed:
            for name in (table, *L.GOLD_DEPENDENCIES[table]):
                rewritten.setdefault(name, set()).add(year)
    return stored_years(spark, layout, rewritten)


def stored_years(spark: SparkSession, layout: P.LakeLayout, rewritten: dict[str, set[int]]) -> DataFrame:
    """Rows of each stored Silver and Gold table by year, and whether it is among ``rewritten``.
    The national scorecard is always rewritten whole."""
    stored = [("silver", t, P.read_silver(spark, layout, t)) for t in L.SILVER_TABLES]
    stored += [("gold", t, P.read_gold(spark, layout, t)) for t in L.GOLD_TABLES]
    out = None
    for layer, table, rows in stored:
        years = rewritten.get(table, set())
        anew = F.lit(bool(years)) if table == L.GOLD_SCORECARD_BRASIL else F.col("ano").isin(sorted(years))
        counts = rows.where("ano is not null").groupBy("ano").agg(F.count(F.lit(1)).alias("linhas"))
        part = counts.select(
            F.lit(layer).alias("camada"), F.lit(table).alias("tabela"), F.col("ano").cast("int").alias("ano"), "linhas", anew.alias("reconstruido")
        )
        out = part if out is None else out.unionByName(part)
    return out


def republished_results(spark: SparkSession, layout: P.LakeLayout, older: str, newer: str) -> DataFrame:
    """What the source added, removed or corrected in the municipal results between two Bronze
    loads, with the earlier and later rates."""
    snapshots = read_table(spark, layout.bronze("municipio")).withColumn("ano", F.col("ano").cast("int"))
    load = lambda name: snapshots.where(F.col("ingest_id") == name).drop("ingest_id", "data_ingestao_datalake")
    return revised_keys(load(older), load(newer), RESULT_KEYS, "taxa_alfabetizacao")
