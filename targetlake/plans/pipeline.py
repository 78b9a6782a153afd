"""Pipeline steps that compose the Silver/Gold builders with storage.

Layout below one lake root::

    bronze/<table>/ano=<y>/ingest_id=<id>/     versioned landing snapshots
    bronze/eventos/ano=<y>/                     landed correction events
    silver/<table>/ano=<y>[/uf=<s>]/            conformed tables
    gold/<table>/ano=<y>[/uf=<s>]/              scorecards and gap tables
    quarantine/<layer>/<table>/                 rows left out, with a reason
    checkpoints/<stream>/                       streaming progress

Every step handles all requested years in one plan per table and writes with
dynamic partition overwrite, so partitions it does not produce stay as they
were.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.functions.columns import code_text
from targetlake.operators import quality
from targetlake.operators.conform import run_timestamp
from targetlake.plans import literacy as L
from targetlake.plans.lake import LiteracyLake
from targetlake.plans.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS
from targetlake.sources import bronze
from targetlake.sources.tables import available_periods, read_optional, read_table, replace_slice, write_partitions

# Keys of the duplicate check per Silver table.
SILVER_DUPLICATE_KEYS = {
    "municipio": ("id_municipio", "ano", "rede_codigo"),
    "uf": ("sigla_uf", "ano", "rede_codigo"),
    "meta_alfabetizacao_municipio": ("id_municipio", "ano"),
    "meta_alfabetizacao_uf": ("sigla_uf", "ano"),
    "meta_alfabetizacao_brasil": ("ano",),
}
# Columns of the NULL check per Silver table.
SILVER_NULL_COLUMNS = {
    "municipio": ("id_municipio", "ano", "rede", "taxa_alfabetizacao"),
    "uf": ("sigla_uf", "ano", "rede", "taxa_alfabetizacao"),
    "meta_alfabetizacao_municipio": ("id_municipio", "ano", "taxa_alfabetizacao"),
    "meta_alfabetizacao_uf": ("sigla_uf", "ano", "taxa_alfabetizacao"),
}


class LakeLayout:
    """Paths of the stored tables below one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def bronze(self, table: str) -> str:
        return os.path.join(self.root, "bronze", table)

    def silver(self, table: str) -> str:
        return os.path.join(self.root, "silver", table)

    def gold(self, table: str) -> str:
        return os.path.join(self.root, "gold", table)

    def quarantine(self, layer: str, table: str) -> str:
        return os.path.join(self.root, "quarantine", layer, table)

    def checkpoint(self, stream: str) -> str:
        return os.path.join(self.root, "checkpoints", stream)

    def catalog(self) -> str:
        return os.path.join(self.root, "catalog")


def read_silver(spark: SparkSession, layout: LakeLayout, table: str, years: Sequence[int] | None = None) -> DataFrame:
    return read_optional(spark, layout.silver(table), SILVER_SCHEMAS[table], years)


def read_gold(spark: SparkSession, layout: LakeLayout, table: str, years: Sequence[int] | None = None) -> DataFrame:
    return read_optional(spark, layout.gold(table), GOLD_SCHEMAS[table], years)


def write_quarantine(df: DataFrame, layout: LakeLayout, layer: str, table: str, whole: bool) -> int:
    """Store left-out rows (with their ``_motivo``) in the quarantine table and count them.

    A build of the ``whole`` table replaces what earlier builds left out; a build of some
    years adds to it."""
    held = df.withColumn("_tabela", F.lit(table))
    return write_partitions(held, layout.quarantine(layer, table), (), mode="overwrite" if whole else "append").rows


# ---------------------------------------------------------------- Silver


def _each_table(fn, tables: Iterable[str], parallel: int) -> list:
    """Run ``fn(table)`` for independent tables, submitting up to ``parallel``
    Spark jobs at once (the cluster runs their tasks side by side); results
    keep the order of ``tables``."""
    tables = list(tables)
    if parallel <= 1 or len(tables) <= 1:
        return [fn(t) for t in tables]
    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        return list(pool.map(fn, tables))


def side_by_side(*actions):
    """Run independent Spark actions concurrently; return their results in order."""
    return _each_table(lambda action: action(), actions, len(actions))


def build_silver(
    lake: LiteracyLake,
    layout: LakeLayout,
    tables: Iterable[str] = L.SILVER_TABLES,
    years: Sequence[int] | None = None,
    replace: bool = False,
    parallel: int = 4,
) -> list[tuple]:
    """Conform and store Silver tables; quarantine what is left out.

    Partitioned tables are written with dynamic partition overwrite (only the
    rebuilt partitions change).  The national table is unpartitioned: the
    years of the new load replace their rows and other years stay.  With
    ``replace`` every table starts from empty, so partitions that the new rows
    do not produce are gone afterwards.  Tables are independent, so
    their jobs are submitted side by side.  Returns report rows
    ``(camada, tabela, linhas, particoes, quarentena)``.
    """
    spark = lake.spark

    def one(table: str) -> tuple:
        conformed = lake.conformed(table)
        annotated = conformed.annotated
        if years is not None:
            annotated = annotated.where(F.col("ano").isNull() | F.col("ano").isin(list(years)))
        # Both outputs come from one pass over the conformed rows.
        annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            split = L.split_conformed(annotated, conformed.accepted.columns)
            held = write_quarantine(split.quarantined, layout, "silver", table, years is None)
            accepted = split.accepted
            parts = L.SILVER_PARTITIONS[table]
            if parts:
                stats = write_partitions(accepted, layout.silver(table), parts, mode="overwrite" if replace else "dynamic")
            elif replace:
                stats = write_partitions(
                    accepted.orderBy(F.col("ano").asc_nulls_last()), layout.silver(table), (), mode="overwrite"
                )
            else:
                stats = replace_slice(spark, layout.silver(table), accepted, SILVER_SCHEMAS[table])
        finally:
            annotated.unpersist()
        return ("silver", table, stats.rows, stats.partitions, held)

    return _each_table(one, tables, parallel)


# ---------------------------------------------------------------- Gold


def gold_frames(
    spark: SparkSession,
    layout: LakeLayout,
    table: str,
    years: Sequence[int] | None,
    run_ts: dt.datetime | None,
    state_map: DataFrame,
    states: Sequence[str] | None = None,
) -> L.Conformed:
    """Build one Gold table from stored Silver, for some years or all.

    With ``states`` only those partitions of municipal results are read."""

    def s(t: str) -> DataFrame:
        rows = read_silver(spark, layout, t, years)
        return rows if states is None or "uf" not in L.SILVER_PARTITIONS[t] else rows.where(F.col("uf").isin(list(states)))

    empty = spark.createDataFrame([], "x int")
    if table == L.GOLD_SCORECARD_MUNICIPAL:
        return L.gold_scorecard_municipal(s("meta_alfabetizacao_municipio"), s("municipio"), state_map, run_ts)
    if table == L.GOLD_SCORECARD_UF:
        return L.gold_scorecard_uf(s("meta_alfabetizacao_uf"), s("uf"), run_ts)
    if table == L.GOLD_SCORECARD_BRASIL:
        return L.Conformed(L.gold_scorecard_brasil(read_silver(spark, layout, "meta_alfabetizacao_brasil"), run_ts), empty)
    if table == L.GOLD_GAP_MUNICIPAL:
        return L.Conformed(L.gold_gap_municipal(s("municipio")), empty)
    if table == L.GOLD_GAP_UF:
        return L.Conformed(L.gold_gap_uf(s("uf")), empty)
    raise KeyError(table)


def build_gold(
    spark: SparkSession,
    layout: LakeLayout,
    state_map: DataFrame,
    tables: Iterable[str] = L.GOLD_TABLES,
    years: Sequence[int] | None = None,
    run_ts: dt.datetime | None = None,
    parallel: int = 4,
    replace: bool = False,
) -> list[tuple]:
    """Build and store Gold tables from stored Silver, for some years or all.

    Partitioned tables use dynamic partition overwrite, or start from empty with
    ``replace``; the national scorecard is rewritten whole.  Rows left out (no year, unmapped state) are counted
    and quarantined.  Gold tables are independent of each other, so their jobs
    are submitted side by side.
    """
    run_ts = run_timestamp(run_ts)

    def one(table: str) -> tuple:
        built = gold_frames(spark, layout, table, years, run_ts, state_map)
        parts = L.GOLD_PARTITIONS[table]
        held = 0
        if table in (L.GOLD_SCORECARD_MUNICIPAL, L.GOLD_SCORECARD_UF):
            held = write_quarantine(built.quarantined, layout, "gold", table, years is None)
        if parts:
            stats = write_partitions(built.accepted, layout.gold(table), parts, mode="overwrite" if replace else "dynamic")
        else:
            stats = write_partitions(built.accepted, layout.gold(table), (), mode="overwrite")
        return ("gold", table, stats.rows, stats.partitions, held)

    return _each_table(one, tables, parallel)


REPORT_SCHEMA = "camada string, tabela string, linhas bigint, particoes bigint, quarentena bigint"


def full_backfill(
    spark: SparkSession, landing_root: str, layout: LakeLayout, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Rebuild the five Silver and five Gold tables for every year.

    Pupil microdata, the dictionary and the crosswalks never reach Silver
    output.  Streamed values in Silver are replaced by batch values, also where
    only an event had created a partition.
    """
    lake = LiteracyLake(spark, landing_root, run_ts)
    report = build_silver(lake, layout, replace=True)
    report += build_gold(spark, layout, lake.table("ibge_uf_map"), run_ts=lake.run_ts, replace=True)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def incremental_refresh(
    spark: SparkSession,
    layout: LakeLayout,
    state_map: DataFrame,
    changes: Iterable[tuple[str, int]],
    run_ts: dt.datetime | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Rebuild only the Gold tables and years that depend on changed Silver.

    ``changes`` holds ``(silver_table, ano)`` pairs.  Lookup tables refresh
    nothing.  The national scorecard is rewritten whole (``ano`` NULL in the
    report).  A rebuilt year that comes out empty replaces the stored year
    with no rows.  Returns ``(tabela, ano, linhas)`` per rebuilt table-year.
    """
    run_ts = run_timestamp(run_ts)
    wanted: dict[str, set[int]] = {}
    for table, year in changes:
        for gold in L.GOLD_DEPENDENCIES.get(table, ()):
            wanted.setdefault(gold, set()).add(int(year))

    def one(gold: str) -> list[tuple]:
        years = sorted(wanted[gold])
        if gold == L.GOLD_SCORECARD_BRASIL:
            built = gold_frames(spark, layout, gold, None, run_ts, state_map).accepted
            stats = write_partitions(built, layout.gold(gold), (), mode="overwrite")
            return [(gold, None, stats.rows)]
        return [(gold, year, replace_year(spark, layout, gold, year, run_ts, state_map)) for year in years]

    # The dependent Gold tables are independent of each other.
    rebuilt = _each_table(one, [g for g in L.GOLD_TABLES if g in wanted], parallel)
    rows = [row for table_rows in rebuilt for row in table_rows]
    return spark.createDataFrame(rows, "tabela string, ano int, linhas bigint")


def replace_year(
    spark: SparkSession, layout: LakeLayout, gold: str, year: int, run_ts: dt.datetime, state_map: DataFrame
) -> int:
    """Rebuild one year of a partitioned Gold table and return its rows.

    The year's folder is overwritten whole, so states that the new rows no
    longer hold disappear, and a year without rows is left empty.
    """
    built = gold_frames(spark, layout, gold, [year], run_ts, state_map).accepted.where(F.col("ano") == year).drop("ano")
    inner = [p for p in L.GOLD_PARTITIONS[gold] if p != "ano"]
    return write_partitions(built, os.path.join(layout.gold(gold), f"ano={year}"), inner, mode="overwrite").rows


def refresh_states(
    spark: SparkSession,
    layout: LakeLayout,
    state_map: DataFrame,
    touched: Iterable[tuple[int, str]],
    run_ts: dt.datetime | None = None,
) -> None:
    """Rebuild both municipal Gold tables for the ``(ano, uf)`` pairs whose results changed.

    Partitions of other states keep their files.  A year that Gold does not hold yet is
    built whole.
    """
    run_ts = run_timestamp(run_ts)
    by_year: dict[int, set[str]] = {}
    for year, state in touched:
        by_year.setdefault(year, set()).add(state)

    def one(gold: str) -> None:
        stored = {r["ano"] for r in available_periods(read_gold(spark, layout, gold, sorted(by_year))).collect()}
        for year, states in sorted(by_year.items()):
            if year not in stored:
                replace_year(spark, layout, gold, year, run_ts, state_map)
                continue
            state_rows = state_map.where(F.col("uf").isin(list(states)))
            built = gold_frames(spark, layout, gold, [year], run_ts, state_rows, sorted(states)).accepted
            write_partitions(built, layout.gold(gold), L.GOLD_PARTITIONS[gold], counted=False)

    _each_table(one, L.GOLD_DEPENDENCIES["municipio"], parallel=2)


# ---------------------------------------------------------------- Bronze batch


def ingest_landing(
    spark: SparkSession,
    landing_root: str,
    layout: LakeLayout,
    tables: Iterable[str] = L.LANDING_TABLES,
    run_ts: dt.datetime | None = None,
    ingest_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Append one snapshot of each allow-listed landing table to Bronze.

    One failing table is reported and does not stop the others.  Returns
    ``(tabela, status, linhas, anos, erro)`` per table.
    """
    run_ts = run_timestamp(run_ts)
    ingest_id = ingest_id or bronze.new_ingest_id(run_ts)
    lake = LiteracyLake(spark, landing_root, run_ts, fmt)
    report = []
    for table in tables:
        try:
            df = lake.table(table)
            stats = bronze.append_snapshot(df, layout.bronze(table), ingest_id, run_ts)
            report.append((table, "sucesso", stats.rows, stats.extra["periods"], None))
        except Exception as e:
            # A failing table is reported; the others are still ingested.
            report.append((table, "erro", None, None, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(report, "tabela string, status string, linhas bigint, anos array<int>, erro string")


def bronze_source(spark: SparkSession, layout: LakeLayout):
    """A table source reading the newest Bronze snapshot of each table and year,
    without the Bronze-only columns (stamp and ingest id)."""

    def table(name: str) -> DataFrame:
        snaps = read_table(spark, layout.bronze(name))
        if "ano" in snaps.columns:
            snaps = snaps.withColumn("ano", F.col("ano").cast("int"))
        latest = bronze.latest_snapshot(snaps)
        return latest.drop("data_ingestao_datalake", "ingest_id")

    return table


def silver_from_bronze(
    spark: SparkSession, layout: LakeLayout, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Conform the five Silver tables from the newest Bronze snapshots."""
    lake = LiteracyLake(spark, None, run_ts, source=bronze_source(spark, layout))
    return spark.createDataFrame(build_silver(lake, layout, replace=True), REPORT_SCHEMA)


def quarantine_summary(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Rows left out of each Silver and Gold table, per reason and year.

    Reads the quarantine tables the builders wrote; rows
    ``(camada, tabela, motivo, ano, linhas)``.
    """
    from targetlake.sources.tables import table_exists

    parts = []
    for layer, tables in (("silver", L.SILVER_TABLES), ("gold", (L.GOLD_SCORECARD_MUNICIPAL, L.GOLD_SCORECARD_UF))):
        for table in tables:
            path = layout.quarantine(layer, table)
            if not table_exists(spark, path):
                continue
            held = spark.read.parquet(path)
            parts.append(
                held.groupBy(F.col("_motivo").alias("motivo"), F.col("ano").cast("int").alias("ano"))
                .agg(F.count(F.lit(1)).alias("linhas"))
                .select(F.lit(layer).alias("camada"), F.lit(table).alias("tabela"), "motivo", "ano", "linhas")
            )
    if not parts:
        return spark.createDataFrame([], "camada string, tabela string, motivo string, ano int, linhas bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- quality


# Result and target tables whose keys must match, and the network the targets are for.
SILVER_PAIRS = (
    ("municipio", "meta_alfabetizacao_municipio", L.MUNICIPAL_NETWORK),
    ("uf", "meta_alfabetizacao_uf", L.PUBLIC_NETWORK),
)


def quality_checks(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate, NULL, decoding and two-way integrity checks over Silver.

    Rows ``(verificacao, tabela, assunto, valor)``.  Each table is scanned once: its rows
    are counted per key, the keys of all tables meet in one aggregate, and that holds
    every finding.  Nothing is cached.
    """
    labels: dict[str, tuple] = {}

    def named(count: Column, *label: str) -> Column:
        column = f"__{len(labels)}"
        labels[column] = label
        return count.alias(column)

    parts = []
    for name, df in silver.items():
        keys = SILVER_DUPLICATE_KEYS[name]
        counts = [named(F.count(F.lit(1)) - 1, "duplicidade", name, ",".join(keys))]
        counts += [named(F.count_if(quality.is_missing(df, c)), "nulos", name, c) for c in SILVER_NULL_COLUMNS.get(name, ())]
        pair = next((p for p in SILVER_PAIRS if name in p), (name, None, None))
        is_result = F.lit(False)
        if name == pair[0] and pair[1]:
            is_result = F.coalesce(F.max(F.col("rede") == pair[2]), F.lit(False))
            for c in L.CODED_RESULT_COLUMNS:
                undecoded = F.col(f"{c}_codigo").isNotNull() & F.col(c).isNull()
                counts.append(named(F.count_if(undecoded), "decodificacao", name, c))
        per_key = df.groupBy(*keys).agg(*counts, is_result.alias("result"), F.lit(name == pair[1]).alias("target"))
        shared = F.array(*[code_text(F.col(k)) for k in keys[:2]]).alias("key")
        parts.append(per_key.select(F.lit(pair[0]).alias("pair"), shared, "result", "target", *[c for c in per_key.columns if c in labels]))

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = [F.sum(c).alias(c) for c in labels]
    keyed = every.groupBy("pair", "key").agg(*totals, F.max("result").alias("result"), F.max("target").alias("target"))
    found = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in labels]
    for results, targets, _ in SILVER_PAIRS:
        if results in silver and targets in silver:
            key = ",".join(SILVER_DUPLICATE_KEYS[targets])
            here = F.col("pair") == results
            found.append(named(F.count_if(here & F.col("result") & ~F.col("target")), "sem_meta", results, key))
            found.append(named(F.count_if(here & F.col("target") & ~F.col("result")), "sem_resultado", results, key))
    return quality.long_report(keyed.agg(*found), labels, ("verificacao", "tabela", "assunto"), "valor")
