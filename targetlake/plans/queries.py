"""Named queries over a landing folder.

Each query is a function ``(spark, landing_root) -> DataFrame``.  It reads the
landing tables, derives what it needs with Spark and returns a lazy result;
queries that must store tables write them below the session's shared folder
(see :mod:`targetlake.session`) and return what they read back.

The Silver and Gold tables a query starts from are built in the same plan from
the landing data, so Catalyst prunes and pushes filters through the whole
chain (for instance, a 2024 report reads only 2024 rows of every input).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetlake.functions.columns import code_text, recode
from targetlake.operators import conform, indicators, profiling, quality
from targetlake.operators.revisions import compare_rows
from targetlake.plans import analyses
from targetlake.plans import literacy as L
from targetlake.plans import reports
from targetlake.plans import pipeline as P
from targetlake.plans.lake import LiteracyLake
from targetlake.plans.schemas import GOLD_SCHEMAS
from targetlake.session import new_workspace
from targetlake.sources import bronze, tables
from targetlake.sources.catalog import publish

YEAR = 2024

FACT_TABLES = (
    "municipio",
    "uf",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
    "alunos",
)


def _lake(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> LiteracyLake:
    return LiteracyLake(spark, root, run_ts)


# ------------------------------------------------------------ conforming


def lineage_stamp(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Municipality results with ingestion time and provenance stamps."""
    lake = _lake(spark, root, run_ts)
    return conform.stamp_lineage(lake.table("municipio"), lake.run_ts, source="batch")


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Municipal targets conformed to the Silver types."""
    return conform.conform_types(_lake(spark, root).table("meta_alfabetizacao_municipio"), ("id_municipio",))


def segment_filter(spark: SparkSession, root: str) -> DataFrame:
    """2024 Municipal and Estadual results that have a measured rate."""
    silver = _lake(spark, root).silver("municipio")
    rows = conform.segment_filter(
        silver,
        equals={"ano": YEAR},
        members={"rede": (L.MUNICIPAL_NETWORK, L.STATE_NETWORK)},
        not_null=("taxa_alfabetizacao",),
    )
    return rows.select("ano", "id_municipio", "uf", "rede", "serie_codigo", "taxa_alfabetizacao")


def network_recode(spark: SparkSession, root: str) -> DataFrame:
    """Rows per network label with the suffix the gap tables use."""
    silver = _lake(spark, root).silver("municipio")
    return (
        silver.groupBy("rede")
        .agg(F.count(F.lit(1)).alias("linhas"))
        .select("rede", recode("rede", L.NETWORK_SUFFIXES).alias("rede_sufixo"), "linhas")
    )


def period_target(spark: SparkSession, root: str) -> DataFrame:
    """Each municipal target row's own-year target."""
    t = _lake(spark, root).table("meta_alfabetizacao_municipio")
    t = indicators.period_target(t, "ano", L.TARGET_PREFIX, "meta_alfabetizacao")
    return t.select("ano", code_text("id_municipio").alias("id_municipio"), "meta_alfabetizacao")


def target_metrics(spark: SparkSession, root: str) -> DataFrame:
    """State targets with coverage, reliability and deficit."""
    t = conform.conform_types(_lake(spark, root).table("meta_alfabetizacao_uf"))
    t = indicators.period_target(t, "ano", L.TARGET_PREFIX, "meta_alfabetizacao")
    t = indicators.target_metrics(t, threshold=L.LOW_PARTICIPATION)
    return t.select(
        "ano", "sigla_uf", "taxa_alfabetizacao", "percentual_participacao", "meta_alfabetizacao",
        "possui_resultado", "possui_meta", "baixa_confiabilidade", "deficit_meta",
    )


def segment_gap(spark: SparkSession, root: str) -> DataFrame:
    """Municipal-minus-state gaps of the state network pivot."""
    pivot = L.network_pivot(_lake(spark, root).silver("uf"), "sigla_uf")
    gaps = indicators.segment_gap(pivot, L.MEASURES)
    return gaps.select(
        "sigla_uf", "ano", "gap_taxa_alfabetizacao_municipal_estadual", "gap_media_portugues_municipal_estadual"
    )


def dictionary_decode(spark: SparkSession, root: str) -> DataFrame:
    """Pupil records with every coded column decoded through the dictionary."""
    lake = _lake(spark, root)
    decoded = conform.decode_columns(
        lake.table("alunos").select("id_aluno", *L.CODED_PUPIL_COLUMNS),
        lake.table("dicionario"),
        "alunos",
        L.CODED_PUPIL_COLUMNS,
    )
    return decoded


def prefix_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Pupil records with the state of their municipality code."""
    lake = _lake(spark, root)
    pupils = lake.table("alunos").select("id_aluno", "id_municipio")
    return conform.attach_prefix_lookup(pupils, "id_municipio", lake.table("ibge_uf_map"), "ibge_code", "uf", "uf")


def name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Municipality results with their name from the name crosswalk."""
    lake = _lake(spark, root)
    rows = lake.table("municipio").select("ano", "id_municipio", "rede", "serie")
    return conform.attach_names(rows, "id_municipio", lake.table("ibge_municipios"), "codigo_municipio", "nome_municipio")


def orphan_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of municipality-years with no Municipal-network row."""
    rows = _lake(spark, root).table("municipio").select("id_municipio", "ano", "rede", "serie", "taxa_alfabetizacao")
    return quality.orphan_rows(rows, ["id_municipio", "ano"], "rede", 3)


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One Municipal-network result per municipality and year, by explicit order."""
    order = ["serie", "taxa_alfabetizacao", "media_portugues", *L.LEVEL_COLUMNS]
    rows = conform.conform_types(_lake(spark, root).table("municipio")).where(F.col("rede") == 3)
    best = conform.first_per_key(rows, ["id_municipio", "ano"], order)
    return best.select("id_municipio", "ano", *order)


def segment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean rate and score per network code, one row per municipality and year."""
    rows = _lake(spark, root).table("municipio")
    rows = rows.where(F.col("id_municipio").isNotNull() & F.col("ano").isNotNull())
    rows = rows.withColumn("__rede", F.col("rede").cast("string"))
    suffixes = {"3": "municipal", "2": "estadual", "5": "publica"}
    pivot = indicators.segment_pivot(rows, ["id_municipio", "ano"], "__rede", suffixes, L.MEASURES)
    return pivot.select(
        "id_municipio", "ano",
        "taxa_alfabetizacao_municipal", "taxa_alfabetizacao_estadual", "taxa_alfabetizacao_publica",
        "media_portugues_municipal", "media_portugues_estadual", "media_portugues_publica",
    )


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """State and national targets stacked by column name."""
    lake = _lake(spark, root)
    return conform.union_by_name(lake.table("meta_alfabetizacao_uf"), lake.table("meta_alfabetizacao_brasil"))


# ------------------------------------------------------------ profiling


def _tables(lake: LiteracyLake, names) -> dict[str, DataFrame]:
    return {n: lake.table(n) for n in names}


def dictionary_listing(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dictionary_listing(_lake(spark, root).table("dicionario"))


def dictionary_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dictionary_summary(_lake(spark, root).table("dicionario"))


def entities_per_parent(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return profiling.entities_per_parent(lake.table("municipio"), "id_municipio", lake.table("ibge_uf_map"))


def period_coverage(spark: SparkSession, root: str) -> DataFrame:
    return profiling.period_coverage(_tables(_lake(spark, root), FACT_TABLES))


NUMERIC_COLUMNS = (
    "taxa_alfabetizacao", "media_portugues", "meta_alfabetizacao_2024",
    "meta_alfabetizacao_2030", "percentual_participacao",
)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    spec = {n: (lake.table(n), NUMERIC_COLUMNS) for n in FACT_TABLES if n != "alunos"}
    spec["alunos"] = (lake.table("alunos"), ("proficiencia_lp", "peso_aluno"))
    return profiling.numeric_summary(spec)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return profiling.value_frequencies({n: (lake.table(n), ("rede", "serie")) for n in FACT_TABLES})


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return profiling.table_shapes(_tables(lake, (*L.LANDING_TABLES, L.EVENT_STAGING_TABLE)))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return profiling.column_profile(_tables(lake, (*L.LANDING_TABLES, L.EVENT_STAGING_TABLE)))


def category_presence(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return profiling.category_presence(lake.table("dicionario"), _tables(lake, ("municipio", "uf", "alunos")))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.null_profile(_tables(lake, (*L.LANDING_TABLES, L.EVENT_STAGING_TABLE)))


# ------------------------------------------------------------ data quality

DUPLICATE_KEYS = {
    "municipio": ("id_municipio", "ano", "rede"),
    "uf": ("sigla_uf", "ano", "rede"),
    "meta_alfabetizacao_municipio": ("id_municipio", "ano"),
    "meta_alfabetizacao_uf": ("sigla_uf", "ano"),
    "meta_alfabetizacao_brasil": ("ano",),
    "alunos": ("id_aluno",),
    "ibge_municipios": ("codigo_municipio",),
    "eventos_staging": ("chave",),
}


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.duplicates_report({n: (lake.table(n), k) for n, k in DUPLICATE_KEYS.items()})


def dq_nulls(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    spec = {
        "municipio": ("id_municipio", "ano", "rede", "taxa_alfabetizacao"),
        "uf": ("sigla_uf", "ano", "rede", "taxa_alfabetizacao"),
        "meta_alfabetizacao_municipio": ("id_municipio", "ano", "taxa_alfabetizacao"),
        "meta_alfabetizacao_uf": ("sigla_uf", "ano", "taxa_alfabetizacao"),
    }
    checked = {n: (lake.table(n), c) for n, c in spec.items()}
    pupils = lake.table("alunos")
    checked["alunos"] = (pupils, tuple(pupils.columns))
    return quality.nulls_report(checked)


def dq_decode_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    pupils = conform.decode_columns(lake.table("alunos"), lake.table("dicionario"), "alunos", L.CODED_PUPIL_COLUMNS)
    return quality.decode_coverage(
        {
            "municipio": (lake.silver("municipio"), L.CODED_RESULT_COLUMNS),
            "uf": (lake.silver("uf"), L.CODED_RESULT_COLUMNS),
            "alunos": (pupils, L.CODED_PUPIL_COLUMNS),
        }
    )


def _integrity_pairs(lake: LiteracyLake):
    mun = lake.silver("municipio").where(F.col("rede") == L.MUNICIPAL_NETWORK)
    st = lake.silver("uf").where(F.col("rede") == L.PUBLIC_NETWORK)
    return (
        ("municipio", "meta_alfabetizacao_municipio", mun, lake.silver("meta_alfabetizacao_municipio"), ("id_municipio", "ano")),
        ("uf", "meta_alfabetizacao_uf", st, lake.silver("meta_alfabetizacao_uf"), ("sigla_uf", "ano")),
    )


def dq_referential(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    parts = []
    for res_name, meta_name, res, meta, keys in _integrity_pairs(lake):
        parts.append(
            quality.referential_counts(res, meta, keys).select(
                F.lit(res_name).alias("resultado"),
                F.lit(meta_name).alias("meta"),
                F.col("sem_meta_correspondente").cast("bigint"),
                F.col("sem_resultado_correspondente").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1])


CODE_COLUMNS = {
    "municipio": "id_municipio",
    "meta_alfabetizacao_municipio": "id_municipio",
    "ibge_municipios": "codigo_municipio",
    "alunos": "id_municipio",
}


def dq_code_length(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.code_lengths({n: (lake.table(n), c) for n, c in CODE_COLUMNS.items()})


def dq_invalid_prefixes(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.invalid_prefixes({n: (lake.table(n), c) for n, c in CODE_COLUMNS.items()}, lake.table("ibge_uf_map"))


def dq_crosswalk_audit(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    facts = [lake.table("municipio").select("id_municipio"), lake.table("meta_alfabetizacao_municipio").select("id_municipio")]
    return quality.crosswalk_audit(lake.table("ibge_municipios"), "codigo_municipio", "nome_municipio", facts)


def dq_metadata_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    described = _tables(
        lake,
        ("municipio", "uf", "alunos", "meta_alfabetizacao_municipio", "meta_alfabetizacao_uf", "meta_alfabetizacao_brasil"),
    )
    return quality.metadata_coverage(lake.table("dicionario"), described)


def key_difference(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    res = lake.table("municipio").where(F.col("rede") == 3)
    return quality.key_difference(res, lake.table("meta_alfabetizacao_municipio"), ["id_municipio", "ano"], "sem_meta", "sem_resultado", ["id_municipio"])


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.key_overlap(lake.table("municipio"), lake.table("meta_alfabetizacao_municipio"), "id_municipio")


def dq_gaps_by_period(spark: SparkSession, root: str) -> DataFrame:
    """State target keys with no public-network result, counted per year."""
    lake = _lake(spark, root)
    _, _, res, meta, keys = _integrity_pairs(lake)[1]
    missing = quality.key_difference(res, meta, list(keys), "sem_meta", "sem_resultado", ()).where(
        F.col("lado") == "sem_resultado"
    )
    per_year = missing.groupBy(F.col("ano").alias("__ano")).agg(F.count(F.lit(1)).alias("n_ano"))
    return missing.join(per_year, missing["ano"].eqNullSafe(per_year["__ano"]), "left").select(
        "sigla_uf",
        F.col("ano").cast("int").alias("ano"),
        F.col("n_ano").cast("bigint"),
        F.coalesce(F.col("ano").cast("int") == F.lit(L.YEAR_WITHOUT_RESULTS), F.lit(False)).alias("esperado"),
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen fixed checks over the five Silver tables, one row per finding."""
    lake = _lake(spark, root)
    return P.quality_checks({n: lake.silver(n) for n in L.SILVER_TABLES})


# ------------------------------------------------------------ Gold and reports


def worst_deficits(spark: SparkSession, root: str) -> DataFrame:
    return reports.worst_deficits(_lake(spark, root).gold(L.GOLD_SCORECARD_MUNICIPAL), YEAR)


def deficit_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.deficit_ranking(_lake(spark, root).gold(L.GOLD_SCORECARD_UF), YEAR)


def national_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.national_trend(_lake(spark, root).gold(L.GOLD_SCORECARD_BRASIL))


def largest_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.largest_gaps(_lake(spark, root).gold(L.GOLD_GAP_MUNICIPAL), YEAR)


def gap_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.gap_ranking(_lake(spark, root).gold(L.GOLD_GAP_UF), YEAR)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five Gold tables, one labelled row each."""
    lake = _lake(spark, root)
    parts = [
        lake.gold(name).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
        for name in L.GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ storage


def _workspace(spark: SparkSession, label: str):
    return P.LakeLayout(new_workspace(spark, label))


def _silver_query(spark: SparkSession, root: str, table: str) -> DataFrame:
    layout = _workspace(spark, f"silver-{table}")
    P.build_silver(_lake(spark, root), layout, [table], replace=False)
    return P.read_silver(spark, layout, table)


def silver_municipio(spark: SparkSession, root: str) -> DataFrame:
    """Silver municipality results, stored by year and state and read back."""
    return _silver_query(spark, root, "municipio")


def silver_uf(spark: SparkSession, root: str) -> DataFrame:
    """Silver state results, stored by year and read back."""
    return _silver_query(spark, root, "uf")


def silver_meta_municipio(spark: SparkSession, root: str) -> DataFrame:
    """Silver municipal targets, stored by year and read back."""
    return _silver_query(spark, root, "meta_alfabetizacao_municipio")


def silver_meta_uf(spark: SparkSession, root: str) -> DataFrame:
    """Silver state targets, stored by year and read back."""
    return _silver_query(spark, root, "meta_alfabetizacao_uf")


def silver_meta_brasil(spark: SparkSession, root: str) -> DataFrame:
    """Silver national targets merged into the (new, empty) unpartitioned table."""
    return _silver_query(spark, root, "meta_alfabetizacao_brasil").orderBy(F.col("ano").asc_nulls_last())


GOLD_INPUTS = {
    L.GOLD_SCORECARD_MUNICIPAL: ("municipio", "meta_alfabetizacao_municipio"),
    L.GOLD_SCORECARD_UF: ("uf", "meta_alfabetizacao_uf"),
    L.GOLD_SCORECARD_BRASIL: ("meta_alfabetizacao_brasil",),
    L.GOLD_GAP_MUNICIPAL: ("municipio",),
    L.GOLD_GAP_UF: ("uf",),
}


def _gold_query(spark: SparkSession, root: str, gold: str) -> DataFrame:
    layout = _workspace(spark, f"gold-{gold}")
    lake = _lake(spark, root)
    P.build_silver(lake, layout, GOLD_INPUTS[gold], replace=True)
    P.build_gold(spark, layout, lake.table("ibge_uf_map"), [gold], run_ts=lake.run_ts)
    return P.read_gold(spark, layout, gold)


def gold_scorecard_municipal(spark: SparkSession, root: str) -> DataFrame:
    """Municipal scorecard stored by year and state, read back."""
    return _gold_query(spark, root, L.GOLD_SCORECARD_MUNICIPAL)


def gold_scorecard_uf(spark: SparkSession, root: str) -> DataFrame:
    """State scorecard stored by year, read back."""
    return _gold_query(spark, root, L.GOLD_SCORECARD_UF)


def gold_scorecard_brasil(spark: SparkSession, root: str) -> DataFrame:
    """National scorecard rewritten whole, read back."""
    return _gold_query(spark, root, L.GOLD_SCORECARD_BRASIL)


def gold_gap_municipal(spark: SparkSession, root: str) -> DataFrame:
    """Municipal network gaps stored by year and state, read back."""
    return _gold_query(spark, root, L.GOLD_GAP_MUNICIPAL)


def gold_gap_uf(spark: SparkSession, root: str) -> DataFrame:
    """State network gaps stored by year, read back."""
    return _gold_query(spark, root, L.GOLD_GAP_UF)


def full_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all Silver and Gold tables; one report row per written table."""
    return P.full_backfill(spark, root, _workspace(spark, "backfill"))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """After a backfill, refresh the Gold tables that depend on every year of
    Silver municipality results and state targets (as when those years were
    reloaded); other Gold tables are left alone."""
    layout = _workspace(spark, "incremental")
    lake = _lake(spark, root)
    P.full_backfill(spark, root, layout, lake.run_ts)
    changes = []
    for table in ("municipio", "meta_alfabetizacao_uf"):
        years = [r[0] for r in tables.available_periods(P.read_silver(spark, layout, table)).collect()]
        changes += [(table, y) for y in years]
    return P.incremental_refresh(spark, layout, lake.table("ibge_uf_map"), changes, lake.run_ts)


def available_periods(spark: SparkSession, root: str) -> DataFrame:
    """Years present in each stored Silver table."""
    layout = _workspace(spark, "periods")
    P.build_silver(_lake(spark, root), layout, replace=True)
    parts = [
        tables.available_periods(P.read_silver(spark, layout, t)).select(F.lit(t).alias("tabela"), F.col("ano").cast("int"))
        for t in L.SILVER_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_scan(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Stored Silver municipality results read whole (or for one year)."""
    layout = _workspace(spark, "partition-scan")
    P.build_silver(_lake(spark, root), layout, ["municipio"])
    rows = P.read_silver(spark, layout, "municipio", None if year is None else [year])
    return rows.select(
        "ano", "uf", "id_municipio", "rede", "rede_codigo", "serie_codigo", "taxa_alfabetizacao", "media_portugues"
    )


def optional_enrich(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Target rows with name and score of the Municipal network's result.

    Results are read from stored Silver with an optional scan, so a year with
    no stored results gives NULLs rather than an error.
    """
    layout = _workspace(spark, "optional-enrich")
    lake = _lake(spark, root)
    P.build_silver(lake, layout, ["municipio"])
    targets = lake.silver("meta_alfabetizacao_municipio")
    if year is not None:
        targets = targets.where(F.col("ano") == year)
    results = P.read_silver(spark, layout, "municipio", None if year is None else [year])
    best = L.network_result(results, "id_municipio", L.MUNICIPAL_NETWORK, ("nome_municipio", "media_portugues"))
    return targets.join(best, ["id_municipio", "ano"], "left").select(
        "ano", "id_municipio", "taxa_alfabetizacao", "nome_municipio", "media_portugues"
    )


def bronze_batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the nine allow-listed tables as a new Bronze snapshot; report each."""
    return P.ingest_landing(spark, root, _workspace(spark, "bronze"))


def snapshot_append(spark: SparkSession, root: str) -> DataFrame:
    """Two Bronze runs of the municipality results, read back: each row twice,
    once per run, with that run's ingest id and stamp."""


    layout = _workspace(spark, "snapshots")
    table = _lake(spark, root).table("municipio")
    t1 = dt.datetime.now(dt.timezone.utc)
    t2 = t1 + dt.timedelta(seconds=1)
    for ts in (t1, t2):
        bronze.append_snapshot(table, layout.bronze("municipio"), bronze.new_ingest_id(ts), ts)
    return read_bronze(spark, layout.bronze("municipio"), table)


def read_bronze(spark: SparkSession, path: str, landing: DataFrame) -> DataFrame:
    """A Bronze table with the landing columns, the stamp and the ingest id."""


    schema = T.StructType(
        list(landing.schema.fields)
        + [T.StructField("data_ingestao_datalake", T.TimestampType()), T.StructField("ingest_id", T.StringType())]
    )
    return tables.read_table(spark, path, schema)


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the Gold tables, register them in the SQL catalog with fixed
    schemas and partitions, discover partitions, and count through SQL."""
    layout = _workspace(spark, "catalog")
    P.full_backfill(spark, root, layout)
    database = "lake_" + layout.root.rsplit("-", 1)[-1]
    gold = {g: (layout.gold(g), GOLD_SCHEMAS[g], L.GOLD_PARTITIONS[g]) for g in L.GOLD_TABLES}
    return publish(spark, database, layout.catalog(), gold)


# ------------------------------------------------------------ events and streams


def silver_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the tables in Bronze, then conform Silver from the newest Bronze
    snapshot of each table and year; one report row per Silver table."""
    layout = _workspace(spark, "from-bronze")
    P.ingest_landing(spark, root, layout, [t for t in L.LANDING_TABLES if t != "alunos"])
    return P.silver_from_bronze(spark, layout)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every Silver and Gold table, then count the rows each left out,
    per reason and year."""
    layout = _workspace(spark, "quarantine-report")
    P.full_backfill(spark, root, layout)
    return P.quarantine_summary(spark, layout)


# ------------------------------------------------------------ analyses


def microdata_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Rates and scores from all pupil records beside the published ones, stored as a Gold table
    by year and state; pupils left out are in its quarantine."""
    layout = _workspace(spark, "microdata")
    lake = _lake(spark, root)
    found = analyses.pupil_indicators(lake.table("alunos"), lake.table("dicionario"), lake.table("ibge_uf_map"), lake.silver("municipio"))
    path, columns = layout.gold(analyses.PUPIL_INDICATORS), found.accepted.columns
    P.side_by_side(
        lambda: P.write_quarantine(found.quarantined, layout, "gold", analyses.PUPIL_INDICATORS, whole=True),
        lambda: tables.write_partitions(found.accepted, path, ("ano", "uf"), mode="overwrite"),
    )
    return tables.read_table(spark, path, found.accepted.schema).select(*columns)


def yearly_swings(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's change in rate from the year before, beside its state's."""
    lake = _lake(spark, root)
    targets = [lake.silver(t) for t in ("meta_alfabetizacao_municipio", "meta_alfabetizacao_uf")]
    return analyses.yearly_swings(*targets, lake.table("alunos"), lake.table("dicionario"), lake.table("ibge_uf_map"))


def _stored(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def vulnerability_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities in three profiles by their 2024 result, deficit, participation and gap."""
    lake = _lake(spark, root)
    traits = analyses.municipal_traits(lake.gold(L.GOLD_SCORECARD_MUNICIPAL), lake.gold(L.GOLD_GAP_MUNICIPAL), YEAR)
    return analyses.vulnerability_profiles(_stored(spark, traits, new_workspace(spark, "traits")))


def target_attainment_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each municipality to reach its next yearly target, from a model trained on past
    years and stored."""
    lake = _lake(spark, root)
    outlook = analyses.target_outlook(
        lake.silver("meta_alfabetizacao_municipio"), lake.gold(L.GOLD_SCORECARD_MUNICIPAL), lake.gold(L.GOLD_GAP_MUNICIPAL)
    )
    folder = new_workspace(spark, "target-attainment")
    return analyses.target_attainment(spark, _stored(spark, outlook, os.path.join(folder, "linhas")), folder)


GOLD_VALUES = (
    "ano", "uf", "id_municipio", "sigla_uf", "nome_municipio", "rede", "taxa_alfabetizacao", "percentual_participacao",
    "nivel_alfabetizacao", "meta_alfabetizacao", "deficit_meta", "possui_resultado", "possui_meta", "baixa_confiabilidade",
    "media_portugues", "taxa_alfabetizacao_municipal", "taxa_alfabetizacao_estadual", "taxa_alfabetizacao_publica",
    "gap_taxa_alfabetizacao_municipal_estadual", "media_portugues_municipal", "media_portugues_estadual",
    "media_portugues_publica", "gap_media_portugues_municipal_estadual",
)
