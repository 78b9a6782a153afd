"""Literacy indicators against targets: table names, constants and the pure
Silver and Gold builders.

Every builder is a function from DataFrames to DataFrames and does no I/O; the
storage steps live in :mod:`targetlake.plans.pipeline`.  Each builder handles
all years present in its input in one plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.functions.columns import iso_text
from targetlake.operators.conform import (
    attach_names,
    attach_prefix_lookup,
    conform_types,
    decode_columns,
    first_per_key,
    run_timestamp,
    stamp_lineage,
)
from targetlake.operators.indicators import (
    period_target,
    segment_gap,
    segment_pivot,
    target_metrics,
)

# Landing tables taken by the batch ingest, in ingest order.
LANDING_TABLES = (
    "uf",
    "municipio",
    "meta_alfabetizacao_brasil",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_municipio",
    "dicionario",
    "alunos",
    "ibge_uf_map",
    "ibge_municipios",
)
EVENT_STAGING_TABLE = "eventos_staging"

# Tables conformed into Silver; the pupil microdata, the dictionary and the
# crosswalks stay in Bronze.
SILVER_TABLES = (
    "municipio",
    "uf",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
)

GOLD_SCORECARD_MUNICIPAL = "indicador_vs_meta_municipal"
GOLD_SCORECARD_UF = "indicador_vs_meta_uf"
GOLD_SCORECARD_BRASIL = "indicador_vs_meta_brasil"
GOLD_GAP_MUNICIPAL = "desigualdade_por_rede_municipio"
GOLD_GAP_UF = "desigualdade_por_rede_uf"
GOLD_TABLES = (
    GOLD_SCORECARD_MUNICIPAL,
    GOLD_SCORECARD_UF,
    GOLD_SCORECARD_BRASIL,
    GOLD_GAP_MUNICIPAL,
    GOLD_GAP_UF,
)

# Which Gold tables a change in each Silver table refreshes.
GOLD_DEPENDENCIES = {
    "municipio": (GOLD_SCORECARD_MUNICIPAL, GOLD_GAP_MUNICIPAL),
    "meta_alfabetizacao_municipio": (GOLD_SCORECARD_MUNICIPAL,),
    "uf": (GOLD_SCORECARD_UF, GOLD_GAP_UF),
    "meta_alfabetizacao_uf": (GOLD_SCORECARD_UF,),
    "meta_alfabetizacao_brasil": (GOLD_SCORECARD_BRASIL,),
}

# Partition columns of the stored tables.
SILVER_PARTITIONS = {
    "municipio": ("ano", "uf"),
    "uf": ("ano",),
    "meta_alfabetizacao_municipio": ("ano",),
    "meta_alfabetizacao_uf": ("ano",),
    "meta_alfabetizacao_brasil": (),
}
GOLD_PARTITIONS = {
    GOLD_SCORECARD_MUNICIPAL: ("ano", "uf"),
    GOLD_SCORECARD_UF: ("ano",),
    GOLD_SCORECARD_BRASIL: (),
    GOLD_GAP_MUNICIPAL: ("ano", "uf"),
    GOLD_GAP_UF: ("ano",),
}

# Network labels as the dictionary writes them.
MUNICIPAL_NETWORK = "Municipal"
STATE_NETWORK = "Estadual"
PUBLIC_NETWORK = "Pública (Estadual e Municipal)"
# Column suffixes of the three networks compared in the gap tables.
NETWORK_SUFFIXES = {
    "Municipal": "municipal",
    "Estadual": "estadual",
    "Pública (Estadual e Municipal)": "publica",
}
# Participation (percent of pupils tested) below which a result is flagged as
# of low reliability.
LOW_PARTICIPATION = 85.0
# The year whose state results are known not to exist yet.
YEAR_WITHOUT_RESULTS = 2025

CODED_RESULT_COLUMNS = ("rede", "serie")
CODED_PUPIL_COLUMNS = ("rede", "serie", "sexo", "raca_cor", "presenca")
LEVEL_COLUMNS = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))
MEASURES = ("taxa_alfabetizacao", "media_portugues")
TARGET_PREFIX = "meta_alfabetizacao_"
TARGET_COLUMNS = tuple(f"{TARGET_PREFIX}{y}" for y in range(2024, 2031))

SILVER_MUNICIPIO_COLUMNS = (
    "ano", "uf", "id_municipio", "nome_municipio", "serie", "serie_codigo", "rede",
    "rede_codigo", "taxa_alfabetizacao", "media_portugues", *LEVEL_COLUMNS,
    "origem_ultimo_valor", "data_ultima_atualizacao", "ultimo_evento_id",
)
SILVER_UF_COLUMNS = (
    "ano", "sigla_uf", "serie", "serie_codigo", "rede", "rede_codigo",
    "taxa_alfabetizacao", "media_portugues", *LEVEL_COLUMNS,
    "origem_ultimo_valor", "data_ultima_atualizacao",
)
SILVER_META_MUNICIPIO_COLUMNS = (
    "ano", "id_municipio", "rede", "taxa_alfabetizacao", "percentual_participacao",
    "nivel_alfabetizacao", *TARGET_COLUMNS, "origem_ultimo_valor", "data_ultima_atualizacao",
)
SILVER_META_UF_COLUMNS = (
    "ano", "sigla_uf", "rede", "taxa_alfabetizacao", "percentual_participacao",
    *TARGET_COLUMNS, "origem_ultimo_valor", "data_ultima_atualizacao",
)
SILVER_META_BRASIL_COLUMNS = (
    "ano", "rede", "taxa_alfabetizacao", "percentual_participacao",
    *TARGET_COLUMNS, "origem_ultimo_valor", "data_ultima_atualizacao",
)
SCORECARD_COLUMNS = (
    "rede", "taxa_alfabetizacao", "percentual_participacao", "meta_alfabetizacao",
    "deficit_meta", "possui_resultado", "possui_meta", "baixa_confiabilidade",
)
STAMP_TEXT_COLUMNS = ("origem_ultimo_valor", "data_ultima_atualizacao", "data_ingestao_datalake")
GOLD_COLUMNS = {
    GOLD_SCORECARD_MUNICIPAL: (
        "id_municipio", "rede", "taxa_alfabetizacao", "percentual_participacao",
        "nivel_alfabetizacao", "meta_alfabetizacao", "deficit_meta", "possui_resultado",
        "possui_meta", "baixa_confiabilidade", "nome_municipio", "media_portugues",
        *STAMP_TEXT_COLUMNS, "ano", "uf",
    ),
    GOLD_SCORECARD_UF: (
        "sigla_uf", *SCORECARD_COLUMNS, "media_portugues", *STAMP_TEXT_COLUMNS, "ano",
    ),
    GOLD_SCORECARD_BRASIL: ("ano", *SCORECARD_COLUMNS, *STAMP_TEXT_COLUMNS),
    GOLD_GAP_MUNICIPAL: (
        "id_municipio",
        *[f"{m}_{s}" for m in ("taxa_alfabetizacao",) for s in ("municipal", "estadual", "publica")],
        "gap_taxa_alfabetizacao_municipal_estadual",
        *[f"{m}_{s}" for m in ("media_portugues",) for s in ("municipal", "estadual", "publica")],
        "gap_media_portugues_municipal_estadual",
        "nome_municipio", "ano", "uf",
    ),
    GOLD_GAP_UF: (
        "sigla_uf",
        "taxa_alfabetizacao_municipal", "taxa_alfabetizacao_estadual", "taxa_alfabetizacao_publica",
        "gap_taxa_alfabetizacao_municipal_estadual",
        "media_portugues_municipal", "media_portugues_estadual", "media_portugues_publica",
        "gap_media_portugues_municipal_estadual",
        "ano",
    ),
}


@dataclass
class Conformed:
    """A conformed table and the input rows it left out, with a reason.

    ``annotated`` holds every row with its ``_motivo`` (NULL when accepted),
    so a caller writing both outputs can compute the rows once.
    """

    accepted: DataFrame
    quarantined: DataFrame
    annotated: DataFrame | None = None


def split_conformed(annotated: DataFrame, columns, reason: str = "_motivo") -> Conformed:
    """Accepted rows (in ``columns``) and left-out rows of an annotated frame."""
    return Conformed(
        accepted=annotated.where(F.col(reason).isNull()).select(*columns),
        quarantined=annotated.where(F.col(reason).isNotNull()),
        annotated=annotated,
    )


def _split(df: DataFrame, reason: str, columns) -> Conformed:
    return split_conformed(df, columns, reason)


# ---------------------------------------------------------------- Silver


def silver_municipio(
    results: DataFrame,
    dictionary: DataFrame,
    state_map: DataFrame,
    names: DataFrame,
    run_ts: dt.datetime | None = None,
) -> Conformed:
    """Municipality results conformed for Silver.

    Network and grade codes become labels (codes kept in ``*_codigo``), the
    state comes from the code's two-digit prefix and the name from the name
    crosswalk.  Rows with no year or an unmapped state are quarantined.
    """
    base = conform_types(results, text_columns=("id_municipio",))
    base = decode_columns(base, dictionary, "municipio", CODED_RESULT_COLUMNS)
    base = attach_prefix_lookup(base, "id_municipio", state_map, "ibge_code", "uf", "uf")
    base = attach_names(base, "id_municipio", names, "codigo_municipio", "nome_municipio")
    base = stamp_lineage(base, run_ts, source="batch", ingest_column=None).withColumn(
        "ultimo_evento_id", F.lit(None).cast("string")
    )
    base = base.withColumn(
        "_motivo",
        F.when(F.col("ano").isNull(), F.lit("sem_ano")).when(
            F.col("uf").isNull(), F.lit("prefixo_desconhecido")
        ),
    )
    return _split(base, "_motivo", SILVER_MUNICIPIO_COLUMNS)


def silver_uf(results: DataFrame, dictionary: DataFrame, run_ts: dt.datetime | None = None) -> Conformed:
    """State results conformed for Silver: codes decoded, rows with no year
    quarantined."""
    base = conform_types(results)
    base = decode_columns(base, dictionary, "uf", CODED_RESULT_COLUMNS)
    base = stamp_lineage(base, run_ts, source="batch", ingest_column=None)
    base = base.withColumn("_motivo", F.when(F.col("ano").isNull(), F.lit("sem_ano")))
    return _split(base, "_motivo", SILVER_UF_COLUMNS)


def silver_targets(
    targets: DataFrame, columns, text_columns=(), run_ts: dt.datetime | None = None
) -> Conformed:
    """Targets conformed for Silver: codes as text, NaN as NULL, stamps; rows
    with no year quarantined.  The network is already a label."""
    base = conform_types(targets, text_columns=text_columns)
    base = stamp_lineage(base, run_ts, source="batch", ingest_column=None)
    base = base.withColumn("_motivo", F.when(F.col("ano").isNull(), F.lit("sem_ano")))
    return _split(base, "_motivo", columns)


def silver_meta_municipio(targets: DataFrame, run_ts: dt.datetime | None = None) -> Conformed:
    return silver_targets(targets, SILVER_META_MUNICIPIO_COLUMNS, ("id_municipio",), run_ts)


def silver_meta_uf(targets: DataFrame, run_ts: dt.datetime | None = None) -> Conformed:
    return silver_targets(targets, SILVER_META_UF_COLUMNS, (), run_ts)


def silver_meta_brasil(targets: DataFrame, run_ts: dt.datetime | None = None) -> Conformed:
    return silver_targets(targets, SILVER_META_BRASIL_COLUMNS, (), run_ts)


def merge_period_slices(current: DataFrame, new: DataFrame, period: str = "ano") -> DataFrame:
    """Rows of ``current`` whose period is not among ``new``'s periods, plus all
    of ``new``.  A NULL period in ``current`` is kept.  The set of new periods
    is small and is broadcast into the anti join."""
    periods = new.select(period).where(F.col(period).isNotNull()).distinct()
    kept = current.join(F.broadcast(periods), current[period].eqNullSafe(periods[period]), "left_anti")
    return kept.unionByName(new.select(*current.columns))


# ---------------------------------------------------------------- Gold


def _scorecard(targets: DataFrame) -> DataFrame:
    return target_metrics(
        period_target(targets, "ano", TARGET_PREFIX, "meta_alfabetizacao"),
        threshold=LOW_PARTICIPATION,
    )


def _gold_stamps(df: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    ts = F.lit(run_timestamp(run_ts)).cast("timestamp")
    return df.withColumns(
        {
            "data_ultima_atualizacao": iso_text(F.col("data_ultima_atualizacao")),
            "data_ingestao_datalake": iso_text(ts),
        }
    )


def network_result(results: DataFrame, entity: str, network: str, carry) -> DataFrame:
    """One result row per ``(entity, ano)`` of one network: the least grade code,
    then the least score, NULLs last."""
    rows = results.where(F.col("rede") == network).select(
        entity, "ano", "serie_codigo", "media_portugues", *[c for c in carry if c != "media_portugues"]
    )
    best = first_per_key(rows, [entity, "ano"], ["serie_codigo", "media_portugues"])
    return best.select(entity, "ano", *carry)


def gold_scorecard_municipal(
    targets: DataFrame,
    results: DataFrame,
    state_map: DataFrame,
    run_ts: dt.datetime | None = None,
) -> Conformed:
    """Municipal scorecard from Silver targets and results.

    One row per target row whose code maps to a state.  Rate, participation
    and targets are the target row's; name and score come from the Municipal
    network's result of the same municipality and year.
    """
    base = attach_prefix_lookup(targets, "id_municipio", state_map, "ibge_code", "uf", "uf")
    base = _scorecard(base)
    extra = network_result(results, "id_municipio", MUNICIPAL_NETWORK, ("nome_municipio", "media_portugues"))
    base = base.join(extra, ["id_municipio", "ano"], "left")
    base = _gold_stamps(base, run_ts)
    base = base.withColumn(
        "_motivo",
        F.when(F.col("ano").isNull(), F.lit("sem_ano")).when(F.col("uf").isNull(), F.lit("prefixo_desconhecido")),
    )
    return _split(base, "_motivo", GOLD_COLUMNS[GOLD_SCORECARD_MUNICIPAL])


def gold_scorecard_uf(targets: DataFrame, results: DataFrame, run_ts: dt.datetime | None = None) -> Conformed:
    """State scorecard: one row per target row; score from the public network's
    result of the same state and year."""
    base = _scorecard(targets)
    extra = network_result(results, "sigla_uf", PUBLIC_NETWORK, ("media_portugues",))
    base = base.join(extra, ["sigla_uf", "ano"], "left")
    base = _gold_stamps(base, run_ts)
    base = base.withColumn("_motivo", F.when(F.col("ano").isNull(), F.lit("sem_ano")))
    return _split(base, "_motivo", GOLD_COLUMNS[GOLD_SCORECARD_UF])


def gold_scorecard_brasil(targets: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """National scorecard: every row, every year, no enrichment."""
    return _gold_stamps(_scorecard(targets), run_ts).select(*GOLD_COLUMNS[GOLD_SCORECARD_BRASIL])


def network_pivot(results: DataFrame, entity: str, carry=()) -> DataFrame:
    """Mean rate and score per network for one row per ``(entity, ano)``."""
    rows = results.where(F.col(entity).isNotNull() & F.col("ano").isNotNull())
    return segment_pivot(rows, [entity, "ano"], "rede", NETWORK_SUFFIXES, MEASURES, carry=carry)


def gold_gap_municipal(results: DataFrame) -> DataFrame:
    """Gaps between networks per municipality and year."""
    pivot = network_pivot(results, "id_municipio", carry=("nome_municipio", "uf"))
    return segment_gap(pivot, MEASURES).select(*GOLD_COLUMNS[GOLD_GAP_MUNICIPAL])


def gold_gap_uf(results: DataFrame) -> DataFrame:
    """Gaps between networks per state and year."""
    pivot = network_pivot(results, "sigla_uf")
    return segment_gap(pivot, MEASURES).select(*GOLD_COLUMNS[GOLD_GAP_UF])
