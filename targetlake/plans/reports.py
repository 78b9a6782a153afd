"""Ranked reports over the Gold tables (the questions analysts ask of them)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetlake.operators.indicators import ranked


def worst_deficits(scorecard: DataFrame, year: int = 2024, limit: int = 20) -> DataFrame:
    """The municipalities furthest behind their own-year target, among those
    with both a target and a measured result; ties broken by code."""
    rows = scorecard.where(
        (F.col("ano") == year) & F.col("possui_meta") & F.col("possui_resultado")
    ).select(
        "id_municipio", "nome_municipio", "uf", "taxa_alfabetizacao",
        "meta_alfabetizacao", "deficit_meta", "baixa_confiabilidade",
    )
    return ranked(rows, [F.col("deficit_meta").asc(), F.col("id_municipio").asc()], limit)


def deficit_ranking(scorecard: DataFrame, year: int = 2024) -> DataFrame:
    """All states of a year by deficit, states with no result last."""
    rows = scorecard.where(F.col("ano") == year).select(
        "sigla_uf", "taxa_alfabetizacao", "meta_alfabetizacao", "deficit_meta", "possui_resultado"
    )
    return ranked(rows, [F.col("deficit_meta").asc_nulls_last(), F.col("sigla_uf").asc()])


def national_trend(scorecard: DataFrame) -> DataFrame:
    """National rate, target and deficit per year, in year order."""
    return scorecard.select("ano", "taxa_alfabetizacao", "meta_alfabetizacao", "deficit_meta").orderBy(
        F.col("ano").asc_nulls_last()
    )


def largest_gaps(gaps: DataFrame, year: int = 2024, limit: int = 20) -> DataFrame:
    """Municipalities with the largest signed municipal-minus-state rate gap."""
    gap = "gap_taxa_alfabetizacao_municipal_estadual"
    rows = gaps.where((F.col("ano") == year) & F.col(gap).isNotNull()).select(
        "id_municipio", "nome_municipio", "uf", "taxa_alfabetizacao_municipal",
        "taxa_alfabetizacao_estadual", F.round(F.col(gap), 2).alias(gap),
    )
    return ranked(rows, [F.col(gap).desc(), F.col("id_municipio").asc()], limit)


def gap_ranking(gaps: DataFrame, year: int = 2024) -> DataFrame:
    """All states of a year by rounded rate gap, NULL gaps last."""
    gap = "gap_taxa_alfabetizacao_municipal_estadual"
    rows = gaps.where(F.col("ano") == year).select(
        "sigla_uf", "taxa_alfabetizacao_municipal", "taxa_alfabetizacao_estadual",
        F.round(F.col(gap), 2).alias(gap),
    )
    return ranked(rows, [F.col(gap).desc_nulls_last(), F.col("sigla_uf").asc()])
