"""Lazy access to the landing tables and the Silver/Gold tables derived from them.

``LiteracyLake`` binds a landing folder and a run clock.  Its Silver and Gold
properties are lazy DataFrames built from the landing data in one plan each;
nothing is read until an action runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from targetlake.operators.conform import run_timestamp
from targetlake.plans import literacy as L
from targetlake.plans.schemas import LANDING_SCHEMAS
from targetlake.sources.landing import Landing


class LiteracyLake:
    """Landing tables, or any ``name -> DataFrame`` source, plus the lazily
    built Silver and Gold tables over them."""

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str | None,
        run_ts: dt.datetime | None = None,
        fmt: str = "parquet",
        source: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.landing = Landing(spark, landing_root, fmt, LANDING_SCHEMAS) if landing_root is not None else None
        self.source = source
        self.run_ts = run_timestamp(run_ts)

    def table(self, name: str) -> DataFrame:
        if self.source is not None:
            return self.source(name)
        return self.landing(name)

    # --- Silver, as conformed from the landing tables
    @cached_property
    def silver_municipio_conformed(self) -> L.Conformed:
        return L.silver_municipio(
            self.table("municipio"),
            self.table("dicionario"),
            self.table("ibge_uf_map"),
            self.table("ibge_municipios"),
            self.run_ts,
        )

    @cached_property
    def silver_uf_conformed(self) -> L.Conformed:
        return L.silver_uf(self.table("uf"), self.table("dicionario"), self.run_ts)

    @cached_property
    def silver_meta_municipio_conformed(self) -> L.Conformed:
        return L.silver_meta_municipio(self.table("meta_alfabetizacao_municipio"), self.run_ts)

    @cached_property
    def silver_meta_uf_conformed(self) -> L.Conformed:
        return L.silver_meta_uf(self.table("meta_alfabetizacao_uf"), self.run_ts)

    @cached_property
    def silver_meta_brasil_conformed(self) -> L.Conformed:
        return L.silver_meta_brasil(self.table("meta_alfabetizacao_brasil"), self.run_ts)

    def conformed(self, name: str) -> L.Conformed:
        """The Silver table ``name`` as conformed, with the rows it leaves out."""
        builders = {
            "municipio": lambda: self.silver_municipio_conformed,
            "uf": lambda: self.silver_uf_conformed,
            "meta_alfabetizacao_municipio": lambda: self.silver_meta_municipio_conformed,
            "meta_alfabetizacao_uf": lambda: self.silver_meta_uf_conformed,
            "meta_alfabetizacao_brasil": lambda: self.silver_meta_brasil_conformed,
        }
        return builders[name]()

    def silver(self, name: str) -> DataFrame:
        """The accepted rows of the Silver table ``name``."""
        return self.conformed(name).accepted

    # --- Gold, built from the lazily conformed Silver tables
    def gold_scorecard_municipal_conformed(self) -> L.Conformed:
        return L.gold_scorecard_municipal(
            self.silver("meta_alfabetizacao_municipio"),
            self.silver("municipio"),
            self.table("ibge_uf_map"),
            self.run_ts,
        )

    def gold(self, name: str) -> DataFrame:
        if name == L.GOLD_SCORECARD_MUNICIPAL:
            return self.gold_scorecard_municipal_conformed().accepted
        if name == L.GOLD_SCORECARD_UF:
            return L.gold_scorecard_uf(self.silver("meta_alfabetizacao_uf"), self.silver("uf"), self.run_ts).accepted
        if name == L.GOLD_SCORECARD_BRASIL:
            return L.gold_scorecard_brasil(self.silver("meta_alfabetizacao_brasil"), self.run_ts)
        if name == L.GOLD_GAP_MUNICIPAL:
            return L.gold_gap_municipal(self.silver("municipio"))
        if name == L.GOLD_GAP_UF:
            return L.gold_gap_uf(self.silver("uf"))
        raise KeyError(name)
