"""Laws of the pipeline, checked on small invented data and on the test tables."""

import datetime as dt
import os
from hypothesis import strategies as st
from pyspark.sql import functions as F

from targetlake.plans import literacy as L
from targetlake.plans.pipeline import (
    LakeLayout,
    full_backfill,
    gold_frames,
    incremental_refresh,
    read_gold,
    read_silver,
)
from targetlake.plans.schemas import SILVER_SCHEMAS
from targetlake.sources.tables import write_partitions

CLOCK = ("data_ultima_atualizacao", "data_ingestao_datalake")
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(str, df.drop(*[c for c in CLOCK if c in df.columns]).collect()))


def test_incremental_refresh_equals_rebuild(spark, sf0001, tmp_path):
    layout = LakeLayout(str(tmp_path / "lake"))
    full_backfill(spark, sf0001, layout, T0)
    # Change Silver 2024: every Municipal rate drops by one point.
    silver = read_silver(spark, layout, "municipio", [2024])
    changed = silver.withColumn(
        "taxa_alfabetizacao",
        F.when(F.col("rede") == L.MUNICIPAL_NETWORK, F.col("taxa_alfabetizacao") - 1).otherwise(F.col("taxa_alfabetizacao")),
    )
    changed = spark.createDataFrame(changed.collect(), SILVER_SCHEMAS["municipio"])
    write_partitions(changed, layout.silver("municipio"), L.SILVER_PARTITIONS["municipio"])
    state_map = spark.read.parquet(os.path.join(sf0001, "ibge_uf_map.parquet"))
    report = incremental_refresh(spark, layout, state_map, [("municipio", 2024), ("ibge_uf_map", 2024)], T0)
    assert {r["tabela"] for r in report.collect()} == {L.GOLD_SCORECARD_MUNICIPAL, L.GOLD_GAP_MUNICIPAL}
    for gold in L.GOLD_TABLES:
        expected = gold_frames(spark, layout, gold, None, T0, state_map).accepted
        assert rows(read_gold(spark, layout, gold)) == rows(expected), gold


EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["1100001", "1100002", "1200003"]),
        st.sampled_from(["Municipal", "Estadual"]),
        st.integers(0, 5),
        st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 2)) | st.none(),
    ),
    min_size=1,
    max_size=8,
)


def test_year_without_targets_empties_its_scorecard_but_keeps_gaps(spark, sf0001, tmp_path):
    layout = LakeLayout(str(tmp_path / "lake"))
    full_backfill(spark, sf0001, layout, T0)
    assert read_gold(spark, layout, L.GOLD_SCORECARD_MUNICIPAL, [2024]).count() > 0
    # The 2024 targets disappear from Silver (the table is rewritten without them).
    kept = read_silver(spark, layout, "meta_alfabetizacao_municipio").where(F.col("ano") != 2024)
    kept = spark.createDataFrame(kept.collect(), SILVER_SCHEMAS["meta_alfabetizacao_municipio"])
    write_partitions(kept, layout.silver("meta_alfabetizacao_municipio"), ("ano",), mode="overwrite")
    state_map = spark.read.parquet(os.path.join(sf0001, "ibge_uf_map.parquet"))
    report = {(r["tabela"], r["ano"]): r["linhas"] for r in incremental_refresh(
        spark, layout, state_map, [("meta_alfabetizacao_municipio", 2024), ("municipio", 2024)], T0
    ).collect()}
    assert report[(L.GOLD_SCORECARD_MUNICIPAL, 2024)] == 0
    assert report[(L.GOLD_GAP_MUNICIPAL, 2024)] > 0
    assert read_gold(spark, layout, L.GOLD_SCORECARD_MUNICIPAL, [2024]).count() == 0
    assert read_gold(spark, layout, L.GOLD_SCORECARD_MUNICIPAL, [2023]).count() > 0
    assert read_gold(spark, layout, L.GOLD_GAP_MUNICIPAL, [2024]).count() == report[(L.GOLD_GAP_MUNICIPAL, 2024)]
