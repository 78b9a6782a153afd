"""Rebuilds leave nothing behind, and staged events land from a file or a folder of parts."""

import os

from pyspark.sql import functions as F

from targetlake.plans import literacy as L
from targetlake.plans.pipeline import LakeLayout, full_backfill, gold_frames, incremental_refresh, read_gold, read_silver, refresh_states
from targetlake.sources.tables import read_table, write_partitions


def test_full_backfill_drops_partitions_it_does_not_write(spark, sf0001, tmp_path):
    lake = LakeLayout(str(tmp_path))
    full_backfill(spark, sf0001, lake)
    path = lake.silver("municipio")
    before = read_table(spark, path)
    # A made-up year that no batch table holds, as a streamed event would leave it.
    stray = spark.createDataFrame(before.limit(3).collect(), before.schema)
    stray.withColumn("ano", F.lit(2031)).write.partitionBy(*L.SILVER_PARTITIONS["municipio"]).mode("append").parquet(path)
    assert read_table(spark, path).where("ano = 2031").count() == 3
    full_backfill(spark, sf0001, lake)
    assert read_table(spark, path).where("ano = 2031").count() == 0


def test_refresh_drops_states_without_rows(spark, sf0001, tmp_path):
    lake = LakeLayout(str(tmp_path))
    full_backfill(spark, sf0001, lake)
    table, gold = "meta_alfabetizacao_municipio", L.GOLD_SCORECARD_MUNICIPAL
    stored = read_table(spark, lake.silver(table))
    states = spark.read.parquet(f"{sf0001}/ibge_uf_map.parquet")
    prefix = stored.where("ano = 2024").first()["id_municipio"][:2]
    state = states.where(f"ibge_code = {prefix}").first()["uf"]
    assert read_table(spark, lake.gold(gold)).where(f"ano = 2024 and uf = '{state}'").count() > 0
    rest = spark.createDataFrame(stored.where(f"not id_municipio like '{prefix}%'").collect(), stored.schema)
    rest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*L.SILVER_PARTITIONS[table]).parquet(lake.silver(table))
    report = incremental_refresh(spark, lake, states, [(table, 2024)]).collect()
    after = read_table(spark, lake.gold(gold)).where("ano = 2024")
    assert after.where(f"uf = '{state}'").count() == 0
    assert after.count() == next(r.linhas for r in report if r.tabela == gold)


def test_a_changed_state_leaves_the_files_of_others_alone(spark, sf0001, tmp_path):
    lake = LakeLayout(str(tmp_path))
    full_backfill(spark, sf0001, lake)
    states = spark.read.parquet(f"{sf0001}/ibge_uf_map.parquet")
    silver = read_silver(spark, lake, "municipio", [2024])
    state = silver.groupBy("uf").count().orderBy(F.desc("count")).first()["uf"]
    changed = silver.where(F.col("uf") == state).withColumn("taxa_alfabetizacao", F.lit(1.5)).withColumn("nome_municipio", F.lit("Z"))
    changed = spark.createDataFrame(changed.collect(), silver.schema)
    write_partitions(changed, lake.silver("municipio"), L.SILVER_PARTITIONS["municipio"])
    municipal = L.GOLD_DEPENDENCIES["municipio"]
    before = {f for gold in municipal for f in read_table(spark, lake.gold(gold)).inputFiles()}
    refresh_states(spark, lake, states, [(2024, state)])
    after = {f for gold in municipal for f in read_table(spark, lake.gold(gold)).inputFiles()}
    own = f"ano=2024/uf={state}/"
    assert before != after and {f for f in before if own not in f} == {f for f in after if own not in f}
    clock = ("data_ultima_atualizacao", "data_ingestao_datalake")
    for gold in municipal:
        whole = gold_frames(spark, lake, gold, None, None, states).accepted.drop(*clock)
        assert sorted(map(str, read_gold(spark, lake, gold).drop(*clock).collect())) == sorted(map(str, whole.collect()))
