"""A refresh rebuilds what a new Bronze load holds, and nothing else."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from targetlake.operators.revisions import compare_rows, revised_keys
from targetlake.plans import literacy as L
from targetlake.plans import pipeline as P
from targetlake.plans.refresh import refresh_from_bronze, republished_results
from targetlake.sources import bronze

STAMPS = ("data_ultima_atualizacao", "data_ingestao_datalake")
CLOCK = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)


def files(layout):
    found = [os.path.join(folder, n) for top in ("silver", "gold") for folder, _, names in os.walk(os.path.join(layout.root, top)) for n in names]
    return {f: os.stat(f).st_mtime_ns for f in found if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def lake(spark, sf0001, tmp_path_factory):
    """A lake built from one load and refreshed after a second, its file lists and reports."""
    layout = P.LakeLayout(str(tmp_path_factory.mktemp("lake")))
    P.ingest_landing(spark, sf0001, layout, [t for t in L.LANDING_TABLES if t != "alunos"], ingest_id="L1")
    first = refresh_from_bronze(spark, layout, CLOCK).collect()
    before = files(layout)
    results = spark.read.parquet(f"{sf0001}/municipio.parquet").where("ano = 2024")
    state = results.where("id_municipio is not null").first()["id_municipio"][:2]
    bronze.append_snapshot(results.where(~F.col("id_municipio").startswith(state)), layout.bronze("municipio"), "L2")
    bronze.append_snapshot(spark.read.parquet(f"{sf0001}/dicionario.parquet"), layout.bronze("dicionario"), "L2")
    second = refresh_from_bronze(spark, layout, CLOCK).collect()
    return layout, first, before, second, files(layout), state


def test_only_the_loaded_year_is_rebuilt(lake):
    _, first, before, second, after, _ = lake
    assert all(r.reconstruido for r in first)
    rebuilt = {(r.tabela, r.ano) for r in second if r.reconstruido}
    assert rebuilt == {(t, 2024) for t in ("municipio", L.GOLD_SCORECARD_MUNICIPAL, L.GOLD_GAP_MUNICIPAL)}
    changed = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert changed and all("ano=2024" in f and any(f"/{t}/" in f for t, _ in rebuilt) for f in changed)


def test_a_refreshed_lake_equals_one_built_anew(spark, lake, tmp_path):
    layout, *_, state = lake
    anew = P.LakeLayout(str(tmp_path))
    os.symlink(os.path.join(layout.root, "bronze"), os.path.join(anew.root, "bronze"))
    refresh_from_bronze(spark, anew, CLOCK)
    reads = [(P.read_silver, t) for t in L.SILVER_TABLES] + [(P.read_gold, t) for t in L.GOLD_TABLES]
    for read, table in reads:
        ours, fresh = (read(spark, x, table).drop(*STAMPS) for x in (layout, anew))
        assert compare_rows(ours, fresh, "same").where("not same").isEmpty() and compare_rows(fresh, ours, "same").where("not same").isEmpty(), table
    assert P.read_silver(spark, layout, "municipio", [2024]).where(F.col("id_municipio").startswith(state)).isEmpty()


def test_a_second_refresh_writes_nothing(spark, lake):
    layout, *_, after, _ = lake
    assert not any(r.reconstruido for r in refresh_from_bronze(spark, layout, CLOCK).collect())
    assert files(layout) == after


ROWS = "k int, note string, rate double"


def test_revised_keys(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, "a", 2.0), (1, "a", 2.0), (2, None, nan), (3, "x", 1.0), (None, "n", 5.0), (5, "p", 1.0)], ROWS)
    new = spark.createDataFrame([(1, "a", 2.0), (2, None, nan), (4, "y", None), (None, "m", 5.0), (5, "p", 1.0)], ROWS)
    found = {r.k: tuple(r)[1:] for r in revised_keys(old, new, ["k"], "rate").collect()}
    assert found == {
        1: ("alterado", 2, 1, [2.0, 2.0], [2.0]), 3: ("removido", 1, 0, [1.0], []),
        4: ("novo", 0, 1, [], []), None: ("alterado", 1, 1, [5.0], [5.0]),
    }
    assert revised_keys(old, old, ["k"], "rate").isEmpty()
    swapped = {r.k: tuple(r)[1:] for r in revised_keys(new, old, ["k"], "rate").collect()}
    turn = {"novo": "removido", "removido": "novo", "alterado": "alterado"}
    assert swapped == {k: (turn[s], b, a, y, x) for k, (s, a, b, x, y) in found.items()}


def test_loads_of_the_municipal_results(spark, tmp_path):
    layout = P.LakeLayout(str(tmp_path))
    schema = "ano int, id_municipio string, serie int, rede int, taxa_alfabetizacao double"
    rows = [(2024, "1100015", 2, 3, 50.0), (None, "1100023", 2, None, 60.0)]
    bronze.append_snapshot(spark.createDataFrame(rows, schema), layout.bronze("municipio"), "L1")
    bronze.append_snapshot(spark.createDataFrame([rows[0][:4] + (51.0,), rows[1]], schema), layout.bronze("municipio"), "L2")
    found = republished_results(spark, layout, "L1", "L2").collect()
    assert [(r.ano, r.situacao, r.taxas_antes, r.taxas_depois) for r in found] == [(2024, "alterado", [50.0], [51.0])]


def test_compare_rows(spark):
    stored = spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0), (2, "a", 1.0), (3, "a", None), (4, "a", 7.0)], ROWS)
    rebuilt = spark.createDataFrame([(1, "a", 1.0 + 1e-12), (2, "a", 1.0), (3, "a", None), (4, "a", 7.1), (5, "a", 0.0)], ROWS)
    found = sorted((r.k, r.rate or 0.0, r.same) for r in compare_rows(stored, rebuilt, "same").collect())
    assert found == [(1, 1.0, True), (2, 1.0, False), (2, 1.0, False), (3, 0.0, True), (4, 7.0, False), (4, 7.1, False), (5, 0.0, False)]
