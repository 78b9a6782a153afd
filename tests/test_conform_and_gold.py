"""Worked cases for conforming, lookups, scorecards and gap tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from targetlake.operators import conform, indicators
from targetlake.plans import literacy as L
from tests.fixtures import build

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def t(spark):
    return build(spark)


@pytest.fixture(scope="module")
def silver(t):
    return L.silver_municipio(t["municipio"], t["dicionario"], t["ibge_uf_map"], t["ibge_municipios"], T0)


def test_silver_results_quarantine_and_decode(silver):
    rows = silver.accepted.collect()
    assert len(rows) == 7
    held = {r["_motivo"] for r in silver.quarantined.collect()}
    assert held == {"sem_ano", "prefixo_desconhecido"}
    unknown = [r for r in rows if r["rede_codigo"] == 9]
    assert len(unknown) == 1 and unknown[0]["rede"] is None
    names = {r["id_municipio"]: r["nome_municipio"] for r in rows}
    assert names["1100002"] == "Beta"
    # Repeated crosswalk codes resolve to the greatest name and never multiply rows.
    assert names["1200003"] == "Gama"
    nan_row = [r for r in rows if r["ano"] == 2023][0]
    assert nan_row["taxa_alfabetizacao"] is None
    assert all(r["origem_ultimo_valor"] == "batch" and r["ultimo_evento_id"] is None for r in rows)


def test_decode_keeps_rows_and_takes_greatest_label(spark, t):
    decoded = conform.decode_columns(t["uf"], t["dicionario"], "uf", ["rede", "serie"])
    assert decoded.count() == t["uf"].count()
    labels = {r["rede_codigo"]: r["rede"] for r in decoded.collect()}
    assert labels[2] == "Estadual "


def test_gap_table_worked_case(silver):
    gaps = {r["id_municipio"]: r for r in L.gold_gap_municipal(silver.accepted).where(F.col("ano") == 2024).collect()}
    assert set(gaps) == {"1100001", "1100002"}
    a = gaps["1100001"]
    assert a["taxa_alfabetizacao_municipal"] == 65.0 and a["taxa_alfabetizacao_estadual"] == 55.0
    assert a["gap_taxa_alfabetizacao_municipal_estadual"] == 10.0
    assert a["gap_media_portugues_municipal_estadual"] == 10.0
    assert a["taxa_alfabetizacao_publica"] is None and a["uf"] == "AA" and a["nome_municipio"] == "Alfa"
    b = gaps["1100002"]
    assert b["taxa_alfabetizacao_municipal"] is None and b["gap_taxa_alfabetizacao_municipal_estadual"] is None


def test_municipal_scorecard_worked_case(t, silver):
    targets = L.silver_meta_municipio(t["meta_alfabetizacao_municipio"], T0).accepted
    card = L.gold_scorecard_municipal(targets, silver.accepted, t["ibge_uf_map"], T0)
    rows = {(r["id_municipio"], r["ano"]): r for r in card.accepted.collect()}
    assert [r["id_municipio"] for r in card.quarantined.collect()] == ["9900009"]
    base = rows[("1100001", 2023)]
    assert base["meta_alfabetizacao"] is None and base["deficit_meta"] is None
    assert base["possui_meta"] is False
    # The 2023 Municipal result exists (its rate is NaN), so name and score attach.
    assert base["nome_municipio"] == "Alfa" and base["media_portugues"] == 730.0
    cur = rows[("1100001", 2024)]
    assert cur["meta_alfabetizacao"] == 64.0 and cur["deficit_meta"] == -4.0
    assert cur["baixa_confiabilidade"] is False  # exactly 85 is not low
    assert cur["nome_municipio"] == "Alfa" and cur["media_portugues"] == 740.0
    missing = rows[("1100002", 2024)]
    assert missing["possui_resultado"] is False and missing["baixa_confiabilidade"] is False
    low = rows[("1200005", 2024)]
    assert low["baixa_confiabilidade"] is True and low["deficit_meta"] == 3.0
    assert cur["data_ingestao_datalake"].startswith("2025-01-01T00:00:00")


def test_state_scorecard_takes_public_network_least_grade(t):
    results = L.silver_uf(t["uf"], t["dicionario"], T0).accepted
    targets = L.silver_meta_uf(t["meta_alfabetizacao_uf"], T0).accepted
    rows = {(r["sigla_uf"], r["ano"]): r for r in L.gold_scorecard_uf(targets, results, T0).accepted.collect()}
    assert rows[("AA", 2024)]["media_portugues"] == 735.0
    assert rows[("BB", 2024)]["media_portugues"] is None
    assert rows[("AA", 2025)]["possui_resultado"] is False


def test_period_target_missing_column_is_null(t):
    df = indicators.period_target(t["meta_alfabetizacao_municipio"])
    got = {(r["ano"], r["id_municipio"]): r["meta_alfabetizacao"] for r in df.collect()}
    assert got[(2023, 1100001)] is None and got[(2024, 1100001)] == 64.0
    assert not any(c.startswith("meta_alfabetizacao_") for c in df.columns)


def test_first_per_key_is_order_independent(spark, t):
    rows = t["municipio"].where(F.col("rede") == 3)
    a = conform.first_per_key(rows, ["id_municipio", "ano"], ["serie", "taxa_alfabetizacao"]).collect()
    b = conform.first_per_key(rows.orderBy(F.rand(7)), ["id_municipio", "ano"], ["serie", "taxa_alfabetizacao"]).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_merge_period_slices_keeps_other_years(spark):
    cur = spark.createDataFrame([(2023, 1.0), (2024, 2.0), (None, 3.0)], "ano int, v double")
    new = spark.createDataFrame([(2024, 9.0), (2024, 8.0)], "ano int, v double")
    got = sorted((r["ano"] or 0, r["v"]) for r in L.merge_period_slices(cur, new).collect())
    assert got == [(0, 3.0), (2023, 1.0), (2024, 8.0), (2024, 9.0)]


def test_duplicate_count_treats_nulls_as_equal(spark):
    from targetlake.operators import quality

    df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 1), (None, 1), (None, None), ("b", None)], "k string, y int"
    )
    got = df.agg(quality.duplicate_rows(df, ["k", "y"]).alias("d")).first()["d"]
    assert got == 2


def test_key_difference_compares_text_and_nulls_equal(spark):
    from targetlake.operators import quality

    left = spark.createDataFrame([("1100001", 2024), (None, 2024), ("1100002", None)], "id string, ano int")
    right = spark.createDataFrame([(1100001, 2024), (None, 2024), (1100003, 2024)], "id bigint, ano int")
    got = sorted(
        (r["lado"], r["id"], r["ano"]) for r in quality.key_difference(left, right, ["id", "ano"], "l", "r", ["id"]).collect()
    )
    assert got == [("l", "1100002", None), ("r", "1100003", 2024)]


def test_duplicates_are_counted_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    from targetlake.operators import quality

    monkeypatch.setattr(quality, "KEYS_PER_TASK", 10)
    df = spark.createDataFrame([(i % 40 or None, 2024) for i in range(95)], "k int, y int")
    found = quality.duplicates_report({"t": (df, ["k", "y"]), "none": (df.limit(0), ["k"])})
    assert {r.tabela: r.linhas_duplicadas for r in found.collect()} == {"t": 55, "none": 0}
    found.explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out
