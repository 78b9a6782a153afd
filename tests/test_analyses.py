"""Analyses against plain Python over small made-up tables and the smallest test tables."""

import math
import random

import pytest
from pyspark.sql import functions as F

from targetlake.operators.clustering import profile_groups
from targetlake.plans import analyses as A
from targetlake.plans import literacy as L
from targetlake.plans.lake import LiteracyLake

DICTIONARY = [("alunos", "rede", "2", "Estadual", None), ("alunos", "rede", "3", "Municipal", None), ("alunos", "rede", "3", "Municipa", None)]
PUPIL = "id_aluno long, ano int, id_municipio long, rede int, presenca int, proficiencia_lp double, peso_aluno double"


@pytest.fixture(scope="module")
def lookups(spark):
    dictionary = spark.createDataFrame(DICTIONARY, "id_tabela string, nome_coluna string, chave string, valor string, cobertura_temporal string")
    return dictionary, spark.createDataFrame([(11, "RO"), (12, "AC")], "ibge_code int, uf string")


@pytest.fixture(scope="module")
def pupils(spark):
    nan = float("nan")
    rows = [
        (1, 2024, 1100015, 3, 1, 743.0, 1.0), (1, 2024, 1100015, 3, 1, 743.0, 1.0), (2, 2024, 1100015, 3, 1, 700.0, 3.0),
        (3, 2024, 1100015, 3, 0, None, 1.0), (4, 2024, 1100015, 3, 1, nan, 1.0), (5, 2024, 1100015, 3, 1, 800.0, 0.0),
        (6, 2024, 1100015, 2, 0, None, 1.0), (7, None, 1100015, 3, 1, 750.0, 1.0), (8, 2024, 9900015, 3, 1, 750.0, 1.0),
        (9, 2024, 1100015, 9, 1, 750.0, 1.0), (9, 2024, 1100015, 9, 1, 750.0, 1.0), (10, 2024, 1100015, None, 1, 750.0, 1.0),
        (11, 2023, 1100015, 3, 1, 750.0, 1.0),
    ]
    return spark.createDataFrame(rows, PUPIL)


def test_pupil_indicators(spark, pupils, lookups):
    results = spark.createDataFrame(
        [("1100015", 2024, "Municipal", 50.0, 700.0), ("1100015", 2024, "Municipal", 60.0, None)],
        "id_municipio string, ano int, rede string, taxa_alfabetizacao double, media_portugues double",
    )
    found = A.pupil_indicators(pupils, *lookups, results)
    rows = {(r.ano, r.rede): tuple(r)[4:] for r in found.accepted.collect()}
    assert rows == {
        (2024, "Municipal"): (5, 2, 25.0, 710.75, 55.0, 700.0),
        (2024, "Estadual"): (1, 0, None, None, None, None),
        (2023, "Municipal"): (1, 1, 100.0, 750.0, None, None),
    }
    left_out = {r.id_aluno: r._motivo for r in found.quarantined.collect()}
    assert left_out == {7: "sem_ano", 8: "prefixo_desconhecido", 9: "rede_desconhecida", 10: "rede_desconhecida"}
    assert found.quarantined.count() + sum(r[0] for r in rows.values()) == 11


def test_yearly_swings(spark, pupils, lookups):
    targets = [(2023, "1100015", 40.0), (2024, "1100015", 50.0), (2024, "1100015", 60.0), (2024, "1200013", 9.0), (2022, "1200013", 9.0), (2023, "9900015", 1.0), (2024, "9900015", 3.0)]
    targets = spark.createDataFrame(targets, "ano int, id_municipio string, taxa_alfabetizacao double")
    states = spark.createDataFrame([(2023, "RO", 50.0), (2024, "RO", 51.5)], "ano int, sigla_uf string, taxa_alfabetizacao double")
    want = [(2024, "RO", "1100015", 40.0, 55.0, 15.0, 1.5, 1, 4), (2024, None, "9900015", 1.0, 3.0, 2.0, None, 0, 1)]
    for records in (pupils, pupils.union(pupils)):  # repeated lines change nothing
        assert sorted(map(tuple, A.yearly_swings(targets, states, records, *lookups).collect()), key=lambda r: r[2]) == want


def test_profiles_are_nearest_to_their_own_mean(spark):
    draw = random.Random(8)
    rows = [(i, draw.gauss(9 * (i % 3), 1), None if i % 7 == 0 else draw.gauss(-4 * (i % 3), 1), 5.0) for i in range(120)]
    rows += [(i + 1000, *r) for i, r in enumerate(r[1:] for r in rows[:9])]
    found = profile_groups(spark.createDataFrame(rows, "i int, a double, b double, c double"), ["a", "b", "c"], "g").collect()
    scale = {}
    for t in "ab":
        known = [r[t] for r in found if r[t] is not None]
        mean = sum(known) / len(known)
        scale[t] = mean, math.sqrt(sum((x - mean) ** 2 for x in known) / len(known))
    point = {r.i: [0 if r[t] is None else (r[t] - scale[t][0]) / scale[t][1] for t in "ab"] for r in found}
    groups = {g: [point[r.i] for r in found if r.g == g] for g in {r.g for r in found}}
    means = {g: [sum(x) / len(p) for x in zip(*p)] for g, p in groups.items()}
    assert len(groups) == 3
    assert all(min(means, key=lambda g: math.dist(means[g], point[r.i])) == r.g for r in found)
    by_id = {r.i: r.g for r in found}
    assert all(by_id[i + 1000] == by_id[i] for i in range(9))


@pytest.mark.parametrize("values", [[], [(1, 2.0)], [(1, 2.0), (2, 2.0)], [(1, 1.0), (2, 2.0), (3, 2.0), (4, 2.0), (5, 9.0)], [(1, None)]])
def test_few_rows_have_profiles_too(spark, values):
    found = profile_groups(spark.createDataFrame(values, "i int, a double"), ["a"], "g").collect()
    assert len(found) == len(values) and all(r.g in (0, 1, 2) for r in found)
    assert len({r.g for r in found}) == min(3, len({a for _, a in values}))


def test_target_attainment(spark, sf001, tmp_path):
    lake = LiteracyLake(spark, sf001)
    outlook = A.target_outlook(lake.silver("meta_alfabetizacao_municipio"), lake.gold(L.GOLD_SCORECARD_MUNICIPAL), lake.gold(L.GOLD_GAP_MUNICIPAL))
    outlook.write.parquet(str(tmp_path / "linhas"))
    found = A.target_attainment(spark, spark.read.parquet(str(tmp_path / "linhas")), str(tmp_path))
    rows = found.collect()
    known = [r for r in rows if r.atingiu is not None]
    share = sum(r.atingiu for r in known) / len(known)
    loss = sum(-math.log(r.probabilidade if r.atingiu else 1 - r.probabilidade) for r in known) / len(known)
    assert loss <= -share * math.log(share) - (1 - share) * math.log(1 - share) + 0.001
    pairs = [(a, b) for a in known if a.atingiu for b in known if not b.atingiu]
    right = lambda c: sum((a[c] > b[c]) + (a[c] == b[c]) / 2 for a, b in pairs) / len(pairs)
    assert right("probabilidade") >= right("distancia_meta") - 0.03
    assert all(0 <= r.probabilidade <= 1 for r in rows) and len({(r.id_municipio, r.ano) for r in rows}) == len(rows)
    report = spark.read.parquet(str(tmp_path / "avaliacao")).first()
    assert report.linhas > 0 and report.perda_log > 0 and (tmp_path / "modelo").exists()


def test_without_outcomes_every_chance_is_one_half(spark, tmp_path):
    schema = "id_municipio string, ano int, " + ", ".join(f"{c} double" for c in A.SIGNALS) + ", atingiu boolean"
    rows = spark.createDataFrame([("1100015", 2024, 1.0, None, None, None, None, None)], schema)
    assert [r.probabilidade for r in A.target_attainment(spark, rows, str(tmp_path)).collect()] == [0.5]
    sure = rows.withColumn("atingiu", F.lit(True))
    assert [r.probabilidade for r in A.target_attainment(spark, sure, str(tmp_path)).collect()] == [1.0]
