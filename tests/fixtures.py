"""Small literacy tables built in the tests (all values invented), with the
awkward rows the pipeline must handle: repeated lines, NULL codes, unknown
network codes, unmapped prefixes, NaN measures and duplicate crosswalk keys."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

LEVELS = ", ".join(f"proporcao_aluno_nivel_{i} double" for i in range(9))
MUNICIPIO = f"ano int, id_municipio string, serie int, rede int, taxa_alfabetizacao double, media_portugues double, {LEVELS}"
UF = f"ano int, sigla_uf string, serie int, rede int, taxa_alfabetizacao double, media_portugues double, {LEVELS}"
TARGETS = ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))
META_MUN = f"ano int, id_municipio bigint, rede string, taxa_alfabetizacao double, percentual_participacao double, nivel_alfabetizacao double, {TARGETS}"
META_UF = f"ano int, sigla_uf string, rede string, taxa_alfabetizacao double, percentual_participacao double, {TARGETS}"
DICT = "id_tabela string, nome_coluna string, chave string, valor string, cobertura_temporal string"


def _res(ano, code, serie, rede, taxa, media):
    return (ano, code, serie, rede, taxa, media, *([None] * 9))


def _targets(t2024):
    return tuple(None if t2024 is None else t2024 + 4 * (y - 2024) for y in range(2024, 2031))


def build(spark: SparkSession) -> dict:
    results = [
        _res(2024, "1100001", 2, 3, 60.0, 740.0),
        _res(2024, "1100001", 3, 3, 70.0, 750.0),
        _res(2024, "1100001", 2, 2, 55.0, 735.0),
        _res(2024, "1100002", 2, 2, 80.0, 760.0),
        _res(2024, "1100002", 2, 9, 50.0, 700.0),
        _res(2024, "1200003", 2, 3, None, None),
        _res(2024, "9900004", 2, 3, 40.0, 710.0),
        _res(None, "1100001", 2, 3, 61.0, 741.0),
        _res(2023, "1100001", 2, 3, math.nan, 730.0),
    ]
    dictionary = []
    for table in ("municipio", "uf"):
        for code, label in (("1", "Federal"), ("2", "Estadual"), ("3", "Municipal"), ("4", "Privada"),
                            ("5", "Pública (Estadual e Municipal)")):
            dictionary.append((table, "rede", code, label, "2023(1)2024"))
        dictionary.append((table, "serie", "2", "2º ano", None))
        dictionary.append((table, "serie", "3", "3º ano", "2024"))
    # One key declared twice with a trailing-blank variant: the greatest wins.
    dictionary.append(("uf", "rede", "2", "Estadual ", "2024"))
    targets = [
        (2023, 1100001, "Municipal", 58.0, 90.0, 1.0, *_targets(64.0)),
        (2024, 1100001, "Municipal", 60.0, 85.0, 1.0, *_targets(64.0)),
        (2024, 1100002, "Municipal", None, None, 2.0, *_targets(70.0)),
        (2024, 1200005, "Municipal", 75.0, 84.5, 3.0, *_targets(72.0)),
        (2024, 9900009, "Municipal", 50.0, 90.0, 3.0, *_targets(72.0)),
    ]
    state_results = [
        (2024, "AA", 2, 3, 60.0, 740.0, *([None] * 9)),
        (2024, "AA", 2, 2, 50.0, 730.0, *([None] * 9)),
        (2024, "AA", 2, 5, 58.0, 735.0, *([None] * 9)),
        (2024, "AA", 3, 5, 59.0, 725.0, *([None] * 9)),
        (2024, "BB", 2, 3, 40.0, 700.0, *([None] * 9)),
    ]
    state_targets = [
        (2024, "AA", "Pública", 58.0, 90.0, *_targets(60.0)),
        (2024, "BB", "Pública", None, 80.0, *_targets(50.0)),
        (2025, "AA", "Pública", None, 85.0, *_targets(60.0)),
    ]
    return {
        "municipio": spark.createDataFrame(results, MUNICIPIO),
        "uf": spark.createDataFrame(state_results, UF),
        "meta_alfabetizacao_municipio": spark.createDataFrame(targets, META_MUN),
        "meta_alfabetizacao_uf": spark.createDataFrame(state_targets, META_UF),
        "dicionario": spark.createDataFrame(dictionary, DICT),
        "ibge_uf_map": spark.createDataFrame([(11, "AA"), (12, "BB")], "ibge_code int, uf string"),
        "ibge_municipios": spark.createDataFrame(
            [(1100001, "Alfa"), (1100002, "Beta"), (1200003, "Gama"), (1200003, "GAMA"), (1100002, None)],
            "codigo_municipio bigint, nome_municipio string",
        ),
    }
