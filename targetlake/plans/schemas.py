"""Declared schemas of the stored Silver and Gold tables.

Reading with a declared schema restores partition columns with their types
(``ano`` as int, ``uf`` as text) instead of whatever inference would guess.
"""

from __future__ import annotations

from pyspark.sql import types as T

from targetlake.plans import literacy as L

_TYPES = {
    "ano": T.IntegerType(),
    "serie_codigo": T.IntegerType(),
    "rede_codigo": T.IntegerType(),
    "data_ultima_atualizacao": T.TimestampType(),
    "possui_resultado": T.BooleanType(),
    "possui_meta": T.BooleanType(),
    "baixa_confiabilidade": T.BooleanType(),
}
_TEXT = {
    "uf", "id_municipio", "nome_municipio", "serie", "rede", "sigla_uf", "origem_ultimo_valor",
    "ultimo_evento_id", "data_ingestao_datalake",
}


def _schema(columns, text_times: bool = False) -> T.StructType:
    fields = []
    for c in columns:
        if c == "data_ultima_atualizacao" and text_times:
            dtype = T.StringType()
        elif c in _TYPES:
            dtype = _TYPES[c]
        elif c in _TEXT:
            dtype = T.StringType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


SILVER_SCHEMAS = {
    "municipio": _schema(L.SILVER_MUNICIPIO_COLUMNS),
    "uf": _schema(L.SILVER_UF_COLUMNS),
    "meta_alfabetizacao_municipio": _schema(L.SILVER_META_MUNICIPIO_COLUMNS),
    "meta_alfabetizacao_uf": _schema(L.SILVER_META_UF_COLUMNS),
    "meta_alfabetizacao_brasil": _schema(L.SILVER_META_BRASIL_COLUMNS),
}
GOLD_SCHEMAS = {name: _schema(cols, text_times=True) for name, cols in L.GOLD_COLUMNS.items()}


def _ddl(text: str) -> T.StructType:
    fields = []
    for part in text.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
                                           "string": T.StringType(), "timestamp": T.TimestampType()}[dtype], True))
    return T.StructType(fields)


_LEVELS = ", ".join(f"proporcao_aluno_nivel_{i} double" for i in range(9))
_TARGETS = ", ".join(f"meta_alfabetizacao_{y} double" for y in range(2024, 2031))

# Declared types of the landing tables, used to read landing CSV without
# inference (codes that look numeric stay as declared).
LANDING_SCHEMAS = {
    "municipio": _ddl(
        "ano int, id_municipio string, serie int, rede int, taxa_alfabetizacao double, media_portugues double, " + _LEVELS
    ),
    "uf": _ddl("ano int, sigla_uf string, serie int, rede int, taxa_alfabetizacao double, media_portugues double, " + _LEVELS),
    "meta_alfabetizacao_municipio": _ddl(
        "ano int, id_municipio bigint, rede string, taxa_alfabetizacao double, percentual_participacao double, "
        "nivel_alfabetizacao double, " + _TARGETS
    ),
    "meta_alfabetizacao_uf": _ddl(
        "ano int, sigla_uf string, rede string, taxa_alfabetizacao double, percentual_participacao double, " + _TARGETS
    ),
    "meta_alfabetizacao_brasil": _ddl(
        "ano int, rede string, taxa_alfabetizacao double, percentual_participacao double, " + _TARGETS
    ),
    "dicionario": _ddl("id_tabela string, nome_coluna string, chave string, valor string, cobertura_temporal string"),
    "alunos": _ddl(
        "id_aluno bigint, ano int, id_municipio bigint, id_escola bigint, rede int, serie int, sexo int, raca_cor int, "
        "presenca int, proficiencia_lp double, nivel_proficiencia int, peso_aluno double"
    ),
    "ibge_uf_map": _ddl("ibge_code int, uf string"),
    "ibge_municipios": _ddl("codigo_municipio bigint, nome_municipio string"),
    "eventos_staging": _ddl("chave string, corpo string, recebido_em timestamp"),
}
