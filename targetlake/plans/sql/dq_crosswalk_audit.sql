-- Audit of the municipality name crosswalk.
WITH cw AS (SELECT CAST(codigo_municipio AS VARCHAR) AS code, nome_municipio FROM ibge_municipios),
f AS (SELECT DISTINCT id_municipio AS code FROM municipio WHERE id_municipio IS NOT NULL
      UNION SELECT DISTINCT CAST(id_municipio AS VARCHAR) FROM meta_alfabetizacao_municipio WHERE id_municipio IS NOT NULL)
SELECT (SELECT count(*) FROM cw) AS linhas,
       (SELECT count(*) FROM cw) - (SELECT count(*) FROM (SELECT DISTINCT code FROM cw)) AS codigos_duplicados,
       (SELECT count(*) FROM cw WHERE code IS NULL OR length(code) <> 7) AS comprimento_invalido,
       (SELECT count(*) FROM (SELECT DISTINCT code FROM cw WHERE code IS NOT NULL EXCEPT SELECT code FROM f)) AS nao_usados,
       (SELECT count(*) FROM f WHERE code NOT IN (SELECT code FROM cw WHERE nome_municipio IS NOT NULL AND code IS NOT NULL)) AS sem_nome
