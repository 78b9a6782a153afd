-- Code prefixes unknown to the state crosswalk.
WITH c AS (SELECT 'municipio' AS tabela, CAST(id_municipio AS VARCHAR) AS code FROM municipio WHERE id_municipio IS NOT NULL UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(id_municipio AS VARCHAR) AS code FROM meta_alfabetizacao_municipio WHERE id_municipio IS NOT NULL UNION ALL SELECT 'ibge_municipios' AS tabela, CAST(codigo_municipio AS VARCHAR) AS code FROM ibge_municipios WHERE codigo_municipio IS NOT NULL UNION ALL SELECT 'alunos' AS tabela, CAST(id_municipio AS VARCHAR) AS code FROM alunos WHERE id_municipio IS NOT NULL),
p AS (SELECT tabela, TRY_CAST(substr(code, 1, 2) AS INTEGER) AS prefixo, count(*) AS linhas, count(DISTINCT code) AS municipios FROM c GROUP BY 1, 2)
SELECT tabela, prefixo, linhas, municipios FROM p
WHERE NOT EXISTS (SELECT 1 FROM ibge_uf_map u WHERE u.ibge_code IS NOT DISTINCT FROM p.prefixo)
