-- Histogram of municipality code lengths.
SELECT tabela, comprimento, linhas, comprimento <> 7 AS erro FROM (SELECT 'municipio' AS tabela, CAST(length(CAST(id_municipio AS VARCHAR)) AS INTEGER) AS comprimento, count(*) AS linhas FROM municipio WHERE id_municipio IS NOT NULL GROUP BY 2 UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(length(CAST(id_municipio AS VARCHAR)) AS INTEGER) AS comprimento, count(*) AS linhas FROM meta_alfabetizacao_municipio WHERE id_municipio IS NOT NULL GROUP BY 2 UNION ALL SELECT 'ibge_municipios' AS tabela, CAST(length(CAST(codigo_municipio AS VARCHAR)) AS INTEGER) AS comprimento, count(*) AS linhas FROM ibge_municipios WHERE codigo_municipio IS NOT NULL GROUP BY 2 UNION ALL SELECT 'alunos' AS tabela, CAST(length(CAST(id_municipio AS VARCHAR)) AS INTEGER) AS comprimento, count(*) AS linhas FROM alunos WHERE id_municipio IS NOT NULL GROUP BY 2)
