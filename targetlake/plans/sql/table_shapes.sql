-- Rows and columns per landing table with a total row.
WITH s AS (SELECT 'uf' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'uf') AS colunas, 0 AS x FROM uf UNION ALL SELECT 'municipio' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'municipio') AS colunas, 0 AS x FROM municipio UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'meta_alfabetizacao_brasil') AS colunas, 0 AS x FROM meta_alfabetizacao_brasil UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'meta_alfabetizacao_uf') AS colunas, 0 AS x FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'meta_alfabetizacao_municipio') AS colunas, 0 AS x FROM meta_alfabetizacao_municipio UNION ALL SELECT 'dicionario' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'dicionario') AS colunas, 0 AS x FROM dicionario UNION ALL SELECT 'alunos' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'alunos') AS colunas, 0 AS x FROM alunos UNION ALL SELECT 'ibge_uf_map' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'ibge_uf_map') AS colunas, 0 AS x FROM ibge_uf_map UNION ALL SELECT 'ibge_municipios' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'ibge_municipios') AS colunas, 0 AS x FROM ibge_municipios UNION ALL SELECT 'eventos_staging' AS tabela, count(*) AS linhas, (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'eventos_staging') AS colunas, 0 AS x FROM eventos_staging),
a AS (SELECT * FROM s UNION ALL SELECT NULL, sum(linhas), NULL, 1 FROM s)
SELECT CAST(row_number() OVER (ORDER BY x, linhas DESC, tabela) AS INTEGER) AS posicao, tabela, CAST(linhas AS BIGINT) AS linhas,
       CAST(colunas AS INTEGER) AS colunas FROM a
