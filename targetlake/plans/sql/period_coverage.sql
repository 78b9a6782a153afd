-- Years covered per landing table.
WITH y AS (SELECT 'municipio' AS tabela, ano, count(*) AS linhas FROM municipio WHERE ano IS NOT NULL GROUP BY ano UNION ALL SELECT 'uf' AS tabela, ano, count(*) AS linhas FROM uf WHERE ano IS NOT NULL GROUP BY ano UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, ano, count(*) AS linhas FROM meta_alfabetizacao_municipio WHERE ano IS NOT NULL GROUP BY ano UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, ano, count(*) AS linhas FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL GROUP BY ano UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, ano, count(*) AS linhas FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL GROUP BY ano UNION ALL SELECT 'alunos' AS tabela, ano, count(*) AS linhas FROM alunos WHERE ano IS NOT NULL GROUP BY ano)
SELECT tabela, CAST(ano AS INTEGER) AS ano, linhas,
       CAST(min(ano) OVER (PARTITION BY tabela) AS INTEGER) AS primeiro,
       CAST(max(ano) OVER (PARTITION BY tabela) AS INTEGER) AS ultimo,
       CAST(count(*) OVER (PARTITION BY tabela) AS INTEGER) AS qtd_anos
FROM y
