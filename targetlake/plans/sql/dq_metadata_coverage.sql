-- Which table columns have dictionary entries.
WITH c AS (SELECT table_name AS tabela, column_name AS coluna FROM information_schema.columns
           WHERE table_name IN ('municipio', 'uf', 'alunos', 'meta_alfabetizacao_municipio', 'meta_alfabetizacao_uf', 'meta_alfabetizacao_brasil')),
d AS (SELECT DISTINCT id_tabela AS tabela, nome_coluna AS coluna FROM dicionario)
SELECT coalesce(c.tabela, d.tabela) AS tabela, coalesce(c.coluna, d.coluna) AS coluna,
       c.coluna IS NOT NULL AS coluna_existe, d.coluna IS NOT NULL AS tem_dicionario
FROM c FULL OUTER JOIN d ON c.tabela = d.tabela AND c.coluna = d.coluna
