-- Dictionary summary per table and column.
WITH s AS (SELECT id_tabela, nome_coluna, count(DISTINCT chave) AS qtd_chaves, min(cobertura_temporal) AS cobertura
           FROM dicionario GROUP BY id_tabela, nome_coluna),
k AS (SELECT id_tabela, nome_coluna, chave, row_number() OVER (PARTITION BY id_tabela, nome_coluna ORDER BY chave) AS rn
      FROM (SELECT DISTINCT id_tabela, nome_coluna, chave FROM dicionario WHERE chave IS NOT NULL)),
e AS (SELECT id_tabela, nome_coluna, string_agg(chave, ', ' ORDER BY chave) AS exemplo_chaves FROM k WHERE rn <= 5 GROUP BY 1, 2)
SELECT s.id_tabela, s.nome_coluna, s.qtd_chaves, e.exemplo_chaves, s.cobertura
FROM s LEFT JOIN e ON e.id_tabela IS NOT DISTINCT FROM s.id_tabela AND e.nome_coluna IS NOT DISTINCT FROM s.nome_coluna
