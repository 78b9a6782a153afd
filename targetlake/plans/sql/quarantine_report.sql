-- Rows left out of each Silver and Gold table, per reason and year.
WITH dic AS (SELECT id_tabela, nome_coluna, chave, max(valor) AS valor FROM dicionario GROUP BY id_tabela, nome_coluna, chave),
ufm AS (SELECT ibge_code, max(uf) AS uf FROM ibge_uf_map WHERE ibge_code IS NOT NULL GROUP BY ibge_code),
m AS (SELECT m.ano, CASE WHEN m.ano IS NULL THEN 'sem_ano' WHEN u.uf IS NULL THEN 'prefixo_desconhecido' END AS motivo
      FROM municipio m LEFT JOIN ufm u ON u.ibge_code = TRY_CAST(substr(m.id_municipio, 1, 2) AS INTEGER)),
t AS (SELECT t.ano, CASE WHEN u.uf IS NULL THEN 'prefixo_desconhecido' END AS motivo
      FROM meta_alfabetizacao_municipio t LEFT JOIN ufm u ON u.ibge_code = TRY_CAST(substr(CAST(t.id_municipio AS VARCHAR), 1, 2) AS INTEGER)
      WHERE t.ano IS NOT NULL)
SELECT 'silver' AS camada, 'municipio' AS tabela, motivo, ano, count(*) AS linhas FROM m WHERE motivo IS NOT NULL GROUP BY motivo, ano
UNION ALL SELECT 'silver', 'uf', 'sem_ano', NULL, count(*) FROM uf WHERE ano IS NULL HAVING count(*) > 0
UNION ALL SELECT 'silver', 'meta_alfabetizacao_municipio', 'sem_ano', NULL, count(*) FROM meta_alfabetizacao_municipio WHERE ano IS NULL HAVING count(*) > 0
UNION ALL SELECT 'silver', 'meta_alfabetizacao_uf', 'sem_ano', NULL, count(*) FROM meta_alfabetizacao_uf WHERE ano IS NULL HAVING count(*) > 0
UNION ALL SELECT 'silver', 'meta_alfabetizacao_brasil', 'sem_ano', NULL, count(*) FROM meta_alfabetizacao_brasil WHERE ano IS NULL HAVING count(*) > 0
UNION ALL SELECT 'gold', 'indicador_vs_meta_municipal', motivo, ano, count(*) FROM t WHERE motivo IS NOT NULL GROUP BY motivo, ano
