-- Years present in each Silver table.
WITH dic AS (SELECT id_tabela, nome_coluna, chave, max(valor) AS valor FROM dicionario GROUP BY id_tabela, nome_coluna, chave),
ufm AS (SELECT ibge_code, max(uf) AS uf FROM ibge_uf_map WHERE ibge_code IS NOT NULL GROUP BY ibge_code),
nomes AS (SELECT CAST(codigo_municipio AS VARCHAR) AS cod, max(nome_municipio) AS nome_municipio FROM ibge_municipios WHERE codigo_municipio IS NOT NULL GROUP BY 1),
sm AS (
  SELECT m.ano, u.uf, m.id_municipio, n.nome_municipio, ds.valor AS serie, m.serie AS serie_codigo, dr.valor AS rede, m.rede AS rede_codigo,
    CASE WHEN isnan(m.taxa_alfabetizacao) THEN NULL ELSE m.taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(m.media_portugues) THEN NULL ELSE m.media_portugues END AS media_portugues, CASE WHEN isnan(m.proporcao_aluno_nivel_0) THEN NULL ELSE m.proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN isnan(m.proporcao_aluno_nivel_1) THEN NULL ELSE m.proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN isnan(m.proporcao_aluno_nivel_2) THEN NULL ELSE m.proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN isnan(m.proporcao_aluno_nivel_3) THEN NULL ELSE m.proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN isnan(m.proporcao_aluno_nivel_4) THEN NULL ELSE m.proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN isnan(m.proporcao_aluno_nivel_5) THEN NULL ELSE m.proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN isnan(m.proporcao_aluno_nivel_6) THEN NULL ELSE m.proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN isnan(m.proporcao_aluno_nivel_7) THEN NULL ELSE m.proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN isnan(m.proporcao_aluno_nivel_8) THEN NULL ELSE m.proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
  FROM municipio m
  LEFT JOIN dic dr ON dr.id_tabela = 'municipio' AND dr.nome_coluna = 'rede' AND dr.chave = CAST(m.rede AS VARCHAR)
  LEFT JOIN dic ds ON ds.id_tabela = 'municipio' AND ds.nome_coluna = 'serie' AND ds.chave = CAST(m.serie AS VARCHAR)
  LEFT JOIN ufm u ON u.ibge_code = TRY_CAST(substr(m.id_municipio, 1, 2) AS INTEGER)
  LEFT JOIN nomes n ON n.cod = m.id_municipio
  WHERE m.ano IS NOT NULL AND u.uf IS NOT NULL)
SELECT DISTINCT 'municipio' AS tabela, ano FROM sm
UNION ALL SELECT DISTINCT 'uf', ano FROM uf WHERE ano IS NOT NULL
UNION ALL SELECT DISTINCT 'meta_alfabetizacao_municipio', ano FROM meta_alfabetizacao_municipio WHERE ano IS NOT NULL
UNION ALL SELECT DISTINCT 'meta_alfabetizacao_uf', ano FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL
UNION ALL SELECT DISTINCT 'meta_alfabetizacao_brasil', ano FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL
