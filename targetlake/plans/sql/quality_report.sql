-- The thirteen quality checks over Silver, one row per finding.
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
  WHERE m.ano IS NOT NULL AND u.uf IS NOT NULL),
su AS (
  SELECT m.ano, m.sigla_uf, ds.valor AS serie, m.serie AS serie_codigo, dr.valor AS rede, m.rede AS rede_codigo,
    CASE WHEN isnan(m.taxa_alfabetizacao) THEN NULL ELSE m.taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(m.media_portugues) THEN NULL ELSE m.media_portugues END AS media_portugues, CASE WHEN isnan(m.proporcao_aluno_nivel_0) THEN NULL ELSE m.proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN isnan(m.proporcao_aluno_nivel_1) THEN NULL ELSE m.proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN isnan(m.proporcao_aluno_nivel_2) THEN NULL ELSE m.proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN isnan(m.proporcao_aluno_nivel_3) THEN NULL ELSE m.proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN isnan(m.proporcao_aluno_nivel_4) THEN NULL ELSE m.proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN isnan(m.proporcao_aluno_nivel_5) THEN NULL ELSE m.proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN isnan(m.proporcao_aluno_nivel_6) THEN NULL ELSE m.proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN isnan(m.proporcao_aluno_nivel_7) THEN NULL ELSE m.proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN isnan(m.proporcao_aluno_nivel_8) THEN NULL ELSE m.proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
  FROM uf m
  LEFT JOIN dic dr ON dr.id_tabela = 'uf' AND dr.nome_coluna = 'rede' AND dr.chave = CAST(m.rede AS VARCHAR)
  LEFT JOIN dic ds ON ds.id_tabela = 'uf' AND ds.nome_coluna = 'serie' AND ds.chave = CAST(m.serie AS VARCHAR)
    WHERE m.ano IS NOT NULL),
mm AS (SELECT ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao FROM meta_alfabetizacao_municipio WHERE ano IS NOT NULL),
mu AS (SELECT ano, sigla_uf, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL),
mb AS (SELECT ano FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL),
r1 AS (SELECT DISTINCT id_municipio, CAST(ano AS VARCHAR) AS ano FROM sm WHERE rede = 'Municipal'),
t1 AS (SELECT DISTINCT id_municipio, CAST(ano AS VARCHAR) AS ano FROM mm),
r2 AS (SELECT DISTINCT sigla_uf, CAST(ano AS VARCHAR) AS ano FROM su WHERE rede = 'Pública (Estadual e Municipal)'),
t2 AS (SELECT DISTINCT sigla_uf, CAST(ano AS VARCHAR) AS ano FROM mu)
SELECT 'duplicidade' AS verificacao, 'municipio' AS tabela, 'id_municipio,ano,rede_codigo' AS assunto, (SELECT count(*) FROM sm) - (SELECT count(*) FROM (SELECT DISTINCT id_municipio, ano, rede_codigo FROM sm)) AS valor
UNION ALL SELECT 'duplicidade' AS verificacao, 'uf' AS tabela, 'sigla_uf,ano,rede_codigo' AS assunto, (SELECT count(*) FROM su) - (SELECT count(*) FROM (SELECT DISTINCT sigla_uf, ano, rede_codigo FROM su)) AS valor
UNION ALL SELECT 'duplicidade' AS verificacao, 'meta_alfabetizacao_municipio' AS tabela, 'id_municipio,ano' AS assunto, (SELECT count(*) FROM mm) - (SELECT count(*) FROM (SELECT DISTINCT id_municipio, ano FROM mm)) AS valor
UNION ALL SELECT 'duplicidade' AS verificacao, 'meta_alfabetizacao_uf' AS tabela, 'sigla_uf,ano' AS assunto, (SELECT count(*) FROM mu) - (SELECT count(*) FROM (SELECT DISTINCT sigla_uf, ano FROM mu)) AS valor
UNION ALL SELECT 'duplicidade' AS verificacao, 'meta_alfabetizacao_brasil' AS tabela, 'ano' AS assunto, (SELECT count(*) FROM mb) - (SELECT count(*) FROM (SELECT DISTINCT ano FROM mb)) AS valor
UNION ALL SELECT 'nulos', 'municipio', 'id_municipio', count(*) FILTER (WHERE id_municipio IS NULL) FROM sm
UNION ALL SELECT 'nulos', 'municipio', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM sm
UNION ALL SELECT 'nulos', 'municipio', 'rede', count(*) FILTER (WHERE rede IS NULL) FROM sm
UNION ALL SELECT 'nulos', 'municipio', 'taxa_alfabetizacao', count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) FROM sm
UNION ALL SELECT 'nulos', 'uf', 'sigla_uf', count(*) FILTER (WHERE sigla_uf IS NULL) FROM su
UNION ALL SELECT 'nulos', 'uf', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM su
UNION ALL SELECT 'nulos', 'uf', 'rede', count(*) FILTER (WHERE rede IS NULL) FROM su
UNION ALL SELECT 'nulos', 'uf', 'taxa_alfabetizacao', count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) FROM su
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_municipio', 'id_municipio', count(*) FILTER (WHERE id_municipio IS NULL) FROM mm
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_municipio', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM mm
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_municipio', 'taxa_alfabetizacao', count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) FROM mm
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_uf', 'sigla_uf', count(*) FILTER (WHERE sigla_uf IS NULL) FROM mu
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_uf', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM mu
UNION ALL SELECT 'nulos', 'meta_alfabetizacao_uf', 'taxa_alfabetizacao', count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) FROM mu
UNION ALL SELECT 'decodificacao', 'municipio', 'rede', count(*) FILTER (WHERE rede_codigo IS NOT NULL AND rede IS NULL) FROM sm
UNION ALL SELECT 'decodificacao', 'municipio', 'serie', count(*) FILTER (WHERE serie_codigo IS NOT NULL AND serie IS NULL) FROM sm
UNION ALL SELECT 'decodificacao', 'uf', 'rede', count(*) FILTER (WHERE rede_codigo IS NOT NULL AND rede IS NULL) FROM su
UNION ALL SELECT 'decodificacao', 'uf', 'serie', count(*) FILTER (WHERE serie_codigo IS NOT NULL AND serie IS NULL) FROM su
UNION ALL SELECT 'sem_meta', 'municipio', 'id_municipio,ano', (SELECT count(*) FROM (SELECT * FROM r1 EXCEPT SELECT * FROM t1))
UNION ALL SELECT 'sem_resultado', 'municipio', 'id_municipio,ano', (SELECT count(*) FROM (SELECT * FROM t1 EXCEPT SELECT * FROM r1))
UNION ALL SELECT 'sem_meta', 'uf', 'sigla_uf,ano', (SELECT count(*) FROM (SELECT * FROM r2 EXCEPT SELECT * FROM t2))
UNION ALL SELECT 'sem_resultado', 'uf', 'sigla_uf,ano', (SELECT count(*) FROM (SELECT * FROM t2 EXCEPT SELECT * FROM r2))
