-- Per key, whether the winning correction updated or created Silver rows.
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
p AS (
  SELECT chave, recebido_em, coalesce(json_type(v) = 'OBJECT', false) AS ok,
         CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j
  FROM (SELECT *, CASE WHEN json_valid(corpo) THEN corpo END AS v FROM eventos_staging)),
pe AS (
  SELECT chave, recebido_em, ok,
         json_extract_string(j, '$.evento_id') AS evento_id,
         json_extract_string(j, '$.id_municipio') AS id_municipio,
         TRY_CAST(json_extract_string(j, '$.ano') AS INTEGER) AS ano,
         TRY_CAST(json_extract_string(j, '$.rede') AS INTEGER) AS rede,
         TRY_CAST(json_extract_string(j, '$.taxa_alfabetizacao_atualizada') AS DOUBLE) AS taxa_alfabetizacao_atualizada,
         json_extract_string(j, '$.tipo_evento') AS tipo_evento,
         TRY_CAST(json_extract_string(j, '$.timestamp_evento') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS timestamp_evento
  FROM p),
pm AS (
  SELECT *, CASE WHEN NOT ok THEN 'json_invalido' WHEN evento_id IS NULL THEN 'sem_evento_id'
                 WHEN ano IS NULL THEN 'sem_ano' END AS motivo FROM pe),
landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ano, evento_id ORDER BY recebido_em, chave) AS rn
    FROM pm WHERE motivo IS NULL) WHERE rn = 1),
enr AS (
  SELECT l.chave, l.evento_id, l.id_municipio, l.ano, l.rede AS rede_codigo, l.taxa_alfabetizacao_atualizada,
         l.timestamp_evento, u.uf, dr.valor AS rede, n.nome_municipio,
         CASE WHEN l.id_municipio IS NULL OR u.uf IS NULL THEN 'prefixo_desconhecido'
              WHEN l.rede IS NULL OR dr.valor IS NULL THEN 'rede_desconhecida' END AS motivo
  FROM landed l
  LEFT JOIN ufm u ON u.ibge_code = TRY_CAST(substr(l.id_municipio, 1, 2) AS INTEGER)
  LEFT JOIN dic dr ON dr.id_tabela = 'municipio' AND dr.nome_coluna = 'rede' AND dr.chave = CAST(l.rede AS VARCHAR)
  LEFT JOIN nomes n ON n.cod = l.id_municipio),
acc AS (SELECT * FROM enr WHERE motivo IS NULL),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_municipio, ano, rede ORDER BY timestamp_evento DESC NULLS LAST, evento_id DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY id_municipio, ano, rede) AS eventos
    FROM acc) WHERE rn = 1),
k AS (SELECT id_municipio, ano, rede, count(*) AS n FROM sm GROUP BY id_municipio, ano, rede)
SELECT w.id_municipio, w.ano, w.rede, CASE WHEN k.n IS NULL THEN 'criado' ELSE 'atualizado' END AS acao,
       coalesce(k.n, 1) AS linhas_afetadas, w.evento_id, w.taxa_alfabetizacao_atualizada, w.timestamp_evento,
       w.eventos
FROM win w LEFT JOIN k ON k.id_municipio = w.id_municipio AND k.ano = w.ano AND k.rede = w.rede
