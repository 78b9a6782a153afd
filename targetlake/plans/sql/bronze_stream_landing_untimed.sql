-- Landed events, every column but the processing-time stamp.
WITH p AS (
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
    FROM acc) WHERE rn = 1)
SELECT ano, evento_id, id_municipio, rede, taxa_alfabetizacao_atualizada, tipo_evento, timestamp_evento FROM landed
