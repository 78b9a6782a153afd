-- Rows, partitions and quarantined rows of every table a full rebuild writes.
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
mm AS (SELECT ano, CAST(id_municipio AS VARCHAR) AS id_municipio, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao, CASE WHEN isnan(nivel_alfabetizacao) THEN NULL ELSE nivel_alfabetizacao END AS nivel_alfabetizacao, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao FROM meta_alfabetizacao_municipio WHERE ano IS NOT NULL),
mu AS (SELECT ano, sigla_uf, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL),
mb AS (SELECT ano, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL),
best AS (SELECT id_municipio, ano, nome_municipio, media_portugues FROM (
    SELECT *, row_number() OVER (PARTITION BY id_municipio, ano ORDER BY serie_codigo ASC NULLS LAST, media_portugues ASC NULLS LAST) AS rn
    FROM sm WHERE rede = 'Municipal') WHERE rn = 1),
sc AS (SELECT mm.*, u.uf, best.nome_municipio, best.media_portugues, taxa_alfabetizacao - meta_alfabetizacao AS deficit_meta, taxa_alfabetizacao IS NOT NULL AS possui_resultado, meta_alfabetizacao IS NOT NULL AS possui_meta, coalesce(percentual_participacao < 85, false) AS baixa_confiabilidade
  FROM mm JOIN ufm u ON u.ibge_code = TRY_CAST(substr(mm.id_municipio, 1, 2) AS INTEGER)
  LEFT JOIN best ON best.id_municipio = mm.id_municipio AND best.ano = mm.ano),
bestu AS (SELECT sigla_uf, ano, media_portugues FROM (
    SELECT *, row_number() OVER (PARTITION BY sigla_uf, ano ORDER BY serie_codigo ASC NULLS LAST, media_portugues ASC NULLS LAST) AS rn
    FROM su WHERE rede = 'Pública (Estadual e Municipal)') WHERE rn = 1),
scu AS (SELECT mu.*, bestu.media_portugues, taxa_alfabetizacao - meta_alfabetizacao AS deficit_meta, taxa_alfabetizacao IS NOT NULL AS possui_resultado, meta_alfabetizacao IS NOT NULL AS possui_meta, coalesce(percentual_participacao < 85, false) AS baixa_confiabilidade
  FROM mu LEFT JOIN bestu ON bestu.sigla_uf = mu.sigla_uf AND bestu.ano = mu.ano),
gm AS (SELECT * , taxa_alfabetizacao_municipal - taxa_alfabetizacao_estadual AS gap_taxa_alfabetizacao_municipal_estadual,
    media_portugues_municipal - media_portugues_estadual AS gap_media_portugues_municipal_estadual FROM (
  SELECT id_municipio, ano, avg(CASE WHEN rede = 'Municipal' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_municipal, avg(CASE WHEN rede = 'Estadual' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_publica, avg(CASE WHEN rede = 'Municipal' THEN media_portugues END) AS media_portugues_municipal, avg(CASE WHEN rede = 'Estadual' THEN media_portugues END) AS media_portugues_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN media_portugues END) AS media_portugues_publica, max(nome_municipio) AS nome_municipio, max(uf) AS uf
  FROM sm WHERE rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)') AND id_municipio IS NOT NULL AND ano IS NOT NULL
  GROUP BY id_municipio, ano) WHERE taxa_alfabetizacao_municipal IS NOT NULL OR taxa_alfabetizacao_estadual IS NOT NULL OR taxa_alfabetizacao_publica IS NOT NULL OR media_portugues_municipal IS NOT NULL OR media_portugues_estadual IS NOT NULL OR media_portugues_publica IS NOT NULL),
gu AS (SELECT * , taxa_alfabetizacao_municipal - taxa_alfabetizacao_estadual AS gap_taxa_alfabetizacao_municipal_estadual,
    media_portugues_municipal - media_portugues_estadual AS gap_media_portugues_municipal_estadual FROM (
  SELECT sigla_uf, ano, avg(CASE WHEN rede = 'Municipal' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_municipal, avg(CASE WHEN rede = 'Estadual' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_publica, avg(CASE WHEN rede = 'Municipal' THEN media_portugues END) AS media_portugues_municipal, avg(CASE WHEN rede = 'Estadual' THEN media_portugues END) AS media_portugues_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN media_portugues END) AS media_portugues_publica
  FROM su WHERE rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)') AND sigla_uf IS NOT NULL AND ano IS NOT NULL
  GROUP BY sigla_uf, ano) WHERE taxa_alfabetizacao_municipal IS NOT NULL OR taxa_alfabetizacao_estadual IS NOT NULL OR taxa_alfabetizacao_publica IS NOT NULL OR media_portugues_municipal IS NOT NULL OR media_portugues_estadual IS NOT NULL OR media_portugues_publica IS NOT NULL)
SELECT 'silver' AS camada, 'municipio' AS tabela, (SELECT count(*) FROM sm) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT ano, uf FROM sm)) AS particoes,
       (SELECT count(*) FROM municipio) - (SELECT count(*) FROM sm) AS quarentena
UNION ALL SELECT 'silver', 'uf', (SELECT count(*) FROM su), (SELECT count(DISTINCT ano) FROM su), (SELECT count(*) FROM uf WHERE ano IS NULL)
UNION ALL SELECT 'silver', 'meta_alfabetizacao_municipio', (SELECT count(*) FROM mm), (SELECT count(DISTINCT ano) FROM mm),
                 (SELECT count(*) FROM meta_alfabetizacao_municipio WHERE ano IS NULL)
UNION ALL SELECT 'silver', 'meta_alfabetizacao_uf', (SELECT count(*) FROM mu), (SELECT count(DISTINCT ano) FROM mu),
                 (SELECT count(*) FROM meta_alfabetizacao_uf WHERE ano IS NULL)
UNION ALL SELECT 'silver', 'meta_alfabetizacao_brasil', (SELECT count(*) FROM mb), 1, (SELECT count(*) FROM meta_alfabetizacao_brasil WHERE ano IS NULL)
UNION ALL SELECT 'gold', 'indicador_vs_meta_municipal', (SELECT count(*) FROM sc), (SELECT count(*) FROM (SELECT DISTINCT ano, uf FROM sc)),
                 (SELECT count(*) FROM mm) - (SELECT count(*) FROM sc)
UNION ALL SELECT 'gold', 'indicador_vs_meta_uf', (SELECT count(*) FROM scu), (SELECT count(DISTINCT ano) FROM scu), 0
UNION ALL SELECT 'gold', 'indicador_vs_meta_brasil', (SELECT count(*) FROM mb), 1, 0
UNION ALL SELECT 'gold', 'desigualdade_por_rede_municipio', (SELECT count(*) FROM gm), (SELECT count(*) FROM (SELECT DISTINCT ano, uf FROM gm)), 0
UNION ALL SELECT 'gold', 'desigualdade_por_rede_uf', (SELECT count(*) FROM gu), (SELECT count(DISTINCT ano) FROM gu), 0
