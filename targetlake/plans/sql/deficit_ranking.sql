-- All states ranked by 2024 deficit, missing results last.
WITH dic AS (SELECT id_tabela, nome_coluna, chave, max(valor) AS valor FROM dicionario GROUP BY id_tabela, nome_coluna, chave),
su AS (
  SELECT m.ano, m.sigla_uf, ds.valor AS serie, m.serie AS serie_codigo, dr.valor AS rede, m.rede AS rede_codigo,
    CASE WHEN isnan(m.taxa_alfabetizacao) THEN NULL ELSE m.taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(m.media_portugues) THEN NULL ELSE m.media_portugues END AS media_portugues, CASE WHEN isnan(m.proporcao_aluno_nivel_0) THEN NULL ELSE m.proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN isnan(m.proporcao_aluno_nivel_1) THEN NULL ELSE m.proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN isnan(m.proporcao_aluno_nivel_2) THEN NULL ELSE m.proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN isnan(m.proporcao_aluno_nivel_3) THEN NULL ELSE m.proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN isnan(m.proporcao_aluno_nivel_4) THEN NULL ELSE m.proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN isnan(m.proporcao_aluno_nivel_5) THEN NULL ELSE m.proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN isnan(m.proporcao_aluno_nivel_6) THEN NULL ELSE m.proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN isnan(m.proporcao_aluno_nivel_7) THEN NULL ELSE m.proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN isnan(m.proporcao_aluno_nivel_8) THEN NULL ELSE m.proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
  FROM uf m
  LEFT JOIN dic dr ON dr.id_tabela = 'uf' AND dr.nome_coluna = 'rede' AND dr.chave = CAST(m.rede AS VARCHAR)
  LEFT JOIN dic ds ON ds.id_tabela = 'uf' AND ds.nome_coluna = 'serie' AND ds.chave = CAST(m.serie AS VARCHAR)
    WHERE m.ano IS NOT NULL),
mu AS (SELECT ano, sigla_uf, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL),
bestu AS (SELECT sigla_uf, ano, media_portugues FROM (
    SELECT *, row_number() OVER (PARTITION BY sigla_uf, ano ORDER BY serie_codigo ASC NULLS LAST, media_portugues ASC NULLS LAST) AS rn
    FROM su WHERE rede = 'Pública (Estadual e Municipal)') WHERE rn = 1),
scu AS (SELECT mu.*, bestu.media_portugues, taxa_alfabetizacao - meta_alfabetizacao AS deficit_meta, taxa_alfabetizacao IS NOT NULL AS possui_resultado, meta_alfabetizacao IS NOT NULL AS possui_meta, coalesce(percentual_participacao < 85, false) AS baixa_confiabilidade
  FROM mu LEFT JOIN bestu ON bestu.sigla_uf = mu.sigla_uf AND bestu.ano = mu.ano)
SELECT CAST(row_number() OVER (ORDER BY deficit_meta ASC NULLS LAST, sigla_uf ASC) AS INTEGER) AS posicao,
       sigla_uf, taxa_alfabetizacao, meta_alfabetizacao, deficit_meta, possui_resultado
FROM scu WHERE ano = 2024 ORDER BY posicao
