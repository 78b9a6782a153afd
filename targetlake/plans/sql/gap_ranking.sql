-- All states ranked by rounded 2024 rate gap, NULL gaps last.
WITH dic AS (SELECT id_tabela, nome_coluna, chave, max(valor) AS valor FROM dicionario GROUP BY id_tabela, nome_coluna, chave),
su AS (
  SELECT m.ano, m.sigla_uf, ds.valor AS serie, m.serie AS serie_codigo, dr.valor AS rede, m.rede AS rede_codigo,
    CASE WHEN isnan(m.taxa_alfabetizacao) THEN NULL ELSE m.taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(m.media_portugues) THEN NULL ELSE m.media_portugues END AS media_portugues, CASE WHEN isnan(m.proporcao_aluno_nivel_0) THEN NULL ELSE m.proporcao_aluno_nivel_0 END AS proporcao_aluno_nivel_0, CASE WHEN isnan(m.proporcao_aluno_nivel_1) THEN NULL ELSE m.proporcao_aluno_nivel_1 END AS proporcao_aluno_nivel_1, CASE WHEN isnan(m.proporcao_aluno_nivel_2) THEN NULL ELSE m.proporcao_aluno_nivel_2 END AS proporcao_aluno_nivel_2, CASE WHEN isnan(m.proporcao_aluno_nivel_3) THEN NULL ELSE m.proporcao_aluno_nivel_3 END AS proporcao_aluno_nivel_3, CASE WHEN isnan(m.proporcao_aluno_nivel_4) THEN NULL ELSE m.proporcao_aluno_nivel_4 END AS proporcao_aluno_nivel_4, CASE WHEN isnan(m.proporcao_aluno_nivel_5) THEN NULL ELSE m.proporcao_aluno_nivel_5 END AS proporcao_aluno_nivel_5, CASE WHEN isnan(m.proporcao_aluno_nivel_6) THEN NULL ELSE m.proporcao_aluno_nivel_6 END AS proporcao_aluno_nivel_6, CASE WHEN isnan(m.proporcao_aluno_nivel_7) THEN NULL ELSE m.proporcao_aluno_nivel_7 END AS proporcao_aluno_nivel_7, CASE WHEN isnan(m.proporcao_aluno_nivel_8) THEN NULL ELSE m.proporcao_aluno_nivel_8 END AS proporcao_aluno_nivel_8
  FROM uf m
  LEFT JOIN dic dr ON dr.id_tabela = 'uf' AND dr.nome_coluna = 'rede' AND dr.chave = CAST(m.rede AS VARCHAR)
  LEFT JOIN dic ds ON ds.id_tabela = 'uf' AND ds.nome_coluna = 'serie' AND ds.chave = CAST(m.serie AS VARCHAR)
    WHERE m.ano IS NOT NULL),
gu AS (SELECT * , taxa_alfabetizacao_municipal - taxa_alfabetizacao_estadual AS gap_taxa_alfabetizacao_municipal_estadual,
    media_portugues_municipal - media_portugues_estadual AS gap_media_portugues_municipal_estadual FROM (
  SELECT sigla_uf, ano, avg(CASE WHEN rede = 'Municipal' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_municipal, avg(CASE WHEN rede = 'Estadual' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_publica, avg(CASE WHEN rede = 'Municipal' THEN media_portugues END) AS media_portugues_municipal, avg(CASE WHEN rede = 'Estadual' THEN media_portugues END) AS media_portugues_estadual, avg(CASE WHEN rede = 'Pública (Estadual e Municipal)' THEN media_portugues END) AS media_portugues_publica
  FROM su WHERE rede IN ('Municipal', 'Estadual', 'Pública (Estadual e Municipal)') AND sigla_uf IS NOT NULL AND ano IS NOT NULL
  GROUP BY sigla_uf, ano) WHERE taxa_alfabetizacao_municipal IS NOT NULL OR taxa_alfabetizacao_estadual IS NOT NULL OR taxa_alfabetizacao_publica IS NOT NULL OR media_portugues_municipal IS NOT NULL OR media_portugues_estadual IS NOT NULL OR media_portugues_publica IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY round(gap_taxa_alfabetizacao_municipal_estadual, 2) DESC NULLS LAST, sigla_uf ASC) AS INTEGER) AS posicao,
       sigla_uf, taxa_alfabetizacao_municipal, taxa_alfabetizacao_estadual,
       round(gap_taxa_alfabetizacao_municipal_estadual, 2) AS gap_taxa_alfabetizacao_municipal_estadual
FROM gu WHERE ano = 2024 ORDER BY posicao
