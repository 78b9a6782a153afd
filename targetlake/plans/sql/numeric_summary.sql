-- Descriptive statistics per numeric column.
WITH l AS (SELECT 'municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, CAST(taxa_alfabetizacao AS DOUBLE) AS v FROM municipio UNION ALL SELECT 'municipio' AS tabela, 'media_portugues' AS coluna, CAST(media_portugues AS DOUBLE) AS v FROM municipio UNION ALL SELECT 'uf' AS tabela, 'taxa_alfabetizacao' AS coluna, CAST(taxa_alfabetizacao AS DOUBLE) AS v FROM uf UNION ALL SELECT 'uf' AS tabela, 'media_portugues' AS coluna, CAST(media_portugues AS DOUBLE) AS v FROM uf UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, CAST(taxa_alfabetizacao AS DOUBLE) AS v FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2024' AS coluna, CAST(meta_alfabetizacao_2024 AS DOUBLE) AS v FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2030' AS coluna, CAST(meta_alfabetizacao_2030 AS DOUBLE) AS v FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'percentual_participacao' AS coluna, CAST(percentual_participacao AS DOUBLE) AS v FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'taxa_alfabetizacao' AS coluna, CAST(taxa_alfabetizacao AS DOUBLE) AS v FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2024' AS coluna, CAST(meta_alfabetizacao_2024 AS DOUBLE) AS v FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2030' AS coluna, CAST(meta_alfabetizacao_2030 AS DOUBLE) AS v FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'percentual_participacao' AS coluna, CAST(percentual_participacao AS DOUBLE) AS v FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'taxa_alfabetizacao' AS coluna, CAST(taxa_alfabetizacao AS DOUBLE) AS v FROM meta_alfabetizacao_brasil UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2024' AS coluna, CAST(meta_alfabetizacao_2024 AS DOUBLE) AS v FROM meta_alfabetizacao_brasil UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2030' AS coluna, CAST(meta_alfabetizacao_2030 AS DOUBLE) AS v FROM meta_alfabetizacao_brasil UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'percentual_participacao' AS coluna, CAST(percentual_participacao AS DOUBLE) AS v FROM meta_alfabetizacao_brasil UNION ALL SELECT 'alunos' AS tabela, 'proficiencia_lp' AS coluna, CAST(proficiencia_lp AS DOUBLE) AS v FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'peso_aluno' AS coluna, CAST(peso_aluno AS DOUBLE) AS v FROM alunos),
f AS (SELECT * FROM l WHERE v IS NOT NULL AND NOT isnan(v))
SELECT tabela, coluna, count(v) AS contagem, round_even(avg(v), 2) AS media, round_even(stddev_samp(v), 2) AS desvio,
       round_even(min(v), 2) AS minimo, round_even(quantile_cont(v, 0.25), 2) AS p25, round_even(quantile_cont(v, 0.5), 2) AS p50,
       round_even(quantile_cont(v, 0.75), 2) AS p75, round_even(max(v), 2) AS maximo
FROM f GROUP BY tabela, coluna
