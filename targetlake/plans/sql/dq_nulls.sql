-- NULL or NaN counts of the critical columns.
SELECT 'municipio' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos FROM municipio UNION ALL SELECT 'municipio' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos FROM municipio UNION ALL SELECT 'municipio' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos FROM municipio UNION ALL SELECT 'municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos FROM municipio UNION ALL SELECT 'uf' AS tabela, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS nulos FROM uf UNION ALL SELECT 'uf' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos FROM uf UNION ALL SELECT 'uf' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos FROM uf UNION ALL SELECT 'uf' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos FROM uf UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS nulos FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos FROM meta_alfabetizacao_uf UNION ALL SELECT 'alunos' AS tabela, 'id_aluno' AS coluna, count(*) FILTER (WHERE id_aluno IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'id_escola' AS coluna, count(*) FILTER (WHERE id_escola IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'serie' AS coluna, count(*) FILTER (WHERE serie IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'sexo' AS coluna, count(*) FILTER (WHERE sexo IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'raca_cor' AS coluna, count(*) FILTER (WHERE raca_cor IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'presenca' AS coluna, count(*) FILTER (WHERE presenca IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'proficiencia_lp' AS coluna, count(*) FILTER (WHERE proficiencia_lp IS NULL OR isnan(proficiencia_lp)) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'nivel_proficiencia' AS coluna, count(*) FILTER (WHERE nivel_proficiencia IS NULL) AS nulos FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'peso_aluno' AS coluna, count(*) FILTER (WHERE peso_aluno IS NULL OR isnan(peso_aluno)) AS nulos FROM alunos
