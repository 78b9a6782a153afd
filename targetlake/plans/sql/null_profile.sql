-- NULL or NaN counts and percent per landing column, only columns with any.
SELECT * FROM (
SELECT 'uf' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE sigla_uf IS NULL) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'serie' AS coluna, count(*) FILTER (WHERE serie IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE serie IS NULL) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'media_portugues' AS coluna, count(*) FILTER (WHERE media_portugues IS NULL OR isnan(media_portugues)) AS nulos, 100.0 * count(*) FILTER (WHERE media_portugues IS NULL OR isnan(media_portugues)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_0' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_1' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_2' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_3' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_4' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_5' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_6' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_7' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'uf' AS tabela, 'proporcao_aluno_nivel_8' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8)) / count(*) AS percentual FROM uf
UNION ALL SELECT 'municipio' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_municipio IS NULL) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'serie' AS coluna, count(*) FILTER (WHERE serie IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE serie IS NULL) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'media_portugues' AS coluna, count(*) FILTER (WHERE media_portugues IS NULL OR isnan(media_portugues)) AS nulos, 100.0 * count(*) FILTER (WHERE media_portugues IS NULL OR isnan(media_portugues)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_0' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_0 IS NULL OR isnan(proporcao_aluno_nivel_0)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_1' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_1 IS NULL OR isnan(proporcao_aluno_nivel_1)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_2' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_2 IS NULL OR isnan(proporcao_aluno_nivel_2)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_3' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_3 IS NULL OR isnan(proporcao_aluno_nivel_3)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_4' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_4 IS NULL OR isnan(proporcao_aluno_nivel_4)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_5' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_5 IS NULL OR isnan(proporcao_aluno_nivel_5)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_6' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_6 IS NULL OR isnan(proporcao_aluno_nivel_6)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_7' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_7 IS NULL OR isnan(proporcao_aluno_nivel_7)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'municipio' AS tabela, 'proporcao_aluno_nivel_8' AS coluna, count(*) FILTER (WHERE proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8)) AS nulos, 100.0 * count(*) FILTER (WHERE proporcao_aluno_nivel_8 IS NULL OR isnan(proporcao_aluno_nivel_8)) / count(*) AS percentual FROM municipio
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'percentual_participacao' AS coluna, count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) AS nulos, 100.0 * count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2024' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2025' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2026' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2027' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2028' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2029' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'meta_alfabetizacao_2030' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) / count(*) AS percentual FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'sigla_uf' AS coluna, count(*) FILTER (WHERE sigla_uf IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE sigla_uf IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'percentual_participacao' AS coluna, count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) AS nulos, 100.0 * count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2024' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2025' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2026' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2027' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2028' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2029' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'meta_alfabetizacao_2030' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) / count(*) AS percentual FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_municipio IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'taxa_alfabetizacao' AS coluna, count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE taxa_alfabetizacao IS NULL OR isnan(taxa_alfabetizacao)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'percentual_participacao' AS coluna, count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) AS nulos, 100.0 * count(*) FILTER (WHERE percentual_participacao IS NULL OR isnan(percentual_participacao)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'nivel_alfabetizacao' AS coluna, count(*) FILTER (WHERE nivel_alfabetizacao IS NULL OR isnan(nivel_alfabetizacao)) AS nulos, 100.0 * count(*) FILTER (WHERE nivel_alfabetizacao IS NULL OR isnan(nivel_alfabetizacao)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2024' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2024 IS NULL OR isnan(meta_alfabetizacao_2024)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2025' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2025 IS NULL OR isnan(meta_alfabetizacao_2025)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2026' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2026 IS NULL OR isnan(meta_alfabetizacao_2026)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2027' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2027 IS NULL OR isnan(meta_alfabetizacao_2027)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2028' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2028 IS NULL OR isnan(meta_alfabetizacao_2028)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2029' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2029 IS NULL OR isnan(meta_alfabetizacao_2029)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'meta_alfabetizacao_2030' AS coluna, count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) AS nulos, 100.0 * count(*) FILTER (WHERE meta_alfabetizacao_2030 IS NULL OR isnan(meta_alfabetizacao_2030)) / count(*) AS percentual FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'dicionario' AS tabela, 'id_tabela' AS coluna, count(*) FILTER (WHERE id_tabela IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_tabela IS NULL) / count(*) AS percentual FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, 'nome_coluna' AS coluna, count(*) FILTER (WHERE nome_coluna IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE nome_coluna IS NULL) / count(*) AS percentual FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, 'chave' AS coluna, count(*) FILTER (WHERE chave IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE chave IS NULL) / count(*) AS percentual FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, 'valor' AS coluna, count(*) FILTER (WHERE valor IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE valor IS NULL) / count(*) AS percentual FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, 'cobertura_temporal' AS coluna, count(*) FILTER (WHERE cobertura_temporal IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE cobertura_temporal IS NULL) / count(*) AS percentual FROM dicionario
UNION ALL SELECT 'alunos' AS tabela, 'id_aluno' AS coluna, count(*) FILTER (WHERE id_aluno IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_aluno IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'ano' AS coluna, count(*) FILTER (WHERE ano IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ano IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'id_municipio' AS coluna, count(*) FILTER (WHERE id_municipio IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_municipio IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'id_escola' AS coluna, count(*) FILTER (WHERE id_escola IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE id_escola IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'rede' AS coluna, count(*) FILTER (WHERE rede IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE rede IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'serie' AS coluna, count(*) FILTER (WHERE serie IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE serie IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'sexo' AS coluna, count(*) FILTER (WHERE sexo IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE sexo IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'raca_cor' AS coluna, count(*) FILTER (WHERE raca_cor IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE raca_cor IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'presenca' AS coluna, count(*) FILTER (WHERE presenca IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE presenca IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'proficiencia_lp' AS coluna, count(*) FILTER (WHERE proficiencia_lp IS NULL OR isnan(proficiencia_lp)) AS nulos, 100.0 * count(*) FILTER (WHERE proficiencia_lp IS NULL OR isnan(proficiencia_lp)) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'nivel_proficiencia' AS coluna, count(*) FILTER (WHERE nivel_proficiencia IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE nivel_proficiencia IS NULL) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'alunos' AS tabela, 'peso_aluno' AS coluna, count(*) FILTER (WHERE peso_aluno IS NULL OR isnan(peso_aluno)) AS nulos, 100.0 * count(*) FILTER (WHERE peso_aluno IS NULL OR isnan(peso_aluno)) / count(*) AS percentual FROM alunos
UNION ALL SELECT 'ibge_uf_map' AS tabela, 'ibge_code' AS coluna, count(*) FILTER (WHERE ibge_code IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE ibge_code IS NULL) / count(*) AS percentual FROM ibge_uf_map
UNION ALL SELECT 'ibge_uf_map' AS tabela, 'uf' AS coluna, count(*) FILTER (WHERE uf IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE uf IS NULL) / count(*) AS percentual FROM ibge_uf_map
UNION ALL SELECT 'ibge_municipios' AS tabela, 'codigo_municipio' AS coluna, count(*) FILTER (WHERE codigo_municipio IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE codigo_municipio IS NULL) / count(*) AS percentual FROM ibge_municipios
UNION ALL SELECT 'ibge_municipios' AS tabela, 'nome_municipio' AS coluna, count(*) FILTER (WHERE nome_municipio IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE nome_municipio IS NULL) / count(*) AS percentual FROM ibge_municipios
UNION ALL SELECT 'eventos_staging' AS tabela, 'chave' AS coluna, count(*) FILTER (WHERE chave IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE chave IS NULL) / count(*) AS percentual FROM eventos_staging
UNION ALL SELECT 'eventos_staging' AS tabela, 'corpo' AS coluna, count(*) FILTER (WHERE corpo IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE corpo IS NULL) / count(*) AS percentual FROM eventos_staging
UNION ALL SELECT 'eventos_staging' AS tabela, 'recebido_em' AS coluna, count(*) FILTER (WHERE recebido_em IS NULL) AS nulos, 100.0 * count(*) FILTER (WHERE recebido_em IS NULL) / count(*) AS percentual FROM eventos_staging
) WHERE nulos > 0
