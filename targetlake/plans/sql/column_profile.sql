-- Per landing column: position, type name and least non-NULL value as text.
SELECT 'uf' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(2 AS INTEGER) AS ordem, 'sigla_uf' AS coluna, 'string' AS tipo, CAST(min(sigla_uf) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(3 AS INTEGER) AS ordem, 'serie' AS coluna, 'int' AS tipo, CAST(min(serie) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(4 AS INTEGER) AS ordem, 'rede' AS coluna, 'int' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(5 AS INTEGER) AS ordem, 'taxa_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(6 AS INTEGER) AS ordem, 'media_portugues' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(media_portugues) THEN NULL ELSE media_portugues END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(7 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_0' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_0) THEN NULL ELSE proporcao_aluno_nivel_0 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(8 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_1' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_1) THEN NULL ELSE proporcao_aluno_nivel_1 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(9 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_2' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_2) THEN NULL ELSE proporcao_aluno_nivel_2 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(10 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_3' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_3) THEN NULL ELSE proporcao_aluno_nivel_3 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(11 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_4' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_4) THEN NULL ELSE proporcao_aluno_nivel_4 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(12 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_5' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_5) THEN NULL ELSE proporcao_aluno_nivel_5 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(13 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_6' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_6) THEN NULL ELSE proporcao_aluno_nivel_6 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(14 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_7' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_7) THEN NULL ELSE proporcao_aluno_nivel_7 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'uf' AS tabela, CAST(15 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_8' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_8) THEN NULL ELSE proporcao_aluno_nivel_8 END) AS VARCHAR) AS exemplo FROM uf
UNION ALL SELECT 'municipio' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(2 AS INTEGER) AS ordem, 'id_municipio' AS coluna, 'string' AS tipo, CAST(min(id_municipio) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(3 AS INTEGER) AS ordem, 'serie' AS coluna, 'int' AS tipo, CAST(min(serie) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(4 AS INTEGER) AS ordem, 'rede' AS coluna, 'int' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(5 AS INTEGER) AS ordem, 'taxa_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(6 AS INTEGER) AS ordem, 'media_portugues' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(media_portugues) THEN NULL ELSE media_portugues END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(7 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_0' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_0) THEN NULL ELSE proporcao_aluno_nivel_0 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(8 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_1' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_1) THEN NULL ELSE proporcao_aluno_nivel_1 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(9 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_2' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_2) THEN NULL ELSE proporcao_aluno_nivel_2 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(10 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_3' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_3) THEN NULL ELSE proporcao_aluno_nivel_3 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(11 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_4' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_4) THEN NULL ELSE proporcao_aluno_nivel_4 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(12 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_5' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_5) THEN NULL ELSE proporcao_aluno_nivel_5 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(13 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_6' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_6) THEN NULL ELSE proporcao_aluno_nivel_6 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(14 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_7' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_7) THEN NULL ELSE proporcao_aluno_nivel_7 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'municipio' AS tabela, CAST(15 AS INTEGER) AS ordem, 'proporcao_aluno_nivel_8' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proporcao_aluno_nivel_8) THEN NULL ELSE proporcao_aluno_nivel_8 END) AS VARCHAR) AS exemplo FROM municipio
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(2 AS INTEGER) AS ordem, 'rede' AS coluna, 'string' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(3 AS INTEGER) AS ordem, 'taxa_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(4 AS INTEGER) AS ordem, 'percentual_participacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(5 AS INTEGER) AS ordem, 'meta_alfabetizacao_2024' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(6 AS INTEGER) AS ordem, 'meta_alfabetizacao_2025' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(7 AS INTEGER) AS ordem, 'meta_alfabetizacao_2026' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(8 AS INTEGER) AS ordem, 'meta_alfabetizacao_2027' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(9 AS INTEGER) AS ordem, 'meta_alfabetizacao_2028' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(10 AS INTEGER) AS ordem, 'meta_alfabetizacao_2029' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, CAST(11 AS INTEGER) AS ordem, 'meta_alfabetizacao_2030' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_brasil
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(2 AS INTEGER) AS ordem, 'sigla_uf' AS coluna, 'string' AS tipo, CAST(min(sigla_uf) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(3 AS INTEGER) AS ordem, 'rede' AS coluna, 'string' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(4 AS INTEGER) AS ordem, 'taxa_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(5 AS INTEGER) AS ordem, 'percentual_participacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(6 AS INTEGER) AS ordem, 'meta_alfabetizacao_2024' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(7 AS INTEGER) AS ordem, 'meta_alfabetizacao_2025' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(8 AS INTEGER) AS ordem, 'meta_alfabetizacao_2026' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(9 AS INTEGER) AS ordem, 'meta_alfabetizacao_2027' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(10 AS INTEGER) AS ordem, 'meta_alfabetizacao_2028' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(11 AS INTEGER) AS ordem, 'meta_alfabetizacao_2029' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, CAST(12 AS INTEGER) AS ordem, 'meta_alfabetizacao_2030' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_uf
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(2 AS INTEGER) AS ordem, 'id_municipio' AS coluna, 'bigint' AS tipo, CAST(min(id_municipio) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(3 AS INTEGER) AS ordem, 'rede' AS coluna, 'string' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(4 AS INTEGER) AS ordem, 'taxa_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(5 AS INTEGER) AS ordem, 'percentual_participacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(6 AS INTEGER) AS ordem, 'nivel_alfabetizacao' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(nivel_alfabetizacao) THEN NULL ELSE nivel_alfabetizacao END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(7 AS INTEGER) AS ordem, 'meta_alfabetizacao_2024' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(8 AS INTEGER) AS ordem, 'meta_alfabetizacao_2025' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(9 AS INTEGER) AS ordem, 'meta_alfabetizacao_2026' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(10 AS INTEGER) AS ordem, 'meta_alfabetizacao_2027' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(11 AS INTEGER) AS ordem, 'meta_alfabetizacao_2028' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(12 AS INTEGER) AS ordem, 'meta_alfabetizacao_2029' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, CAST(13 AS INTEGER) AS ordem, 'meta_alfabetizacao_2030' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END) AS VARCHAR) AS exemplo FROM meta_alfabetizacao_municipio
UNION ALL SELECT 'dicionario' AS tabela, CAST(1 AS INTEGER) AS ordem, 'id_tabela' AS coluna, 'string' AS tipo, CAST(min(id_tabela) AS VARCHAR) AS exemplo FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, CAST(2 AS INTEGER) AS ordem, 'nome_coluna' AS coluna, 'string' AS tipo, CAST(min(nome_coluna) AS VARCHAR) AS exemplo FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, CAST(3 AS INTEGER) AS ordem, 'chave' AS coluna, 'string' AS tipo, CAST(min(chave) AS VARCHAR) AS exemplo FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, CAST(4 AS INTEGER) AS ordem, 'valor' AS coluna, 'string' AS tipo, CAST(min(valor) AS VARCHAR) AS exemplo FROM dicionario
UNION ALL SELECT 'dicionario' AS tabela, CAST(5 AS INTEGER) AS ordem, 'cobertura_temporal' AS coluna, 'string' AS tipo, CAST(min(cobertura_temporal) AS VARCHAR) AS exemplo FROM dicionario
UNION ALL SELECT 'alunos' AS tabela, CAST(1 AS INTEGER) AS ordem, 'id_aluno' AS coluna, 'bigint' AS tipo, CAST(min(id_aluno) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(2 AS INTEGER) AS ordem, 'ano' AS coluna, 'int' AS tipo, CAST(min(ano) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(3 AS INTEGER) AS ordem, 'id_municipio' AS coluna, 'bigint' AS tipo, CAST(min(id_municipio) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(4 AS INTEGER) AS ordem, 'id_escola' AS coluna, 'bigint' AS tipo, CAST(min(id_escola) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(5 AS INTEGER) AS ordem, 'rede' AS coluna, 'int' AS tipo, CAST(min(rede) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(6 AS INTEGER) AS ordem, 'serie' AS coluna, 'int' AS tipo, CAST(min(serie) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(7 AS INTEGER) AS ordem, 'sexo' AS coluna, 'int' AS tipo, CAST(min(sexo) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(8 AS INTEGER) AS ordem, 'raca_cor' AS coluna, 'int' AS tipo, CAST(min(raca_cor) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(9 AS INTEGER) AS ordem, 'presenca' AS coluna, 'int' AS tipo, CAST(min(presenca) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(10 AS INTEGER) AS ordem, 'proficiencia_lp' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(proficiencia_lp) THEN NULL ELSE proficiencia_lp END) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(11 AS INTEGER) AS ordem, 'nivel_proficiencia' AS coluna, 'int' AS tipo, CAST(min(nivel_proficiencia) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'alunos' AS tabela, CAST(12 AS INTEGER) AS ordem, 'peso_aluno' AS coluna, 'double' AS tipo, CAST(min(CASE WHEN isnan(peso_aluno) THEN NULL ELSE peso_aluno END) AS VARCHAR) AS exemplo FROM alunos
UNION ALL SELECT 'ibge_uf_map' AS tabela, CAST(1 AS INTEGER) AS ordem, 'ibge_code' AS coluna, 'int' AS tipo, CAST(min(ibge_code) AS VARCHAR) AS exemplo FROM ibge_uf_map
UNION ALL SELECT 'ibge_uf_map' AS tabela, CAST(2 AS INTEGER) AS ordem, 'uf' AS coluna, 'string' AS tipo, CAST(min(uf) AS VARCHAR) AS exemplo FROM ibge_uf_map
UNION ALL SELECT 'ibge_municipios' AS tabela, CAST(1 AS INTEGER) AS ordem, 'codigo_municipio' AS coluna, 'bigint' AS tipo, CAST(min(codigo_municipio) AS VARCHAR) AS exemplo FROM ibge_municipios
UNION ALL SELECT 'ibge_municipios' AS tabela, CAST(2 AS INTEGER) AS ordem, 'nome_municipio' AS coluna, 'string' AS tipo, CAST(min(nome_municipio) AS VARCHAR) AS exemplo FROM ibge_municipios
UNION ALL SELECT 'eventos_staging' AS tabela, CAST(1 AS INTEGER) AS ordem, 'chave' AS coluna, 'string' AS tipo, CAST(min(chave) AS VARCHAR) AS exemplo FROM eventos_staging
UNION ALL SELECT 'eventos_staging' AS tabela, CAST(2 AS INTEGER) AS ordem, 'corpo' AS coluna, 'string' AS tipo, CAST(min(corpo) AS VARCHAR) AS exemplo FROM eventos_staging
UNION ALL SELECT 'eventos_staging' AS tabela, CAST(3 AS INTEGER) AS ordem, 'recebido_em' AS coluna, 'timestamp' AS tipo, CAST(min(recebido_em AT TIME ZONE 'UTC') AS VARCHAR) AS exemplo FROM eventos_staging
