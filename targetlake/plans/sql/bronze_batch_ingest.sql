-- One report row per landed table: rows and years.
SELECT 'uf' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM uf) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM uf WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'municipio' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM municipio) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM municipio WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM meta_alfabetizacao_brasil) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM meta_alfabetizacao_uf) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM meta_alfabetizacao_uf WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM meta_alfabetizacao_municipio) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM meta_alfabetizacao_municipio WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'dicionario' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM dicionario) AS linhas, NULL::INTEGER[] AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'alunos' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM alunos) AS linhas, (SELECT list(DISTINCT ano ORDER BY ano) FROM alunos WHERE ano IS NOT NULL) AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'ibge_uf_map' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM ibge_uf_map) AS linhas, NULL::INTEGER[] AS anos, NULL::VARCHAR AS erro
UNION ALL SELECT 'ibge_municipios' AS tabela, 'sucesso' AS status, (SELECT count(*) FROM ibge_municipios) AS linhas, NULL::INTEGER[] AS anos, NULL::VARCHAR AS erro
