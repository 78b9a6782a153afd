-- Rows beyond the first per key, per table.
SELECT 'municipio' AS tabela, 'id_municipio,ano,rede' AS chave, (SELECT count(*) FROM municipio) - (SELECT count(*) FROM (SELECT DISTINCT id_municipio, ano, rede FROM municipio)) AS linhas_duplicadas UNION ALL SELECT 'uf' AS tabela, 'sigla_uf,ano,rede' AS chave, (SELECT count(*) FROM uf) - (SELECT count(*) FROM (SELECT DISTINCT sigla_uf, ano, rede FROM uf)) AS linhas_duplicadas UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'id_municipio,ano' AS chave, (SELECT count(*) FROM meta_alfabetizacao_municipio) - (SELECT count(*) FROM (SELECT DISTINCT id_municipio, ano FROM meta_alfabetizacao_municipio)) AS linhas_duplicadas UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'sigla_uf,ano' AS chave, (SELECT count(*) FROM meta_alfabetizacao_uf) - (SELECT count(*) FROM (SELECT DISTINCT sigla_uf, ano FROM meta_alfabetizacao_uf)) AS linhas_duplicadas UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'ano' AS chave, (SELECT count(*) FROM meta_alfabetizacao_brasil) - (SELECT count(*) FROM (SELECT DISTINCT ano FROM meta_alfabetizacao_brasil)) AS linhas_duplicadas UNION ALL SELECT 'alunos' AS tabela, 'id_aluno' AS chave, (SELECT count(*) FROM alunos) - (SELECT count(*) FROM (SELECT DISTINCT id_aluno FROM alunos)) AS linhas_duplicadas UNION ALL SELECT 'ibge_municipios' AS tabela, 'codigo_municipio' AS chave, (SELECT count(*) FROM ibge_municipios) - (SELECT count(*) FROM (SELECT DISTINCT codigo_municipio FROM ibge_municipios)) AS linhas_duplicadas UNION ALL SELECT 'eventos_staging' AS tabela, 'chave' AS chave, (SELECT count(*) FROM eventos_staging) - (SELECT count(*) FROM (SELECT DISTINCT chave FROM eventos_staging)) AS linhas_duplicadas
