-- Pupil records with coded columns decoded.
WITH dic AS (SELECT id_tabela, nome_coluna, chave, max(valor) AS valor FROM dicionario GROUP BY id_tabela, nome_coluna, chave)
SELECT a.id_aluno, d_rede.valor AS rede, a.rede AS rede_codigo, d_serie.valor AS serie, a.serie AS serie_codigo, d_sexo.valor AS sexo, a.sexo AS sexo_codigo, d_raca_cor.valor AS raca_cor, a.raca_cor AS raca_cor_codigo, d_presenca.valor AS presenca, a.presenca AS presenca_codigo
FROM alunos a
LEFT JOIN dic d_rede ON d_rede.id_tabela = 'alunos' AND d_rede.nome_coluna = 'rede' AND d_rede.chave = CAST(a.rede AS VARCHAR)
LEFT JOIN dic d_serie ON d_serie.id_tabela = 'alunos' AND d_serie.nome_coluna = 'serie' AND d_serie.chave = CAST(a.serie AS VARCHAR)
LEFT JOIN dic d_sexo ON d_sexo.id_tabela = 'alunos' AND d_sexo.nome_coluna = 'sexo' AND d_sexo.chave = CAST(a.sexo AS VARCHAR)
LEFT JOIN dic d_raca_cor ON d_raca_cor.id_tabela = 'alunos' AND d_raca_cor.nome_coluna = 'raca_cor' AND d_raca_cor.chave = CAST(a.raca_cor AS VARCHAR)
LEFT JOIN dic d_presenca ON d_presenca.id_tabela = 'alunos' AND d_presenca.nome_coluna = 'presenca' AND d_presenca.chave = CAST(a.presenca AS VARCHAR)
