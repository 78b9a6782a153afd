-- Distinct code and label rows of the network and grade columns.
SELECT DISTINCT id_tabela, nome_coluna, chave, valor FROM dicionario WHERE nome_coluna IN ('rede', 'serie')
