-- Top ten values per categorical column.
WITH l AS (SELECT 'municipio' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM municipio UNION ALL SELECT 'municipio' AS tabela, 'serie' AS coluna, CAST(serie AS VARCHAR) AS valor FROM municipio UNION ALL SELECT 'uf' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM uf UNION ALL SELECT 'uf' AS tabela, 'serie' AS coluna, CAST(serie AS VARCHAR) AS valor FROM uf UNION ALL SELECT 'meta_alfabetizacao_municipio' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM meta_alfabetizacao_municipio UNION ALL SELECT 'meta_alfabetizacao_uf' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM meta_alfabetizacao_uf UNION ALL SELECT 'meta_alfabetizacao_brasil' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM meta_alfabetizacao_brasil UNION ALL SELECT 'alunos' AS tabela, 'rede' AS coluna, CAST(rede AS VARCHAR) AS valor FROM alunos UNION ALL SELECT 'alunos' AS tabela, 'serie' AS coluna, CAST(serie AS VARCHAR) AS valor FROM alunos),
c AS (SELECT tabela, coluna, valor, count(*) AS linhas FROM l GROUP BY tabela, coluna, valor),
t AS (SELECT tabela, coluna, sum(linhas) AS total, count(valor) AS qtd_distintos FROM c GROUP BY tabela, coluna),
r AS (SELECT *, row_number() OVER (PARTITION BY tabela, coluna ORDER BY linhas DESC, valor ASC NULLS LAST) AS posicao FROM c)
SELECT r.tabela, r.coluna, CAST(r.posicao AS INTEGER) AS posicao, r.valor, r.linhas, 100.0 * r.linhas / t.total AS percentual,
       t.qtd_distintos
FROM r JOIN t ON t.tabela = r.tabela AND t.coluna = r.coluna WHERE r.posicao <= 10
