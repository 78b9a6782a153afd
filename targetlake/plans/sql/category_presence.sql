-- Declared network categories per coded table with their row counts.
WITH d AS (SELECT id_tabela AS tabela, chave, max(valor) AS valor FROM dicionario
           WHERE nome_coluna = 'rede' AND id_tabela IN ('municipio', 'uf', 'alunos') GROUP BY id_tabela, chave),
c AS (SELECT 'municipio' AS tabela, CAST(rede AS VARCHAR) AS chave, count(*) AS n FROM municipio GROUP BY 2
      UNION ALL SELECT 'uf', CAST(rede AS VARCHAR), count(*) FROM uf GROUP BY 2
      UNION ALL SELECT 'alunos', CAST(rede AS VARCHAR), count(*) FROM alunos GROUP BY 2)
SELECT d.tabela, d.chave, d.valor, CAST(coalesce(c.n, 0) AS BIGINT) AS linhas, coalesce(c.n, 0) > 0 AS presente
FROM d LEFT JOIN c ON c.tabela = d.tabela AND c.chave = d.chave
