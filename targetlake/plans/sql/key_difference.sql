-- Result keys without targets and target keys without results.
WITH r AS (SELECT DISTINCT id_municipio, ano FROM municipio WHERE rede = 3),
t AS (SELECT DISTINCT CAST(id_municipio AS VARCHAR) AS id_municipio, ano FROM meta_alfabetizacao_municipio)
SELECT 'sem_meta' AS lado, * FROM (SELECT * FROM r EXCEPT SELECT * FROM t)
UNION ALL
SELECT 'sem_resultado', * FROM (SELECT * FROM t EXCEPT SELECT * FROM r)
