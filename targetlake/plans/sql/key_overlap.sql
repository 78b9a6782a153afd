-- Overlap of municipality codes between results and targets.
WITH r AS (SELECT DISTINCT id_municipio AS c FROM municipio WHERE id_municipio IS NOT NULL),
t AS (SELECT DISTINCT CAST(id_municipio AS VARCHAR) AS c FROM meta_alfabetizacao_municipio WHERE id_municipio IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT c FROM r INTERSECT SELECT c FROM t)) AS em_ambos,
       (SELECT count(*) FROM (SELECT c FROM r EXCEPT SELECT c FROM t)) AS so_resultado,
       (SELECT count(*) FROM (SELECT c FROM t EXCEPT SELECT c FROM r)) AS so_meta
