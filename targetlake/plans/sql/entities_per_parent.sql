-- Distinct municipalities per state with a total row.
WITH ufm AS (SELECT ibge_code, max(uf) AS uf FROM ibge_uf_map WHERE ibge_code IS NOT NULL GROUP BY ibge_code),
c AS (SELECT DISTINCT id_municipio FROM municipio WHERE id_municipio IS NOT NULL),
p AS (SELECT u.uf, count(*) AS municipios FROM c JOIN ufm u ON u.ibge_code = TRY_CAST(substr(c.id_municipio, 1, 2) AS INTEGER) GROUP BY u.uf),
a AS (SELECT uf, municipios, 0 AS t FROM p UNION ALL SELECT NULL, coalesce(sum(municipios), 0), 1 FROM p)
SELECT CAST(row_number() OVER (ORDER BY t, municipios DESC, uf) AS INTEGER) AS posicao, uf, CAST(municipios AS BIGINT) AS municipios FROM a
