-- Municipality results with their crosswalk name.
WITH nomes AS (SELECT CAST(codigo_municipio AS VARCHAR) AS cod, max(nome_municipio) AS nome_municipio FROM ibge_municipios WHERE codigo_municipio IS NOT NULL GROUP BY 1)
SELECT m.ano, m.id_municipio, m.rede, m.serie, n.nome_municipio FROM municipio m
LEFT JOIN nomes n ON n.cod = m.id_municipio
