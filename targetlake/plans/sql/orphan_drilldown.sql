-- Rows of municipality-years with no Municipal-network row.
WITH k AS (SELECT id_municipio, ano FROM municipio WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
           GROUP BY id_municipio, ano HAVING count(*) FILTER (WHERE rede = 3) = 0)
SELECT m.id_municipio, m.ano, m.rede, m.serie, m.taxa_alfabetizacao FROM municipio m
JOIN k ON k.id_municipio = m.id_municipio AND k.ano = m.ano
