-- Mean rate and score per network code.
WITH r AS (SELECT id_municipio, ano, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(media_portugues) THEN NULL ELSE media_portugues END AS media_portugues FROM municipio
           WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND rede IN (3, 2, 5)),
p AS (SELECT id_municipio, ano,
  avg(CASE WHEN rede = 3 THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_municipal,
  avg(CASE WHEN rede = 2 THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_estadual,
  avg(CASE WHEN rede = 5 THEN taxa_alfabetizacao END) AS taxa_alfabetizacao_publica,
  avg(CASE WHEN rede = 3 THEN media_portugues END) AS media_portugues_municipal,
  avg(CASE WHEN rede = 2 THEN media_portugues END) AS media_portugues_estadual,
  avg(CASE WHEN rede = 5 THEN media_portugues END) AS media_portugues_publica
  FROM r GROUP BY id_municipio, ano)
SELECT * FROM p WHERE coalesce(taxa_alfabetizacao_municipal, taxa_alfabetizacao_estadual, taxa_alfabetizacao_publica,
  media_portugues_municipal, media_portugues_estadual, media_portugues_publica) IS NOT NULL
