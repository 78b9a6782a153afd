-- State and national targets stacked by column name.
SELECT ano, sigla_uf, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao_2024, meta_alfabetizacao_2025,
       meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
FROM meta_alfabetizacao_uf
UNION ALL
SELECT ano, NULL, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao_2024, meta_alfabetizacao_2025,
       meta_alfabetizacao_2026, meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029, meta_alfabetizacao_2030
FROM meta_alfabetizacao_brasil
