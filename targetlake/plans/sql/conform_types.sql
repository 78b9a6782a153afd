-- Municipal targets conformed to the Silver types.
SELECT ano, CAST(id_municipio AS VARCHAR) AS id_municipio, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao,
       CASE WHEN isnan(nivel_alfabetizacao) THEN NULL ELSE nivel_alfabetizacao END AS nivel_alfabetizacao, CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END AS meta_alfabetizacao_2024, CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END AS meta_alfabetizacao_2025, CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END AS meta_alfabetizacao_2026, CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END AS meta_alfabetizacao_2027, CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END AS meta_alfabetizacao_2028, CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END AS meta_alfabetizacao_2029, CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END AS meta_alfabetizacao_2030
FROM meta_alfabetizacao_municipio
