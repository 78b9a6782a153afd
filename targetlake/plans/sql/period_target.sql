-- Own-year target of each municipal target row.
SELECT ano, CAST(id_municipio AS VARCHAR) AS id_municipio, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao
FROM meta_alfabetizacao_municipio
