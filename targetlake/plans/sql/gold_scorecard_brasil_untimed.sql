-- National scorecard, every column but the two run-time stamps.
WITH mb AS (SELECT ano, rede, CASE WHEN isnan(taxa_alfabetizacao) THEN NULL ELSE taxa_alfabetizacao END AS taxa_alfabetizacao, CASE WHEN isnan(percentual_participacao) THEN NULL ELSE percentual_participacao END AS percentual_participacao, CASE ano WHEN 2024 THEN CASE WHEN isnan(meta_alfabetizacao_2024) THEN NULL ELSE meta_alfabetizacao_2024 END WHEN 2025 THEN CASE WHEN isnan(meta_alfabetizacao_2025) THEN NULL ELSE meta_alfabetizacao_2025 END WHEN 2026 THEN CASE WHEN isnan(meta_alfabetizacao_2026) THEN NULL ELSE meta_alfabetizacao_2026 END WHEN 2027 THEN CASE WHEN isnan(meta_alfabetizacao_2027) THEN NULL ELSE meta_alfabetizacao_2027 END WHEN 2028 THEN CASE WHEN isnan(meta_alfabetizacao_2028) THEN NULL ELSE meta_alfabetizacao_2028 END WHEN 2029 THEN CASE WHEN isnan(meta_alfabetizacao_2029) THEN NULL ELSE meta_alfabetizacao_2029 END WHEN 2030 THEN CASE WHEN isnan(meta_alfabetizacao_2030) THEN NULL ELSE meta_alfabetizacao_2030 END END AS meta_alfabetizacao FROM meta_alfabetizacao_brasil WHERE ano IS NOT NULL),
scb AS (SELECT mb.*, taxa_alfabetizacao - meta_alfabetizacao AS deficit_meta, taxa_alfabetizacao IS NOT NULL AS possui_resultado, meta_alfabetizacao IS NOT NULL AS possui_meta, coalesce(percentual_participacao < 85, false) AS baixa_confiabilidade FROM mb)
SELECT ano, rede, taxa_alfabetizacao, percentual_participacao, meta_alfabetizacao, deficit_meta, possui_resultado,
       possui_meta, baixa_confiabilidade, 'batch' AS origem_ultimo_valor
FROM scb
