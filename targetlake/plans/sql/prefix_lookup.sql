-- Pupil records with their state.
WITH ufm AS (SELECT ibge_code, max(uf) AS uf FROM ibge_uf_map WHERE ibge_code IS NOT NULL GROUP BY ibge_code)
SELECT a.id_aluno, a.id_municipio, u.uf FROM alunos a
LEFT JOIN ufm u ON u.ibge_code = TRY_CAST(substr(CAST(a.id_municipio AS VARCHAR), 1, 2) AS INTEGER)
