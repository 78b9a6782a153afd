-- Municipality results with the source label, leaving out the two run-time stamps.
SELECT *, 'batch' AS origem_ultimo_valor FROM municipio
