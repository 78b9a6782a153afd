-- Two Bronze runs of municipio: every row twice, leaving out the run stamps and ingest ids.
SELECT * FROM municipio
UNION ALL
SELECT * FROM municipio
