-- Newest run's row per ticket: largest run_ts, then smallest source_file.
SELECT custom_id, run_ts, source_file, canal, texto, embeddings FROM (
  SELECT *, row_number() OVER (PARTITION BY custom_id ORDER BY run_ts DESC, source_file) AS rn FROM gold_runs)
WHERE rn = 1
