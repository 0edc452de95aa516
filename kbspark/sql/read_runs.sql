-- Every run row with its vector size.
SELECT run_ts, source_file, custom_id, canal, texto, embeddings, CAST(len(embeddings) AS INTEGER) AS n_dim
FROM gold_runs
