-- Numbered rows as points with the passage as the only payload field.
SELECT row_number() OVER (ORDER BY run_ts, source_file) - 1 AS id, embeddings AS vector,
       {'Conteúdo': texto} AS payload
FROM gold_runs
