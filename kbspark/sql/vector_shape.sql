-- Count, sizes and zero vectors of all ticket vectors.
SELECT count(*) AS n, CAST(min(len(embeddings)) AS INTEGER) AS min_dim, CAST(max(len(embeddings)) AS INTEGER) AS max_dim,
       count(*) FILTER (WHERE list_max(list_transform(embeddings, lambda x: abs(x))) = 0) AS n_zero,
       count(*) > 0 AND coalesce(min(len(embeddings)) = max(len(embeddings)), false) AS ok
FROM gold_runs
