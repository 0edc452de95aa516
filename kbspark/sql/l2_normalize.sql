-- Euclidean norm in double and the unit vector (NULL for zero vectors).
SELECT run_ts, source_file, norm,
       CASE WHEN norm > 0 THEN list_transform(embeddings, lambda x: x::DOUBLE / norm) END AS unit
FROM (SELECT run_ts, source_file, embeddings,
             sqrt(list_sum(list_transform(embeddings, lambda x: x::DOUBLE * x::DOUBLE))) AS norm FROM gold_runs)
