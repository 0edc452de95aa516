-- Record of the published collection: first version, common vector size, cosine metric, point count.
SELECT CAST(1 AS BIGINT) AS version, CAST(min(len(embeddings)) AS INTEGER) AS size, 'cosine' AS metric,
       count(*) AS points
FROM gold_runs
