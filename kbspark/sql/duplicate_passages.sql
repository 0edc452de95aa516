-- Passages held by two or more run rows.
SELECT texto, count(*) AS n_rows, count(DISTINCT run_ts) AS n_runs, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
FROM gold_runs GROUP BY texto HAVING count(*) >= 2
