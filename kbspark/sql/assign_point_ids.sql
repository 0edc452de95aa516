-- Dense 0-based ids in (run_ts, source_file) order.
SELECT row_number() OVER (ORDER BY run_ts, source_file) - 1 AS id, run_ts, source_file FROM gold_runs
