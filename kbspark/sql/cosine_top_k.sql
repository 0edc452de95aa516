-- Exact top 5 points per valid question by cosine, ranked on the score rounded to 6 places.
WITH points AS (
  SELECT row_number() OVER (ORDER BY run_ts, source_file) - 1 AS id, embeddings AS v FROM gold_runs),
dim AS (SELECT min(len(v)) AS d FROM points),
p AS (SELECT * FROM points WHERE list_max(list_transform(v, lambda x: abs(x))) > 0),
q AS (SELECT question_id, embedding AS e FROM search_questions, dim
      WHERE embedding IS NOT NULL AND len(embedding) = dim.d AND list_max(list_transform(embedding, lambda x: abs(x))) > 0),
s AS (
  SELECT q.question_id, p.id,
    list_sum(list_transform(list_zip(q.e, p.v), lambda t: t[1]::DOUBLE * t[2]::DOUBLE))
      / (sqrt(list_sum(list_transform(q.e, lambda x: x::DOUBLE * x::DOUBLE))) * sqrt(list_sum(list_transform(p.v, lambda x: x::DOUBLE * x::DOUBLE)))) AS score
  FROM q CROSS JOIN p)
SELECT question_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, id) AS rank FROM s)
WHERE rank <= 5
