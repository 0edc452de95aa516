"""Exact and approximate cosine search against a brute-force NumPy answer on made-up vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from kbspark.operators import search
from kbspark.operators.ann import ivf_top_k
from kbspark.operators.search import cosine_top_k, similar_pairs


def brute_top_k(points, questions, k):
    out = {}
    for qid, q in questions:
        q = np.asarray(q, dtype=np.float64)
        if q is None or len(q) != len(points[0][1]) or not q.any():
            continue
        scored = []
        for pid, v in points:
            v = np.asarray(v, dtype=np.float64)
            if not v.any():
                continue
            scored.append((round(float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), 6), pid))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[qid] = [pid for _, pid in scored[:k]]
    return out


def make(spark, seed=3, n=300, dim=16, nq=12):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, dim)).astype(np.float32)
    vecs[5] = 0.0
    vecs[7] = vecs[9]  # a duplicated vector: a tie broken by id
    points = [(i, vecs[i].tolist()) for i in range(n)]
    qs = [(100 + j, rng.normal(size=dim).astype(np.float32).tolist()) for j in range(nq)]
    qs.append((900, [0.0] * dim))
    qs.append((901, [1.0] * (dim - 1)))
    qs.append((902, vecs[7].tolist()))
    pdf = spark.createDataFrame(points, "id bigint, vector array<float>").repartition(4)
    qdf = spark.createDataFrame(qs, "question_id bigint, embedding array<float>")
    return points, qs, pdf, qdf


def test_exact_top_k_matches_brute_force(spark):
    points, qs, pdf, qdf = make(spark)
    got = {}
    for r in cosine_top_k(pdf, qdf, dim=16, k=5).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append(r.id)
    want = brute_top_k(points, [(q, v) for q, v in qs if len(v) == 16 and any(v)], 5)
    assert got == want
    assert got[902][:2] == [7, 9]


def test_similar_pairs_matches_brute_force(spark):
    points, qs, pdf, qdf = make(spark, nq=4)
    got = {(r.question_id, r.id) for r in similar_pairs(pdf, qdf, dim=16, threshold=0.5).collect()}
    want = set()
    for qid, q in qs:
        q = np.asarray(q, dtype=np.float64)
        if len(q) != 16 or not q.any():
            continue
        for pid, v in points:
            v = np.asarray(v, dtype=np.float64)
            if v.any() and q @ v / np.linalg.norm(q) / np.linalg.norm(v) >= 0.5:
                want.add((qid, pid))
    assert got == want


def test_ivf_recall(spark):
    points, qs, pdf, qdf = make(spark, n=400, nq=20)
    exact = brute_top_k(points, [(q, v) for q, v in qs if len(v) == 16 and any(v)], 5)
    got = {}
    for r in ivf_top_k(pdf, qdf, dim=16, k=5).collect():
        got.setdefault(r.question_id, set()).add(r.id)
    recall = np.mean([len(got.get(q, set()) & set(ids)) / len(ids) for q, ids in exact.items()])
    assert recall >= 0.9


def test_ivf_index_is_reused(spark, scratch_dir):
    points, qs, pdf, qdf = make(spark, n=200, nq=5)
    first = {(r.question_id, r.id) for r in ivf_top_k(pdf, qdf, dim=16, k=5, index_dir=f"{scratch_dir}/ix").collect()}
    mtime = os.path.getmtime(f"{scratch_dir}/ix/centroids/_SUCCESS")
    again = {(r.question_id, r.id) for r in ivf_top_k(pdf, qdf, dim=16, k=5, index_dir=f"{scratch_dir}/ix").collect()}
    assert first == again
    assert os.path.getmtime(f"{scratch_dir}/ix/centroids/_SUCCESS") == mtime


def test_many_equal_points_and_several_question_groups(spark, monkeypatch):
    """Ties go to the smaller ids however often a vector repeats, also when questions are divided."""
    monkeypatch.setattr(search, "GROUP_QUESTIONS", 2)
    points = spark.range(3000).select("id", F.array(F.lit(1.0), (F.col("id") >= 2990).cast("double")).alias("vector"))
    questions = spark.range(5).select(F.col("id").alias("question_id"), F.array(F.lit(1.0), F.lit(0.0)).alias("embedding"))
    got = cosine_top_k(points, questions, dim=2, k=3).orderBy("question_id", "rank").collect()
    assert [(r.question_id, r.rank, r.id) for r in got] == [(q, k + 1, k) for q in range(5) for k in range(3)]
    assert similar_pairs(points, questions, dim=2, threshold=0.9).count() == 5 * 2990


def test_no_questions_or_points(spark):
    _, _, points, questions = make(spark, n=20, nq=2)
    for search_for in (cosine_top_k, similar_pairs):
        assert search_for(points, questions.limit(0), dim=16).count() == 0
        assert search_for(points.limit(0), questions, dim=16).count() == 0
