"""Word search, passages and summary requests against plain-Python versions."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kbspark import reports
from kbspark.operators.passages import text_passages
from kbspark.sources.tables import read_table


def passages(text, most):
    start = 0
    while start < len(text):
        piece = text[start : start + most]
        if len(text) - start > most:
            spaces = [k for k, c in enumerate(piece) if c.isspace()]
            piece = piece[: spaces[-1] + 1] if spaces else piece
        if not piece.isspace():
            yield start, piece
        start += len(piece)


def test_passages_end_after_white_space(spark):
    texts = ["", None, " \n", "short", "ab cd ef gh", "abcdefghijkl", "a b" + " " * 12 + "c", "é😀 😀é xyz w\n", "12345 ", "123456 8"]
    got = text_passages(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), 5).collect()
    assert {(r.n, r.start, r.passage) for r in got} == {(n, *x) for n, text in enumerate(texts) for x in passages(text or "", 5)}


def article_texts(spark, root):
    listed = {r.blob_path for r in reports.list_objects(spark, root).collect()}
    return {r.blob_path: r.text for r in reports.read_texts(spark, root).collect() if r.blob_path in listed}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_articles_become_a_collection(spark, data_root, scale):
    root = str(data_root / scale)
    want = sorted((path.encode(), *x) for path, text in article_texts(spark, root).items() for x in passages(text, 2000))
    got = sorted(reports.articles_to_collection(spark, root).collect())
    assert [(r.blob_path.encode(), r.start, r.passage) for r in got] == want and [r.id for r in got] == list(range(len(want)))
    assert all(abs(np.linalg.norm(r.vector) - 1) < 1e-3 for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_ranks_articles_by_rare_words(spark, data_root, scale):
    root = str(data_root / scale)
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    counts = {path: Counter(found) for path, text in article_texts(spark, root).items() if (found := words(text))}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    holders = Counter(w for c in counts.values() for w in c)
    want = {}
    for q in read_table(spark, root, "search_questions").collect():
        scores = defaultdict(float)
        for w in set(words(q.text)) & holders.keys():
            for path, c in counts.items():
                if w in c:
                    rare = math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5))
                    scores[path] += rare * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        best = sorted((-round(s, 6), path.encode()) for path, s in scores.items())[:10]
        want |= {(q.question_id, k): (path.decode(), -s) for k, (s, path) in enumerate(best, 1)}
    got = {(r.question_id, r["rank"]): (r.blob_path, r.score) for r in reports.article_search(spark, root).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 2e-6 for k in want)
