"""Embedding whitening, conversation repair and near duplicates by sketches, against brute force."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from kbspark.llm import conversations, edits, links, set_sketch, sketch_duplicates, spectrum, whitening
from tests.llm import oracles as O


@pytest.mark.parametrize("n", [1, 2, 7, 40])
@pytest.mark.parametrize("rank", [1, 40])
def test_leading_eigenpairs(n, rank):
    b = np.random.default_rng(n).normal(size=(n, min(n, rank)))
    matrix = b @ b.T
    values, vectors = spectrum.leading_pairs(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][: min(4, n, rank)]
    assert np.allclose(values, want, rtol=1e-10) and np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * want[0])


def test_equal_eigenvalues_and_counts():
    values, vectors = spectrum.leading_pairs(np.diag([3.0, 1, 3, 3, 0, 1]), 4)
    assert np.allclose(values, [3, 3, 3, 1]) and np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-10)
    assert len(spectrum.leading_pairs(np.zeros((3, 3)), 2)[0]) == 0
    matrix = np.random.default_rng(0).normal(size=(30, 30))
    matrix += matrix.T
    known = np.linalg.eigvalsh(matrix)
    assert all(spectrum.count_below(matrix, s) == (known < s).sum() for s in np.linspace(-12, 12, 49))


def test_whitened_embeddings(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 40).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(k, v, 7) for k, v in enumerate(vectors)] + [(3, vectors[3], 7), (None, vectors[5], 7)] + [(900 + k, v, 7) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int").repartition(5)
    got = whitening.whiten(df).collect()
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs((x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 4 * 302 and {r.vec_id for r in got} == {None, *range(300)}
    for r in got:
        k = 5 if r.vec_id is None else r.vec_id
        assert r.n == n and abs(abs(r.whitened) - want[k, r.component - 1]) < 1e-9 and int(r.deviation) == ((n * x[k] - total) ** 2).sum()
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    assert whitening.whiten(df.limit(0)).count() == 0 and whitening.whiten(df.filter("vec_id = 3")).count() == 0
    far = spark.createDataFrame([(k, [k * 1e6, float(k % 2)]) for k in range(5)], "vec_id bigint, embedding array<double>")
    assert {int(r.deviation) for r in whitening.whiten(far).filter("vec_id = 0").collect()} == {(5 * 0 - 10 * 256 * 10**6) ** 2 + (256 * 2) ** 2}


def cheapest_repair(turns):
    """Search over all edits; ``turns`` are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, roles, out = heapq.heappop(heap)
        if (k, roles[-1:]) in seen:
            continue
        seen.add((k, roles[-1:]))
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        found = [(cost + 3, audit + "I", k, roles + r[0], (*out, f"{r}:")) for r in ("user", "assistant")]
        if k < len(turns):
            role, text, fault = turns[k]
            found.append((cost + 4, audit + "D", k + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                found.append((more, audit + "K", k + 1, roles + (role or "?")[:1], (*out, f"{role}:{text}")))
                found += [(more + 3, audit + "R", k + 1, roles + r[0], (*out, f"{r}:{text}")) for r in ("user", "assistant")]
        for item in found:
            if re.fullmatch("s?(ua)*u?", item[3]):
                heapq.heappush(heap, item)


def brute_repair(turns):
    seen, marked = set(), []
    for _, role, text in turns:
        solid = (text or "").rstrip(O.SPACES)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
    known = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum((a[0] or "?")[:1] + (b[0] or "?")[:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, audit, out = cheapest_repair(marked)
    counts = [sum(fault == kind for *_, fault in marked) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("window", [5, 1 << 16])
def test_conversations_get_the_cheapest_repair(spark, window, monkeypatch):
    # Turns made up for the test, with lost, empty, repeated and cut-off ones.
    monkeypatch.setattr(edits, "WINDOW", window)
    rng = random.Random(window)
    talks = {}
    for k in range(120):
        turns = [(None, "user", "No turn.")] if k % 9 == 0 else []
        for turn in range(rng.choice([0, 1, 2, 4, 9, 30])):
            if rng.random() < 0.9:
                role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
                text = rng.choice(["Yes.", "Why?", "é ok! \n", "cut off", "", " \t", None, f"Text {turn}."])
                turns += [(turn - 3, role, text)] * rng.choice([1, 1, 1, 2, 3])
        talks[k] = turns
    rows = [(k, *turn, "clash") for k, turns in talks.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(df, spark.createDataFrame([(k,) for k in talks], "conv_id bigint")).collect()}
    assert got == {k: brute_repair(turns) for k, turns in talks.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.repair_report(none, none).count() == 0
    alone = conversations.repair_report(none, spark.createDataFrame([(1,), (1,), (None,)], "conv_id bigint")).collect()
    assert sorted((r.conv_id is None, r.cost, r.audit, r.repaired_sha256) for r in alone) == [(False, 0, "", O.sha("")), (True, 0, "", O.sha(""))]


def near_texts():
    out = []
    for k, n in enumerate((6, 12, 40, 90, 200)):
        words = O.made_up_text(n, 50 + k).split()
        for copy in range(14):
            changed = list(words)
            for place in range(copy % 7):
                changed[(copy * 7 + place * 5) % n] = f"new{copy % 5}"
            out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("block", [4, 4096])
def test_sketches_find_all_components(spark, block, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", block)
    rows = [(k, text, "clash") for k, text in enumerate([*near_texts(), *O.ODD_TEXTS])]
    df = spark.createDataFrame([*rows, rows[20], (None, rows[20][1], ""), (None, None, "")], "doc_id bigint, text string, n string").repartition(4)
    got = sketch_duplicates.sketch_duplicates(df, 2, 80).collect()
    sets = {i: O.shingles(text, 2) for i, text, _ in rows}
    want = O.components(sets, 80)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {(i, len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(got) == len(rows) + 3 and all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    assert sketch_duplicates.sketch_duplicates(df.limit(0)).count() == 0


def test_registers_merge_and_tell_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**48, 3000).astype(np.uint64)
    registers = lambda *sets: set_sketch.set_registers(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 512)
    a, b = pool[:2000], pool[500:2500]  # 0.6 alike
    one, two, both, none = registers(a, b, pool[:2500], pool[:0])
    assert (np.maximum(one, two) == both).all() and not none.any()
    assert abs((one == two).mean() - 0.6) < 0.1
    sizes = np.array([2000, 2000])
    pair = lambda x: np.stack([x, x])
    assert set_sketch.maybe_similar(pair(one), pair(two), sizes, sizes, 0.6).all()
    assert not set_sketch.maybe_similar(pair(one), pair(two), sizes, sizes, 0.8).any()


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (300, 299), (299, 298)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {k: 0 if k < 100 else 100 if k < 200 else 298 for pair in pairs for k in pair}
