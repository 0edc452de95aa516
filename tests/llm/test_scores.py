"""Learnt scores on held-out texts, quality rules, decontamination and personal data."""

import random
import re
from collections import Counter

import pytest

from kbspark.llm import contamination, line_labels, personal_data, quality_score, toxicity
from kbspark.llm.samples import fold
from kbspark.sources.tables import read_table
from tests.llm import oracles as O

SCHEMA = "doc_id bigint, text string, n_words string"


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(("label", "folds", "threshold", "learn"), [("quality", 5, 0.3, quality_score.learn_quality), ("toxic", 3, 0.7, toxicity.learn_toxicity)])
def test_scores_agree_with_held_out_labels(spark, tables, label, folds, threshold, learn):
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold("doc_id", folds) == 0
    score = quality_score.text_score(spark, learn(docs, labels, ~held_out, rows=3000))
    known = docs.join(labels.select("doc_id", label), "doc_id").filter(held_out)
    pairs = Counter((r[label], r.score >= threshold) for r in known.select(label, score("text").alias("score")).collect())
    assert pairs[1, True] >= 0.85 * (pairs[1, True] + pairs[1, False])
    assert pairs[0, False] >= 0.95 * (pairs[0, True] + pairs[0, False])
    odd = spark.createDataFrame(O.odd_documents(), SCHEMA)
    assert all(0 <= r.score <= 1 for r in quality_score.score_report(odd, score, held_out, threshold).collect())


@pytest.mark.parametrize("learn", [quality_score.learn_quality, toxicity.learn_toxicity])
def test_without_labels_all_texts_score_alike(spark, learn):
    docs = spark.createDataFrame(O.odd_documents(), SCHEMA)
    labels = spark.createDataFrame([(0, None, None)], "doc_id bigint, quality int, toxic int")
    score = quality_score.text_score(spark, learn(docs, labels))
    assert docs.select(score("text").alias("s")).distinct().count() == 1


def test_word_rules_count_as_stated(spark):
    rows = O.odd_documents()
    quality = line_labels.line_quality(spark, line_labels.DEFAULT_CHAIN)
    got = line_labels.quality_report(spark.createDataFrame(rows, SCHEMA), quality).collect()
    want = []
    for i, text, _ in rows:
        words, lines = O.WORD.findall(text or ""), (text or "").split("\n")
        counts = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if counts[tuple(words[k : k + 3])] > 1 for j in range(3)}
        copies = sum(bool(O.WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed))
    key = lambda r: (r[0] is None, *r)
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=key) == sorted(want, key=key)
    assert not any(r.kept and r.base_failed for r in got)


def test_line_chain_finds_the_likeliest_labels():
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(3)
    chain = line_labels.LineChain(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = [1, 5, 3, 7]
    x, first = rng.normal(size=(sum(lengths), 3)), np.concatenate([[0], np.cumsum(lengths)])
    got = chain.decode(x, first)
    for a, b in zip(first, first[1:]):
        total = lambda s: sum(chain.weights @ x[a + k] for k, v in enumerate(s) if v) + sum(chain.step[p, q] for p, q in zip(s, s[1:]))
        assert tuple(got[a:b].astype(int)) == max(product((0, 1), repeat=b - a), key=total)


def test_benchmark_windows_are_found(spark):
    items = [(1, O.made_up_text(30, 11)), (2, "Short item"), (None, O.made_up_text(15, 12)), (10, O.made_up_text(30, 11)), (4, ""), (5, None)]
    rows = O.odd_documents() + [(900, "x " + "".join(c.upper() if c.isascii() else c for c in O.made_up_text(30, 11)).replace(" ", "-"), ""), (901, "a short, ITEM. b", ""), (902, O.made_up_text(15, 12), "")]
    hits = contamination.benchmark_hits(spark, spark.createDataFrame(items, "item_id bigint, text string"))
    docs = spark.createDataFrame(rows, SCHEMA)
    normal = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", O.lower(text or ""))
    windows = {}
    for item, text in items:
        words = normal(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).update([str(item)] if item is not None else [])
    want = set()
    for i, text, _ in rows:
        words, hit, names = normal(text), set(), set()
        for window, found in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= found
        want.add((i, len(words), len(hit), ",".join(sorted(names))))
    got = contamination.contamination_report(docs, hits).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got} == want
    assert sum(r.contaminated for r in got) == 3
    kept = contamination.without_contaminated(docs, hits)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    nothing = contamination.benchmark_hits(spark, spark.createDataFrame([], "item_id bigint, text string"))
    assert contamination.without_contaminated(docs, nothing).count() == len(rows)


def test_personal_data_spans(spark):
    # All personal data here is made up for the test.
    text = "é mail a.b@c.example.com or 10.0.0.255, 10.0.0.256; card 4111 1111 1111 1111 call +1 (555) 010-9999."
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 20000), (5, "a@b a@b. 1.2.3"), (1, text), (None, text)]
    contexts = [(100 + k, f"my badge number: {'%032x' % (random.Random(k).getrandbits(128))} ok") for k in range(6)] + [(200, "my badge number: QX-77821 ok"), (201, "other badge: QX-77821 ok")]
    docs = spark.createDataFrame(rows + contexts, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs)
    got = {}
    for r in personal_data.personal_data_report(found).collect():
        got.setdefault(r.doc_id, []).append(r)
    place = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    base = ",".join([place("email", "a.b@c.example.com"), place("ip", "10.0.0.255"), place("card", "4111 1111 1111 1111"), place("phone", "+1 (555) 010-9999")])
    assert [r.spans for r in got[1]] == [base, base] and got[None][0].base_sha256 == O.sha(base)
    assert got[2][0].spans == got[3][0].spans == got[5][0].spans == "" and got[4][0].n_card == 0
    assert got[200][0].spans == "identifier:17:25" and got[201][0].spans == ""
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_words_before_known_personal_data_give_others_away(spark):
    # All personal data here is made up for the test.
    names = ["anna", "boris", "carla", "dmitri", "elena", "farid"]
    cards = ["4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "5105 1051 0510 5100", "6011 1111 1111 1117", "4222 2222 2222 2220"]
    texts = [f"Order 12 customer phone: +1 (017) 555-77{k}3 ok" for k in range(6)]
    texts += [f"Please write to {name}.smith@example.com today" for name in names] + [f"Order 12 card {card} paid" for card in cards]
    unseen = ["Order 12 customer phone: 0175557713 ok", "Please write to user-7713 today", "Order 12 card X4111-1111 paid", "Some other number 0175557713 here"]
    docs = spark.createDataFrame(list(enumerate(unseen + texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.identifier] for r in personal_data.find_personal_data(docs).collect()}
    place = lambda k, part: [(unseen[k].index(part), unseen[k].index(part) + len(part))]
    assert [found[k] for k in range(4)] == [place(0, "0175557713"), place(1, "user-7713"), place(2, "X4111-1111"), []]
