"""Line, passage and near-duplicate removal against brute force, on odd documents."""

import numpy as np
import pytest

import corpus_pipeline
from kbspark.llm import line_dedup, links, near_duplicates, passages, sketch_duplicates
from tests.llm import oracles as O

SCHEMA = "doc_id bigint, text string, n_words string"


@pytest.fixture(scope="module")
def rows():
    return O.odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_frequent_lines_go_from_every_document(spark, docs, rows):
    index = line_dedup.add_documents(line_dedup.empty_index(spark, least=3), docs)
    got = line_dedup.line_report(docs, index).collect()
    kept = O.without_frequent_lines([text for _, text, _ in rows], 3)
    key = lambda x: (x[0] is None, *x)
    want = [(i, (text or "").count("\n") + 1, O.sha(rest)) for (i, text, _), rest in zip(rows, kept)]
    assert sorted(((r.doc_id, r.n_lines, r.kept_sha256) for r in got), key=key) == sorted(want, key=key)
    assert sum(r.n_dropped for r in got) > 0


def test_a_text_with_many_copies_survives_line_and_copy_removal_once(spark):
    text, shared = O.made_up_text(60, 5) + "\n" + O.made_up_text(60, 6), "Shared footer line"
    rows = [(i, text) for i in range(30, 18, -1)] + [(i, f"{O.made_up_text(30, i)}\n{shared}") for i in range(40, 52)]
    rows += [(None, f"{O.made_up_text(30, i)}\nno id") for i in range(60, 72)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    lines = corpus_pipeline.frequent_lines(spark, docs, "")
    got = [(r.doc_id, r.text) for r in lines.collect()]
    assert len(got) == len(rows) and [i for i, kept in got if kept == text] == [19]
    assert [i for i, kept in got if shared in kept] == [40] and sum("no id" in kept for _, kept in got) == 1
    kept = corpus_pipeline.near_copies(spark, lines, "").collect()
    assert [r.doc_id for r in kept if r.text == text] == [19] and len(kept) == len(rows) - 11 and all(r.text.strip() for r in kept)


def test_removing_documents_undoes_adding_them(spark, docs):
    first, second = docs.filter("doc_id < 45"), docs.filter("doc_id >= 45 or doc_id is null")
    before = line_dedup.add_documents(line_dedup.empty_index(spark, least=2), first)
    after = line_dedup.remove_documents(line_dedup.add_documents(before, second), second)
    assert sorted(before.counts.collect()) == sorted(after.counts.collect())
    report = lambda index: sorted((r.doc_id, r.kept_sha256) for r in line_dedup.line_report(first, index).collect())
    assert report(before) == report(after)


def test_cuckoo_filter_never_forgets_a_key_and_can_fill_up():
    keys = np.random.default_rng(0).integers(0, 2**63, (2, 20000)).astype(np.uint64)
    table = line_dedup.CuckooFilter()
    table.insert(*keys[:, :12000])
    assert table.holds(*keys[:, :12000]).all() and table.holds(*keys[:, 12000:]).mean() < 0.01
    table.delete(*keys[:, :6000])
    assert table.holds(*keys[:, 6000:12000]).all() and table.holds(*keys[:, :6000]).mean() < 0.01
    table.insert(*keys)
    assert table.table is None and table.holds(*keys).all()
    assert line_dedup.CuckooFilter.from_bytes(table.to_bytes()).table is None


def test_earlier_passages_go(docs, rows):
    got = {(r.doc_id, r.n_words, r.n_removed, r.text) for r in passages.without_repeats(docs).collect()}
    ordered = sorted({(i, text) for i, text, _ in rows}, key=lambda x: (x[0] is not None, x[0]))
    assert got == set(O.without_earlier_windows(ordered, 20))
    assert passages.without_repeats(docs).count() == len(rows)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_are_components_of_similar_sets(spark, size, percent):
    base = [O.made_up_text(n, n).split() for n in (6, 9, 40, 150)]
    texts = []
    for k, words in enumerate(base):
        for copy in range(12):
            changed = list(words)
            for place in range(copy % 4):
                changed[(copy * 7 + place * 5) % len(words)] = f"new{copy % 5}"
            texts.append(" ".join(changed + [f"end{x}" for x in range(copy % 3)]))
    rows = list(enumerate(texts + [t for t in O.ODD_TEXTS]))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), size, percent).collect()
    sets = {i: O.shingles(text, size) for i, text in rows}
    want = O.components(sets, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want)


def test_tables_that_grow_with_the_corpus_are_not_broadcast(docs, monkeypatch):
    plans, store = [], links.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    for module in (links, near_duplicates, sketch_duplicates):
        monkeypatch.setattr(module, "stored", watched)
    for search in (near_duplicates.near_duplicates, sketch_duplicates.sketch_duplicates):
        plans.append(search(docs)._jdf.queryExecution().executedPlan().toString())
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line]
    # Only the few components that are compared in blocks go to every task.
    assert joins and all("SortMergeJoin" in line or "BroadcastHashJoin [component#" in line and "LeftOuter" in line for line in joins)


def test_one_document_of_each_component_stays(docs, rows):
    classes = near_duplicates.near_duplicates(docs)
    kept = near_duplicates.one_of_each(docs, classes)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 39 in ids and not {42, 45} & set(ids)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert line_dedup.line_report(none, line_dedup.add_documents(line_dedup.empty_index(spark), none)).count() == 0
