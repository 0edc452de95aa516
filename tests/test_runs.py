"""Gold runs, dense point ids and the versioned collection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kbspark.operators.runs import CollectionValidationError, assign_dense_ids, latest_run_rows, union_runs
from kbspark.sinks.collection import current_points, current_record, replace_collection, upsert_points


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.text("abc", min_size=1, max_size=3)), min_size=1, max_size=40, unique=True),
       st.integers(1, 6))
def test_dense_ids_follow_order_on_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "run_ts bigint, source_file string").repartition(parts)
    got = sorted((r.id, r.run_ts, r.source_file) for r in assign_dense_ids(df).collect())
    want = [(i, *row) for i, row in enumerate(sorted(rows))]
    assert got == want


def test_latest_run_rows(spark):
    rows = [("t1", 1, "a"), ("t1", 3, "b"), ("t1", 3, "a"), ("t2", 2, "c")]
    df = spark.createDataFrame(rows, "custom_id string, run_ts bigint, source_file string")
    got = {(r.custom_id, r.run_ts, r.source_file) for r in latest_run_rows(df).collect()}
    assert got == {("t1", 3, "a"), ("t2", 2, "c")}


def test_union_runs_by_name(spark):
    a = spark.createDataFrame([(1, "x", "email")], "run_ts bigint, source_file string, canal string")
    b = spark.createDataFrame([(2, "y")], "run_ts bigint, source_file string")
    got = sorted(union_runs([a, b, b]).collect())
    assert [tuple(r) for r in got] == [(1, "x", "email"), (2, "y", None), (2, "y", None)]
    with pytest.raises(ValueError):
        union_runs([])


def points(spark, rows):
    return spark.createDataFrame(
        [(i, v, (t,)) for i, v, t in rows], "id bigint, vector array<float>, payload struct<`Conteúdo`:string>"
    )


def test_collection_versions(spark, scratch_dir):
    target = f"{scratch_dir}/collection"
    replace_collection(points(spark, [(0, [1.0, 0.0], "a"), (1, [3.0, 4.0], "b")]), target)
    with pytest.raises(CollectionValidationError):
        replace_collection(points(spark, [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0, 0.0], "c")]), target)
    with pytest.raises(CollectionValidationError):
        replace_collection(points(spark, []), target)
    rec = current_record(spark, target).first()
    assert (rec.version, rec.size, rec.metric, rec.points) == (1, 2, "cosine", 2)
    upsert_points(points(spark, [(1, [0.0, 1.0], "b2"), (2, [1.0, 1.0], "c")]), target)
    got = {r.id: r.payload["Conteúdo"] for r in current_points(spark, target).collect()}
    assert got == {0: "a", 1: "b2", 2: "c"}
    assert current_record(spark, target).first().version == 2
