"""Plan shape: scans are pruned and filtered, column helpers stay in the JVM, search plans no
cross join, and the ledger check happens before any text is read."""

from kbspark import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_pushes_prefix_into_scan(spark, data_root):
    p = plan(reports.list_objects(spark, str(data_root / "sf0.01")))
    assert "StringStartsWith(blob_path,knowledge_base)" in p
    assert "content" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_column_helpers_run_without_python(spark, data_root):
    root = str(data_root / "sf0.01")
    for name in ["parse_label", "parse_embedding", "model_requests", "ticket_text", "read_texts", "enrich_documents"]:
        p = plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in p and "PythonUDF" not in p, name


def test_search_has_no_cross_join(spark, data_root):
    p = plan(reports.cosine_top_k(spark, str(data_root / "sf0.01")))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_unprocessed_files_is_an_anti_join(spark, data_root):
    p = plan(reports.unprocessed_files(spark, str(data_root / "sf0.01")))
    assert "LeftAnti" in p
