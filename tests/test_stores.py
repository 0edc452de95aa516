"""Reports on links, vectors and object stores, against plain-Python answers on the tables."""

import json

import numpy as np
import pytest

from kbspark import reports


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


def test_url_slug_has_one_row_for_each_link(spark, root):
    links = {r.link for r in reports.extract_catalog(spark, root).collect() if r.link is not None}
    got = reports.url_slug(spark, root).collect()
    slug = lambda link: "".join(c for c in link if c.isalnum() or c in "-_")
    assert sorted((r.link, r.slug, r.bronze_path) for r in got) == sorted((x, slug(x), f"bronze/{slug(x)}/{slug(x)}.html") for x in links)


def test_vector_json_reads_back_as_the_vector(spark, root):
    vectors = {(r.blob_path, r.replied_at): r.vector for r in reports.parse_embedding(spark, root).collect()}
    got = reports.vector_json(spark, root).collect()
    assert len(got) == len(vectors)
    for r in got:
        assert np.array_equal(np.float32(json.loads(r.json)), np.float32(vectors[r.blob_path, r.replied_at]))


def test_write_bronze_returns_the_whole_store(spark, root):
    before = {r.blob_path: r.html for r in spark.read.parquet(f"{root}/bronze_objects.parquet").collect()}
    fetched = {r.bronze_path: r.html for r in reports.crawl_to_bronze(spark, root).collect() if r.stored}
    want = {path: (html, False) for path, html in before.items()}
    want |= {path: (html, True) for path, html in fetched.items() if path not in before}
    got = reports.write_bronze(spark, root).collect()
    assert len(got) == len(want) and {r.blob_path: (r.html, r.new) for r in got} == want


def test_write_silver_returns_what_it_added(spark, root):
    want = {(r.silver_path, r.text) for r in reports.bronze_to_silver(spark, root).collect()}
    got = reports.write_silver(spark, root).collect()
    assert len(got) == len(want) and {(r.silver_path, r.text) for r in got} == want
