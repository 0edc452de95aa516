"""Crawl job on a made-up index page and a made-up recorded server."""

from kbspark.operators.fetch import replay_fetch
from kbspark.plans.articles import crawl_to_bronze

LINKS = [f"https://kb.example/a/{i}" for i in range(12)]


def index_page():
    items = "".join(f'<li class="Article"><a href="{link}">T{i}</a></li>' for i, link in enumerate(LINKS))
    items += '<li class="Article"><a href="https://kb.example/a/0">repeat</a></li>'
    return f'<ul><li class="Category"><a href="#">Main</a><ul><li class="Section"><a href="#">Sub</a><ul>{items}</ul></li></ul></li></ul>'


def slug(link):
    return "".join(c for c in link if c.isalnum() or c in "-_")


def setup(spark):
    pages = spark.createDataFrame(
        [(1, "https://kb.example/", 200, index_page()), (2, "https://kb.example/x", 503, "<p>erro</p>")],
        "page_id bigint, url string, status int, html string",
    )
    recorded = spark.createDataFrame(
        [(link, 1, 200, f"<html>{i}</html>") for i, link in enumerate(LINKS)],
        "link string, attempt int, status int, body string",
    )
    stored = spark.createDataFrame([(f"bronze/{slug(link)}/{slug(link)}.html",) for link in LINKS[:10]], "blob_path string")
    return pages, recorded, stored


def test_cap_before_and_after_skip(spark, scratch_dir):
    pages, recorded, stored = setup(spark)

    def fetch(links):
        return replay_fetch(links, recorded)

    before = crawl_to_bronze(pages, fetch, stored, f"{scratch_dir}/b1", f"{scratch_dir}/s1", cap=10, cap_before_skip=True)
    assert before.count() == 0
    after = crawl_to_bronze(pages, fetch, stored, f"{scratch_dir}/b2", f"{scratch_dir}/s2", cap=10)
    assert sorted(r.link for r in after.collect()) == LINKS[10:]
    rows = {r.link: r for r in after.collect()}
    assert rows[LINKS[11]].main_cat == "Main" and rows[LINKS[11]].sub_cat == "Sub" and rows[LINKS[11]].stored
    assert spark.read.parquet(f"{scratch_dir}/b2").count() == 2
    again = crawl_to_bronze(pages, fetch, stored.unionByName(spark.read.parquet(f"{scratch_dir}/b2").select("blob_path")),
                            f"{scratch_dir}/b2", f"{scratch_dir}/s3")
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch_dir}/b2").count() == 2


def test_crawl_matches_python_version_on_tables(spark, data_root):
    from kbspark import reports

    for scale in ["sf0.01", "odd"]:
        root = str(data_root / scale)
        items = reports.extract_catalog(spark, root).orderBy("page_id", "pos").collect()
        stored = {r.blob_path for r in spark.read.parquet(f"{root}/bronze_objects.parquet").select("blob_path").collect()}
        answers = {(r.link, r.attempt): (r.status, r.body) for r in spark.read.parquet(f"{root}/fetch_attempts.parquet").collect()}
        want = {}
        for it in items:
            if it.link is None:
                continue
            path = f"bronze/{slug(it.link)}/{slug(it.link)}.html"
            if path in stored or path in want:
                continue
            attempts, status, ok, body = 5, None, False, None
            for i in range(1, 6):
                if (it.link, i) in answers:
                    status, text = answers[(it.link, i)]
                    if status == 200:
                        attempts, ok, body = i, True, text
                        break
            want[path] = (it.link, it.main_cat, it.sub_cat, it.title, attempts, status, ok, body)
        got = {r.bronze_path: (r.link, r.main_cat, r.sub_cat, r.title, r.attempts, r.status, r.stored, r.html)
               for r in reports.crawl_to_bronze(spark, root).collect()}
        assert got == want, scale
