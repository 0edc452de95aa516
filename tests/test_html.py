"""HTML parsing on small hand-written pages (made up for the tests)."""

from kbspark.operators.html import article_text, catalog_items


def A(body: str) -> str:
    return f'<article id="kb-article">{body}</article>'


def test_article_text_cases():
    cases = [
        ("<nav>x</nav>" + A("<h1>T</h1><p>a &amp; b</p>"), "Ta & b"),
        (A('a<div class="x rating-box-form"><div>n</div>m</div>b'), "ab"),
        (A('a<span class="rating-box-form">k</span>'), "ak"),
        (A("one") + A("two"), "one"),
        ("<article>no id</article>", ""),
        (A("<p><b>a<br><p>b</p>") + "<footer>f</footer>", "ab"),
        (A("a<!-- c --><script>s()</script><style>p{}</style>b"), "ab"),
        ('<ARTICLE ID="kb-article">x &amp y</ARTICLE>', "x & y"),
        (A("a</span>b"), "ab"),
        (A("<p>x</p>\n  <p>y</p>"), "x\ny"),
        (A("<p>x</p>  <p>y</p>"), "x y"),
        (A("<pre>  </pre>"), " "),
        (A("<template>t</template>"), "t"),
        ("", ""),
        (None, ""),
    ]
    for html, want in cases:
        assert article_text(html) == want, html


def test_deep_unclosed_tags_do_not_recurse():
    html = A("<b>" * 5000 + "x")
    assert article_text(html) == "x"


CATALOG = """<ul><li><a href="#">Fiscal</a>
  <ul><li><a href="#">Notas</a>
    <ul>
      <li class="Article"><a href="https://kb.example/a/12">Emitir</a></li>
      <li class="Article new"><a href="https://kb.example/a1/2">Cancelar</a> (novo)</li>
      <li class="Video"><a href="https://kb.example/v/1">Tour</a></li>
      <li class="article"><a href="https://kb.example/x">lower</a></li>
      <li class="Article"><span>sem link</span></li>
      <li class="Article"><a>sem href</a></li>
    </ul>
  </li></ul>
</li></ul>"""


def test_catalog_items():
    rows = catalog_items(CATALOG)
    assert rows[0] == (0, "Fiscal", "Notas", "Emitir", "https://kb.example/a/12")
    assert rows[1] == (1, "Fiscal", "Notas", "Cancelar (novo)", "https://kb.example/a1/2")
    assert rows[2] == (2, "Fiscal", "Notas", "sem link", None)
    assert rows[3] == (3, "Fiscal", "Notas", "sem href", None)
    assert len(rows) == 4


def test_the_document_counts_as_an_ancestor():
    item = '<li class="Article"><a href="/x">t</a></li>'
    assert catalog_items(item) == [(0, None, None, "t", "/x")]
    assert catalog_items(f'<a href="#">top</a><ul>{item}</ul>') == [(0, None, "top", "t", "/x")]
    assert catalog_items(f'<a href="#">top</a><div><div><ul>{item}</ul></div></div>') == [(0, "top", "t", "t", "/x")]


def regex_catalog_links(page: str):
    """Independent scan of a generated index page: links of Article items, in order."""
    import html as h
    import re

    out = []
    for m in re.finditer(r'<li\s+class="([^"]*)"[^>]*>', page, re.I):
        if "Article" not in m.group(1).split():
            continue
        end = page.find("</li>", m.end())
        body = page[m.end(): end if end >= 0 else len(page)]
        a = re.search(r"<a\b([^>]*)>", body, re.I)
        href = re.search(r'href="([^"]*)"', a.group(1), re.I) if a else None
        out.append(h.unescape(href.group(1)) if href else None)
    return out


def test_catalog_matches_regex_scan_on_tables(spark, data_root):
    from kbspark import reports

    for scale in ["sf0.01", "sf0.1", "odd"]:
        root = data_root / scale
        pages = {r.page_id: r.html for r in spark.read.parquet(str(root / "index_pages.parquet")).where("status = 200").collect()}
        got = {}
        for r in reports.extract_catalog(spark, str(root)).orderBy("page_id", "pos").collect():
            got.setdefault(r.page_id, []).append(r.link)
        for page_id, page in pages.items():
            assert got.get(page_id, []) == regex_catalog_links(page), (scale, page_id)
