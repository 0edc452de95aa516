"""Help-centre HTML: the article catalog of index pages and the body text of article pages.

Parsing is lenient, in the way a forgiving HTML tree builder reads real pages:

* tag and attribute names ignore case; entities are decoded, even a bare ``&amp``;
* an end tag closes back to its nearest open match and is otherwise ignored;
* void tags hold nothing; ``li`` and ``p`` never close implicitly;
* comments, ``script`` and ``style`` give no text;
* a text node made only of ASCII white space becomes one newline if it holds one, else one space
  (outside ``pre`` and ``textarea``).

The tree walk is plain Python over the stdlib parser, run on executors in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kbspark.session import ship_package

# The void elements of the HTML standard: they have no end tag and hold no content.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style"})
ASCII_WHITESPACE = " \t\n\r\f"

# Default selectors of the help centre.
ARTICLE_TAG = "article"
ARTICLE_ID = "kb-article"
DROP_TAG = "div"
DROP_CLASS = "rating-box-form"
ITEM_TAG = "li"
ITEM_CLASS = "Article"
MAIN_CATEGORY_DEPTH = 4
SUB_CATEGORY_DEPTH = 2


class Element:
    __slots__ = ("tag", "attrs", "parent", "children")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list[Element | str] = []

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (self excluded), without recursion."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def text(self, skip=None) -> str:
        """All text below this element, joined with no separator; ``skip(el)`` prunes subtrees."""
        out: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif skip is None or not skip(node):
                stack.extend(reversed(node.children))
        return "".join(out)

    def ancestor(self, depth: int) -> Element | None:
        """The ``depth``-th enclosing element; the document itself counts as the outermost one."""
        node: Element | None = self
        for _ in range(depth):
            node = node.parent if node is not None else None
        return node


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        self.pending: list[str] = []

    def _flush(self) -> None:
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        current = self.open[-1]
        if current.tag in NON_TEXT_ELEMENTS:
            return
        if not data.strip(ASCII_WHITESPACE):
            data = "\n" if "\n" in data else " "
        current.children.append(data)

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        self._flush()
        parent = self.open[-1]
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> Element:
        self.close()
        self._flush()
        return self.root


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    return builder.finish()


def article_text(
    html: str | None,
    root_tag: str = ARTICLE_TAG,
    root_id: str | None = ARTICLE_ID,
    drop_tag: str = DROP_TAG,
    drop_class: str = DROP_CLASS,
) -> str:
    """Text of the first ``root_tag`` (with id ``root_id``), without ``drop_tag.drop_class`` subtrees.

    No match, or empty input, gives ``''``.
    """
    if not html:
        return ""
    doc = parse_html(html)
    for el in doc.iter():
        if el.tag == root_tag and (root_id is None or el.attrs.get("id") == root_id):
            return el.text(skip=lambda e: e.tag == drop_tag and drop_class in e.classes())
    return ""


def catalog_items(
    html: str | None,
    item_tag: str = ITEM_TAG,
    item_class: str = ITEM_CLASS,
    main_depth: int = MAIN_CATEGORY_DEPTH,
    sub_depth: int = SUB_CATEGORY_DEPTH,
) -> list[tuple[int, str | None, str | None, str, str | None]]:
    """``(pos, main_cat, sub_cat, title, link)`` for each catalog item, in document order."""

    def first_link_text(scope: Element | None) -> str | None:
        if scope is None:
            return None
        for el in scope.iter():
            if el.tag == "a":
                return el.text()
        return None

    rows = []
    if not html:
        return rows
    doc = parse_html(html)
    for el in doc.iter():
        if el.tag != item_tag or item_class not in el.classes():
            continue
        link = None
        for a in el.iter():
            if a.tag == "a":
                link = a.attrs.get("href")
                break
        rows.append(
            (
                len(rows),
                first_link_text(el.ancestor(main_depth)),
                first_link_text(el.ancestor(sub_depth)),
                el.text(),
                link,
            )
        )
    return rows


CATALOG_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("main_cat", StringType()),
        StructField("sub_cat", StringType()),
        StructField("title", StringType()),
        StructField("link", StringType()),
    ]
)


def extract_catalog(pages: DataFrame, key: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per catalog item (``li`` with class token ``Article``) of each page, in page order.

    ``main_cat``/``sub_cat`` are the text of the first link under the item's 4th/2nd enclosing
    element; ``title`` is all text of the item, untrimmed; ``link`` the first link's ``href``,
    unresolved. A missing part is NULL rather than an error.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch[key], batch[html_col]):
                for item in catalog_items(html):
                    out.append((page_id, *item))
            yield pd.DataFrame(out, columns=CATALOG_SCHEMA.fieldNames())

    ship_package(pages.sparkSession)
    return pages.select(F.col(key).cast("long").alias(key), html_col).mapInPandas(parse, CATALOG_SCHEMA)


def article_text_column(
    root_tag: str = ARTICLE_TAG,
    root_id: str | None = ARTICLE_ID,
    drop_tag: str = DROP_TAG,
    drop_class: str = DROP_CLASS,
):
    """A vectorised UDF mapping an HTML column to its article text (see :func:`article_text`)."""

    @F.pandas_udf(StringType())
    def _article_text(html: pd.Series) -> pd.Series:
        return html.map(lambda h: article_text(h, root_tag, root_id, drop_tag, drop_class))

    return _article_text


def extract_article_text(
    pages: DataFrame,
    html_col: str = "html",
    root_tag: str = ARTICLE_TAG,
    root_id: str | None = ARTICLE_ID,
    drop_tag: str = DROP_TAG,
    drop_class: str = DROP_CLASS,
) -> DataFrame:
    """Add ``text``: the article body of each page with the rating box removed; ``''`` if none."""
    ship_package(pages.sparkSession)
    udf = article_text_column(root_tag, root_id, drop_tag, drop_class)
    return pages.withColumn("text", udf(F.col(html_col)))
