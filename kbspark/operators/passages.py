"""Cut long texts into passages of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.text import UNICODE_WHITESPACE, is_blank

PASSAGE_CHARS = 2000


def text_passages(texts: DataFrame, most: int = PASSAGE_CHARS) -> DataFrame:
    """One row per passage of ``text``: the other columns, ``start`` in code points and ``passage``.

    A passage holds ``most`` code points at most and ends after white space if it can. Passages follow each
    other without gaps; blank ones are left out. A null or empty text has none.
    """
    rest, to_space, cut = f".{{1,{most}}}\\z", f".{{0,{most - 1}}}[{UNICODE_WHITESPACE}]", f".{{{most}}}"
    pieces = F.regexp_extract_all("text", F.lit(f"(?s){rest}|{to_space}|{cut}"), F.lit(0))
    kind = "struct<end: int, passages: array<struct<start: int, passage: string>>>"
    add = lambda state, piece: F.struct(
        (state["end"] + F.length(piece)).alias("end"), F.array_append(state["passages"], F.struct(state["end"].alias("start"), piece.alias("passage"))).alias("passages")
    )
    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("end"), F.array().alias("passages")).cast(kind), add, lambda state: state["passages"])
    return texts.select(*(c for c in texts.columns if c != "text"), F.inline(placed)).where(~is_blank("passage"))
