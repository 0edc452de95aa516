"""Personal data: fixed patterns for four kinds, and identifiers that their contexts give away.

What the fixed patterns and the seed shape find are seeds. The words before a seed are a lexical pattern;
patterns and the values that follow them form a graph. Scores pass back and forth over it: a pattern is
as good as the values it precedes, and a value as good as its patterns. Values after a pattern that is
good enough are personal data too, although no fixed pattern describes them.

Everything here is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.session import new_work_dir

# Possessive groups (++) match the same texts as plain ones here, and do not recurse on long runs.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that every text with a match passes.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Values that a context may give away: runs with a digit, at least six characters long.
VALUE = r"(?<![A-Za-z0-9_.@+-])(?=[A-Za-z_.@+-]*+[0-9])[A-Za-z0-9_.@+-]{6,}+"
#: Keys and tokens: long runs of hexadecimal digits.
SEED_SHAPE = r"^[0-9a-fA-F]{32,}$"
#: The two words before a value and what is attached to its front.
CONTEXT = r"\S+\s+\S+\s+\S*$|^\s*\S+\s+\S*$"
CONTEXT_CHARS = 80

SPAN = "struct<start: int, end: int, value: string, context: string>"


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches from left to right, as :data:`SPAN` in code points.

    The pieces between matches and the matches themselves take turns, so their lengths add up to the
    places. The end of the text so far goes along, so a context reaches back over earlier matches, up to the
    last :data:`VALUE`.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    tail = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["value"])
        before = tail(state["before"], tail(pair["piece"]))
        context = F.regexp_extract(F.regexp_replace(before, f"(?s)^.*{VALUE}", ""), CONTEXT, 0)
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), tail(before, pair["value"]).alias("before"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, its own digits summed; the sum ends in 0."""
    places = F.sequence(F.lit(1), F.length(digits))

    def weight(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = 2 * digit
        return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(places, weight), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        significant = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(significant, lambda part: (F.length(part) <= 3) & (F.substr(part, F.lit(1), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def known_spans(text: Column, kind: str) -> Column:
    """The matches of one kind that pass its check."""
    return F.filter(_matches(text, PATTERNS[kind], HINTS[kind]), lambda span: _valid(kind, span["value"]))


def good_contexts(values: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    """The contexts that give personal data away.

    ``values`` has ``context, value, seed``, a row for each place. Seeds keep score 1. In each round a
    context scores the mean of its values, counted with one more value of score 0, and other values
    score the mean of their contexts. Contexts of fewer than ``least_seeds`` different seeds are left out.
    """
    edges = values.groupBy("context", "value").agg(F.max("seed").alias("seed"))
    seeded = edges.groupBy("context").agg(F.count_if("seed").alias("seeds")).filter(F.col("seeds") >= least_seeds).select("context")
    edges = _stored(edges.join(seeded, "context"), "context-edges")
    scores = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        contexts = scores.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("context_score"))
        reached = edges.join(contexts, "context").groupBy("value").agg(F.avg("context_score").alias("reached"))
        scores = edges.join(reached, "value").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("reached")))
    contexts = scores.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("context_score"))
    return contexts.filter(F.col("context_score") >= least_score)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_personal_data(docs: DataFrame, rounds: int = 3, least_score: float = 0.7, least_seeds: int = 3) -> DataFrame:
    """``doc_id`` and the spans of each document: arrays ``email, ip, card, phone, identifier``.

    A span has ``start`` and ``end`` (exclusive) in code points. ``identifier`` holds seed-shaped values
    and values in good contexts that overlap no span of another kind. A null text has no spans. Rows that
    share a ``doc_id`` are told apart by their text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), *(known_spans(text, kind).alias(kind) for kind in PATTERNS),
        _matches(text, VALUE, "[0-9]").alias("values"),
    )
    found = _stored(found, "personal-data")
    taken = F.concat(*PATTERNS)
    values = found.filter(F.size("values") > 0).select("doc_id", "text_hash", taken.alias("taken"), F.explode("values").alias("span"))
    span = F.col("span")
    inside = F.exists("taken", lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))
    shaped = span["value"].rlike(SEED_SHAPE)
    context = F.regexp_replace(F.lower(span["context"]), "[0-9]", "9")
    values = values.select(
        "doc_id", "text_hash", span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"),
        context.alias("context"), inside.alias("inside"), shaped.alias("shaped"),
    )
    known = found.select(F.explode(taken).alias("span")).select(context.alias("context"), span["value"].alias("value"), F.lit(True).alias("seed"))
    # Values inside known spans stay seeds: they give away the same parts where what follows spoils the fixed pattern.
    seeds = known.unionByName(values.select("context", "value", (F.col("inside") | F.col("shaped")).alias("seed")))
    contexts = good_contexts(seeds, rounds, least_score, least_seeds)
    new = values.filter(~F.col("inside")).join(contexts, "context", "left").filter(F.col("shaped") | F.col("context_score").isNotNull())
    new = new.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("identifier")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    places = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)
    return found.join(new, same, "left").select(
        "doc_id", *map(places, PATTERNS), F.coalesce("identifier", F.array().cast("array<struct<start: int, end: int>>")).alias("identifier")
    )


def personal_data_report(spans: DataFrame) -> DataFrame:
    """One row per document: how many spans of each fixed kind, their hash, and all spans as text."""

    def written(kinds: list[str]) -> Column:
        each = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(F.concat(*map(each, kinds)), ",")

    return spans.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written([*PATTERNS]), 256).alias("base_sha256"), written([*PATTERNS, "identifier"]).alias("spans"),
    )
