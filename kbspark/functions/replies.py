"""Model request bodies and reply parsing for the article classifier and embedder.

Replies are parsed with Spark's VARIANT functions, so a broken or unexpected body becomes NULL
instead of an error, and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kbspark.functions.text import PROMPT_CHARS, _col, strip_whitespace, text_prefix

# Classifier instruction placed before each text, then a blank line and "Texto: ".
CLASSIFY_INSTRUCTION = (
    "Você é um classificador. Classifique o texto abaixo como 'legislacao' ou 'sistema'. "
    "Responda somente com o rótulo, sem explicações adicionais."
)
# Embedding model named in each embed request.
EMBED_MODEL = "models/text-embedding-004"
# Size of the fallback vector when an article embedding is missing or failed.
FALLBACK_DIM = 768
# Ordered label rules: the first substring found in the lowercased answer decides the label.
LABEL_RULES: tuple[tuple[str, str], ...] = (("legisla", "legislacao"),)
DEFAULT_LABEL = "sistema"


def parse_json(body: Column | str) -> Column:
    """Body as a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(_col(body))


def is_json_object(body: Column | str) -> Column:
    """True iff the whole text is one JSON object; false for NULL.

    The parser stops at the end of the first document, so text after it is found by wrapping: only a
    single document is both the one element of an array and the one value of an object. Objects that
    repeat a key do not parse.
    """
    b = _col(body)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))), "$", "array<variant>")
    value = F.try_parse_json(F.concat(F.lit('{"value":'), b, F.lit("}")))
    one = (F.size(elements) == 1) & value.isNotNull() & b.rlike("^[ \\t\\n\\r]*\\{")
    return F.coalesce(one, F.lit(False))


def zero_vector(dim: int = FALLBACK_DIM) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def classify_prompt(text: Column | str, instruction: str = CLASSIFY_INSTRUCTION) -> Column:
    """Instruction, blank line, ``Texto: `` and the first 1000 code points of the text."""
    return F.concat(F.lit(instruction + "\n\nTexto: "), text_prefix(text, PROMPT_CHARS))


def classify_request(text: Column | str, instruction: str = CLASSIFY_INSTRUCTION) -> Column:
    """``{"contents":[{"parts":[{"text": prompt}]}]}``."""
    part = F.struct(classify_prompt(text, instruction).alias("text"))
    return F.to_json(F.struct(F.array(F.struct(F.array(part).alias("parts"))).alias("contents")))


def embed_request(text: Column | str, model: str = EMBED_MODEL) -> Column:
    """``{"model": ..., "content":{"parts":[{"text": whole text}]}}``."""
    part = F.struct(_col(text).alias("text"))
    return F.to_json(
        F.struct(F.lit(model).alias("model"), F.struct(F.array(part).alias("parts")).alias("content"))
    )


def label_failed(status: Column | str, body: Column | str) -> Column:
    """A classifier reply fails on a non-200 status, a body that is not a JSON object, or no candidates."""
    v = parse_json(body)
    candidates = F.try_variant_get(v, "$.candidates", "array<variant>")
    ok = (_col(status) == 200) & is_json_object(body) & F.coalesce(F.size(candidates) != 0, F.lit(True))
    return ~F.coalesce(ok, F.lit(False))


def parse_label(status: Column | str, body: Column | str) -> Column:
    """The answer text of ``candidates[0].content.parts[0].text``, stripped and lowercased.

    NULL for a failed reply; ``''`` when a step on the way is missing or ``parts`` is empty.
    """
    answer = F.try_variant_get(parse_json(body), "$.candidates[0].content.parts[0].text", "string")
    raw = F.lower(strip_whitespace(F.coalesce(answer, F.lit(""))))
    return F.when(~label_failed(status, body), raw)


def normalize_label(
    raw: Column | str,
    rules: Sequence[tuple[str, str]] = LABEL_RULES,
    default: str = DEFAULT_LABEL,
) -> Column:
    """Ordered substring rules over the raw answer; NULL and unmatched answers get ``default``."""
    r = _col(raw)
    out = None
    for needle, label in rules:
        cond = F.coalesce(r.contains(needle), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def reply_vector(status: Column | str, body: Column | str) -> Column:
    """``embedding.values`` of a 200 reply whose body is a JSON object, as float32; NULL otherwise.

    An empty list also gives NULL. The length is not checked.
    """
    values = F.try_variant_get(parse_json(body), "$.embedding.values", "array<float>")
    ok = (_col(status) == 200) & is_json_object(body) & (F.size(values) > 0)
    return F.when(F.coalesce(ok, F.lit(False)), values)


def parse_embedding(status: Column | str, body: Column | str, dim: int = FALLBACK_DIM) -> Column:
    """:func:`reply_vector`, falling back to ``dim`` zeros."""
    return F.coalesce(reply_vector(status, body), zero_vector(dim))


def vector_json(vector: Column | str) -> Column:
    """Compact JSON array of the vector's numbers."""
    return F.to_json(_col(vector))


def pack_enrichment(classification: Column | str, embedding: Column | str) -> Column:
    """``{"classification": c, "embedding": v}`` as JSON text."""
    return F.to_json(F.struct(_col(classification).alias("classification"), _col(embedding).alias("embedding")))


def unpack_enrichment(packed: Column | str) -> Column:
    """Struct ``(classification, embedding)`` from packed JSON text.

    A JSON object gives its values, with ``sistema`` and ``[]`` for missing keys; anything else
    gives ``sistema`` and an empty vector (not zeros).
    """
    v = parse_json(packed)
    obj = is_json_object(packed)
    label = F.try_variant_get(v, "$.classification", "string")
    vec = F.try_variant_get(v, "$.embedding", "array<float>")
    empty = F.array().cast("array<float>")
    return F.struct(
        F.when(obj, F.coalesce(label, F.lit(DEFAULT_LABEL))).otherwise(F.lit(DEFAULT_LABEL)).alias("classification"),
        F.when(obj, F.coalesce(vec, empty)).otherwise(empty).alias("embedding"),
    )
