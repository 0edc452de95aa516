"""Live model calls from executors: classify and embed texts through pluggable backends.

A backend factory is a picklable callable returning a client; it runs once per task, so a
connection or a loaded model is reused for every text of the partition. Texts travel in Arrow
batches (``mapInPandas``). Blank texts never reach a backend. Each model fails on its own: a
failure gives the fallback value and sets that model's error flag, and error text (which may hold
credentials) is not kept.

Calls are side effects: Spark may retry a task, so stage the result once (see
:mod:`kbspark.plans.articles`) before any sink reads it.

Backends:

* classifier: ``classify(texts) -> list[str]`` raw answers, one per text;
* embedder: ``embed(texts) -> list[list[float]]`` vectors, one per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, FloatType, StringType, StructField, StructType

from kbspark.functions.replies import CLASSIFY_INSTRUCTION, DEFAULT_LABEL, FALLBACK_DIM, LABEL_RULES
from kbspark.functions.text import PROMPT_CHARS
from kbspark.session import ship_package

RESULT_FIELDS = [
    StructField("classification", StringType()),
    StructField("classify_error", BooleanType()),
    StructField("embedding", ArrayType(FloatType())),
    StructField("embed_error", BooleanType()),
]


def _blank(text: str | None) -> bool:
    """Empty or only white space, as Python's ``str.isspace`` defines it."""
    return text is None or all(ch.isspace() for ch in text)


def label_from_answer(answer: str | None, rules=LABEL_RULES, default: str = DEFAULT_LABEL) -> str:
    raw = (answer or "").strip().lower()
    for needle, label in rules:
        if needle in raw:
            return label
    return default


class Failed:
    """Stands for the result of a text whose call failed."""


def each_result(call: Callable[[list[str]], list], texts: list[str]) -> list:
    """The results of one call for all texts. If it fails, each text is tried alone, so that only the
    texts at fault are :class:`Failed`; error messages are not kept."""
    if not texts:
        return []
    try:
        results = list(call(texts))
        if len(results) == len(texts):
            return results
    except Exception:
        pass
    return [Failed] if len(texts) == 1 else [each_result(call, [text])[0] for text in texts]


def call_models(
    texts: DataFrame,
    classifier_factory: Callable[[], object],
    embedder_factory: Callable[[], object],
    dim: int = FALLBACK_DIM,
    batch_size: int = 16,
) -> DataFrame:
    """Add ``classification, classify_error, embedding, embed_error`` by calling live backends.

    The classifier sees the prompt text (instruction and the first 1000 code points); the embedder
    sees the whole text. Each non-blank text reaches each backend once per task attempt, or once more
    if the batch it was in failed.
    """
    schema = StructType(list(texts.schema.fields) + RESULT_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = classifier_factory()
        embedder = embedder_factory()
        zeros = [0.0] * dim
        for batch in batches:
            labels, label_err, vectors, vec_err = [], [], [], []
            values = batch["text"].tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start : start + batch_size]
                live = [i for i, t in enumerate(chunk) if not _blank(t)]
                prompts = [f"{CLASSIFY_INSTRUCTION}\n\nTexto: {chunk[i][:PROMPT_CHARS]}" for i in live]
                answers = dict(zip(live, each_result(classifier.classify, prompts)))
                got = dict(zip(live, each_result(embedder.embed, [chunk[i] for i in live])))
                for i in range(len(chunk)):
                    if _blank(chunk[i]):
                        labels.append(DEFAULT_LABEL)
                        label_err.append(False)
                        vectors.append(zeros)
                        vec_err.append(False)
                        continue
                    failed = answers[i] is Failed
                    labels.append(DEFAULT_LABEL if failed else label_from_answer(answers[i]))
                    label_err.append(failed)
                    vec = got[i]
                    ok = vec is not Failed and vec is not None and len(vec) > 0
                    vectors.append([float(x) for x in vec] if ok else zeros)
                    vec_err.append(not ok)
            yield batch.assign(classification=labels, classify_error=label_err, embedding=vectors, embed_error=vec_err)

    ship_package(texts.sparkSession)
    return texts.mapInPandas(run, schema)
