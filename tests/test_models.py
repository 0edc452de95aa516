"""Live model calls with made-up backends (no network)."""

from kbspark.operators.models import call_models


class CountingClassifier:
    """Answers from keywords of the prompt; made up for the test."""

    def classify(self, prompts):
        return [" LEGISLAÇÃO\n" if "lei" in p else "Sistema." for p in prompts]


class FailingEmbedder:
    def embed(self, texts):
        raise TimeoutError("made-up outage")


class SmallEmbedder:
    def embed(self, texts):
        return [[float(len(t)), 1.0] for t in texts]


def test_call_models(spark):
    rows = [("a", "uma lei nova"), ("b", "tela de sistema"), ("c", " \n"), ("d", None), ("e", "​")]
    df = spark.createDataFrame(rows, "blob_path string, text string")
    out = {r.blob_path: r for r in call_models(df, CountingClassifier, SmallEmbedder, dim=4).collect()}
    assert out["a"].classification == "legislacao" and out["b"].classification == "sistema"
    assert out["a"].embedding == [12.0, 1.0] and out["a"].embed_error is False
    assert out["c"].embedding == [0.0] * 4 and not out["c"].classify_error and not out["c"].embed_error
    assert out["d"].classification == "sistema"
    assert out["e"].embedding == [1.0, 1.0]  # a zero-width space is not blank
    failed = {r.blob_path: r for r in call_models(df, CountingClassifier, FailingEmbedder, dim=4).collect()}
    assert failed["a"].embed_error and failed["a"].embedding == [0.0] * 4
    assert failed["a"].classification == "legislacao" and not failed["a"].classify_error
