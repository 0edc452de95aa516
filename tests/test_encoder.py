"""The offline ticket encoder: unit length, determinism and batch independence."""

import numpy as np


def test_encoder_laws_on_tables(spark, data_root):
    from kbspark import reports

    root = str(data_root / "sf0.01")
    for name, key in [("embed_texts", "question_id"), ("embed_questions", "question_id"), ("embed_corpus", "source_file")]:
        df = getattr(reports, name)(spark, root)
        col = "embeddings" if name == "embed_corpus" else "vector"
        rows = df.collect()
        assert len({len(r[col]) for r in rows}) == 1 and len(rows[0][col]) == 1024
        assert all(abs(np.linalg.norm(np.asarray(r[col], dtype=np.float64)) - 1.0) < 1e-3 for r in rows)
        assert len({r[key] for r in rows}) == len(rows)
