"""Token ids, their files and packing: exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kbspark.llm import id_coder, id_files, packing, tokens
from kbspark.llm import words as W
from tests.llm import oracles as O


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
@pytest.mark.parametrize("most", [1, 60, 65536])
def test_coded_ids_come_back(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.uint32)
    assert np.array_equal(id_coder.decode_ids(id_coder.encode_ids(ids)), ids)


def test_repeated_ids_take_little_space_and_damage_is_found():
    data = id_coder.encode_ids(np.tile(np.arange(50, dtype=np.uint32), 400))
    assert len(data) < 20000 * 0.5
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_ids(data[:-60] + bytes(x ^ 255 for x in data[-60:-50]) + data[-50:])
    with pytest.raises(ValueError, match="65535"):
        id_coder.encode_ids(np.array([70000]))


def test_texts_encode_part_by_part_as_whole(tokenizer):
    texts = [t or "" for t in O.ODD_TEXTS] + ["don't  stop's \n\n  now", "a\x1c b\x85 c   d", "<|endoftext|> x", O.made_up_text(500, 7)]
    encoder, plain = tokens.PartEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time from memory
        for _, _, part in W.text_slices(pa.array(texts)):
            ids, sizes = encoder.encode(part)
            assert sizes.tolist() == encoder.count(part).tolist() == [len(x) for x in want]
            assert ids.tolist() == [i for x in want for i in x]


def test_id_files_hold_every_document_in_order(spark, tokenizer, scratch_dir):
    rows = [(i, text) for i, text, _ in O.odd_documents()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    id_files.write_ids(docs, f"{scratch_dir}/ids", tokenizer)
    plain = Tokenizer.from_file(tokenizer)
    start, want, whole = 0, [], []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        whole.append((i, ids))
        start += len(ids)
    key = lambda r: (r[0] is not None, *r)
    assert sorted(map(tuple, id_files.id_checksums(spark, f"{scratch_dir}/ids").collect()), key=key) == sorted(want, key=key)
    assert sorted(((r.doc_id, r.ids) for r in id_files.read_ids(spark, f"{scratch_dir}/ids").collect()), key=key) == sorted(whole, key=key)


def test_bucket_boundaries_are_the_best_ones():
    from itertools import combinations

    rng = np.random.default_rng(1)
    longest, counts = np.sort(rng.choice(200, 9, replace=False)) + 1, rng.integers(1, 50, 9)
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(longest, counts))
    best = min(padding([*chosen, longest[-1]]) for chosen in combinations(longest[:-1], 3))
    assert padding(packing.best_boundaries(counts, counts * longest, longest, 4)) == best
    assert packing.best_boundaries(counts[:2], (counts * longest)[:2], longest[:2], 5) == longest[:2].tolist()


def test_long_lengths_get_the_boundaries_with_the_least_padding(spark):
    from itertools import combinations

    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1000, 1400, 300))
    padding = lambda bounds: int((np.array(bounds)[np.searchsorted(bounds, lengths)] - lengths).sum())
    got = packing.length_buckets(spark.createDataFrame([(int(n),) for n in lengths], "n_tokens bigint"), 3)
    different = np.unique(lengths)
    assert len(got) == 3 and padding(got) == min(padding([*chosen, different[-1]]) for chosen in combinations(different[:-1], 2))


def test_batches_hold_documents_of_one_bucket_within_budget(spark, tokenizer):
    docs = spark.createDataFrame(O.odd_documents() * 5, "doc_id bigint, text string, n_words string")
    got = packing.pack(docs, tokenizer, buckets=4, budget=2000).collect()
    assert len(got) == docs.count()
    batches = {}
    for row in got:
        assert row.n_tokens <= row.bucket_length
        batches.setdefault(row.batch_id, []).append(row.bucket_length)
    assert all(len(set(b)) == 1 and (sum(b) <= 2000 or len(b) == 1) for b in batches.values())
    assert packing.pack(docs.limit(0), tokenizer).count() == 0
