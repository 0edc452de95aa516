"""Readers over real folders, checked by exact round trips through files written by the test."""

import os
from kbspark.sources.objects import list_files, list_objects, read_files, read_texts


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_listing_and_texts_round_trip(spark, scratch_dir):
    bucket = f"{scratch_dir}/bucket"
    # Made-up objects; d.txt holds deliberately invalid UTF-8.
    files = {
        "knowledge_base/x/a.txt": "olá\r\n".encode(),
        "knowledge_base/y/a.txt": "﻿bom".encode(),
        "knowledge_base/B.TXT": b"sistema",
        "knowledge_base/c.md": b"md",
        "knowledge_base_old/d.txt": b"\xff\xfe",
        "silver/e.txt": b"e",
    }
    for key, data in files.items():
        write(f"{bucket}/{key}", data)
    listed = {r.blob_path: r.size for r in list_files(spark, bucket).collect()}
    assert listed == {k: len(v) for k, v in files.items()}
    names = sorted((r.file_name, r.blob_path) for r in list_objects(list_files(spark, bucket)).collect())
    assert names == [("B.TXT", "knowledge_base/B.TXT"), ("a.txt", "knowledge_base/x/a.txt"),
                     ("a.txt", "knowledge_base/y/a.txt"), ("d.txt", "knowledge_base_old/d.txt")]
    texts = {r.blob_path: r.text for r in read_texts(read_files(spark, bucket)).collect()}
    assert texts["knowledge_base/x/a.txt"] == "olá\r\n"
    assert texts["knowledge_base/y/a.txt"] == "﻿bom"
    assert texts["knowledge_base_old/d.txt"] == ""
