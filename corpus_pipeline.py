"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, tables_folder)`` and returns a DataFrame. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import contamination, line_dedup, line_labels, near_duplicates, packing
from kbspark.llm.queries import byte_tokenizer
from kbspark.session import new_work_dir, ship_package
from kbspark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are too short, repetitive or mostly boilerplate lines."""
    ship_package(spark)
    chain = line_labels.learn_chain(docs, read_table(spark, tables, "labels"))
    return line_labels.kept_documents(docs, line_labels.line_quality(spark, chain))


def frequent_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that ten or more documents share from all but the first of them.

    Every document stays, if need be with an empty text.
    """
    index = line_dedup.add_documents(line_dedup.empty_index(spark, least=10), docs)
    doc, text = F.col("doc"), F.col("lines.text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return line_dedup.drop_lines(docs, index, keep_first=True).select(*(changed.get(name, doc[name]).alias(name) for name in docs.columns))


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word runs are at least 80 % alike.

    Documents without words go: they are copies that lost all their lines. Rows without an id stay.
    """
    some = docs.filter(F.btrim("text", F.lit(" \t\n\v\f\r")) != "")
    return near_duplicates.one_of_each(some, near_duplicates.near_duplicates(some, size=5, percent=80))


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return contamination.without_contaminated(docs, contamination.benchmark_hits(spark, read_table(spark, tables, "benchmark"), 10))


def length_batches(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place each document in a batch of documents of similar length."""
    return packing.pack(docs, byte_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", frequent_lines),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("packing", length_batches),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is kept in shared storage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
