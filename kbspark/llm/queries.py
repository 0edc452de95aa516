"""Ready-made queries over a tables folder; each takes ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.llm import contamination, id_files, line_dedup, line_labels, near_duplicates, packing, passages, personal_data, quality_score, sketch_duplicates, toxicity, whitening
from kbspark.llm.samples import fold
from kbspark.session import new_work_dir, ship_package
from kbspark.sources.tables import read_table


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables, "documents")


def byte_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files, read them back and report each document's ids."""
    docs = _documents(spark, tables)
    path = new_work_dir(spark, "token-ids")
    id_files.write_ids(docs, path, byte_tokenizer())
    return id_files.id_checksums(spark, path)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is good, learnt from four fifths of the labels."""
    docs = _documents(spark, tables)
    held_out = fold("doc_id", 5) == 0
    model = quality_score.learn_quality(docs, read_table(spark, tables, "labels"), ~held_out)
    return quality_score.score_report(docs, quality_score.text_score(spark, model), held_out, 0.3)


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, rule verdicts and boilerplate lines of each document."""
    docs = _documents(spark, tables)
    chain = line_labels.learn_chain(docs, read_table(spark, tables, "labels"))
    return line_labels.quality_report(docs, line_labels.line_quality(spark, chain))


def frequent_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the lines that ten or more documents share."""
    docs = _documents(spark, tables)
    index = line_dedup.add_documents(line_dedup.empty_index(spark, least=10), docs)
    return line_dedup.line_report(docs, index)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is toxic, learnt from two thirds of the labels."""
    docs = _documents(spark, tables)
    held_out = fold("doc_id", 3) == 1
    model = toxicity.learn_toxicity(docs, read_table(spark, tables, "labels"), ~held_out)
    return quality_score.score_report(docs, quality_score.text_score(spark, model), held_out, 0.7)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """What each document shares with the benchmark, by windows of ten words."""
    docs = _documents(spark, tables)
    return contamination.contamination_report(docs, contamination.benchmark_hits(spark, read_table(spark, tables, "benchmark"), 10))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The length bucket and the batch of each document."""
    return packing.pack(_documents(spark, tables), byte_tokenizer())


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(personal_data.find_personal_data(read_table(spark, tables, "documents")))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of each document, by runs of four words."""
    return near_duplicates.near_duplicates(_documents(spark, tables))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the passages of 20 or more words that stand earlier in the corpus."""
    return passages.passage_report(_documents(spark, tables))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding on the four components with the largest variance, scaled to variance one."""
    ship_package(spark)
    found = whitening.whiten(read_table(spark, tables, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def sketch_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of each document, by pairs of words."""
    return sketch_duplicates.sketch_duplicates(_documents(spark, tables), size=2, percent=80)
