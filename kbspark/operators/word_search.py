"""Full-text search: rank texts by the words they share with a question (BM25)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kbspark.session import new_work_dir, ship_package

SATURATION = 1.2  # how soon repeats of a word stop to count
LENGTH_WEIGHT = 0.75  # how much long texts are held back
SCORE_DIGITS = 6
CELL_WORDS, CELL_QUESTIONS = 4_000_000, 32_768  # about as many are compared in one task


def words(text: Column | str) -> Column:
    """The longest runs of letters and digits of any script, lower-cased after the split."""
    column = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(column, F.lit("[\\p{L}\\p{N}]+"), F.lit(0)), F.lower)


def _best_in_cell(mean_length: float, k: int, names: list[str]):
    """The ``k`` best texts of a cell for each of its questions."""

    def best(asked: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.take(pc.sort_indices(texts["key"].combine_chunks(), null_placement="at_start"))
        keys = texts["key"].combine_chunks().dictionary_encode(null_encoding="encode")  # numbered in their order
        questions = asked["question"].combine_chunks().dictionary_encode(null_encoding="encode")
        place, n = keys.indices.to_numpy(), len(keys.dictionary)
        # Where each asked word stands: sorted by word, then text, with the number of times
        known = asked["word"].combine_chunks().dictionary_encode()
        split = pc.split_pattern(texts["words"].combine_chunks(), " ")
        word = pc.fill_null(pc.index_in(split.flatten(), value_set=known.dictionary), -1).to_numpy()
        text = np.repeat(np.arange(len(split)), split.value_lengths().to_numpy())
        found, times = np.unique(word[word >= 0].astype(np.int64) * len(split) + text[word >= 0], return_counts=True)
        word, text = np.divmod(found, max(len(split), 1))
        starts = np.searchsorted(word, np.arange(len(known.dictionary) + 1))
        long = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * texts["length"].to_numpy()[text] / mean_length)
        weight, holder = (SATURATION + 1) * times / (times + long), place[text]

        of, terms, rare = questions.indices.to_numpy(), known.indices.to_numpy(), asked["rare"].to_numpy()
        order = np.lexsort([terms, of])
        out = [(np.zeros(0, np.int64),) * 3]
        for rows in np.split(order, np.flatnonzero(np.diff(of[order])) + 1):
            scores = np.zeros(n)
            for row in rows:
                at = slice(starts[terms[row]], starts[terms[row] + 1])
                scores += np.bincount(holder[at], rare[row] * weight[at], minlength=n)
            some = np.flatnonzero(scores)
            rounded = np.rint(scores[some] * 10**SCORE_DIGITS).astype(np.int64)
            rank = some - rounded * n  # equal scores are ranked by key
            chosen = np.argpartition(rank, k)[:k] if len(rank) > k else np.arange(len(rank))
            out.append((np.full(len(chosen), of[rows[0]]), some[chosen], rounded[chosen]))
        question, key, score = map(np.concatenate, zip(*out))
        columns = [questions.dictionary.take(pa.array(question)), keys.dictionary.take(pa.array(key)), pa.array(score / 10**SCORE_DIGITS)]
        return pa.table(columns, names=names)

    return best


def best_matches(texts: DataFrame, questions: DataFrame, key: str, question_key: str, k: int = 10) -> DataFrame:
    """``question_key, rank, key, score``: the ``k`` best texts for each question.

    Both tables have a ``text``. Rare words count more, repeats less each time, and long texts less. Texts
    without words don't exist for the search; a null text has none. Texts are ranked by score rounded to six
    decimals, then by ``key``. Questions and texts meet in cells, which pass on only their best texts: a common
    word joins nearly every question with nearly every text, too many pairs to shuffle.
    """
    spark = texts.sparkSession
    ship_package(spark)
    counted = texts.select(F.col(key).alias("key"), words("text").alias("words")).where(F.size("words") > 0)
    rows = counted.select("key", F.size("words").alias("length"), F.array_join("words", " ").alias("words")).groupBy("key", "length").agg(F.collect_list("words").alias("rows"))
    path = new_work_dir(spark, "text-words")
    rows.select("key", "length", F.size("rows").alias("times"), F.array_join("rows", " ").alias("words")).write.parquet(path)
    bags = spark.read.parquet(path)
    totals = bags.agg(F.sum("times").alias("texts"), F.sum(F.col("times") * F.col("length")).alias("words")).first()
    n_texts, n_words = totals.texts or 0, totals.words or 0

    holders = bags.select(F.explode(F.array_distinct(F.split("words", " "))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rare = F.log1p((n_texts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    asked = questions.select(F.col(question_key).alias("question"), F.explode(F.array_distinct(words("text"))).alias("word"))
    asked = asked.join(holders, on="word").select("question", "word", rare.alias("rare"))

    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_words // CELL_WORDS))
    groups = -(-questions.count() // CELL_QUESTIONS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    asked = asked.withColumn("share", every(shares)).withColumn("group", deal("question", groups))
    dealt = bags.select("key", "length", "words", deal("key", shares).alias("share"), every(groups).alias("group"))
    schema = StructType([StructField(question_key, questions.schema[question_key].dataType), StructField(key, texts.schema[key].dataType), StructField("score", DoubleType())])
    best = _best_in_cell(n_words / max(n_texts, 1), k, schema.names)
    scores = asked.groupBy("group", "share").cogroup(dealt.groupBy("group", "share")).applyInArrow(lambda a, b: best(a, b), schema)
    rank = F.row_number().over(Window.partitionBy(question_key).orderBy(F.desc("score"), key))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select(question_key, "rank", key, "score")
