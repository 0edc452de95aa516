"""Drop rows that can't match a join before their wide columns are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbspark.session import new_work_dir

BITS_PER_KEY = 16
LEAST_WORDS, MOST_WORDS = 1 << 12, 1 << 21  # of 64 bits; the most take 16 MB, enough for eight million keys at full strength
HASH_BITS = 4  # set for each key
BROADCAST_ROWS = 50_000


def _word_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    """Where a key's bits lie, and the bits."""
    where, which = F.xxhash64(key), F.xxhash64(F.lit(1), key)
    mask = F.lit(0).cast("bigint")
    for k in range(HASH_BITS):
        place = F.shiftrightunsigned(which, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return F.pmod(where, F.lit(words)).cast("int"), mask


def likely_matches(df: DataFrame, column: str, keys: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """The rows of ``df`` whose ``column`` may occur in the only column of ``keys``.

    No matching row is lost, and about one other row in a thousand stays, so a join with ``keys`` should
    follow. The keys are tested with a Bloom filter, which goes to every task; it takes two bytes a key, and
    ``most_words`` * 8 bytes at most. With more keys it lets more rows through. Null keys match nothing.
    """
    keys = keys.toDF("key").dropna()
    words, needed = min(LEAST_WORDS, most_words), keys.count() * BITS_PER_KEY // 64
    while words < min(needed, most_words):
        words *= 2
    word, mask = _word_and_mask(F.col("key"), words)
    empty = df.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    bits = keys.select(word.alias("word"), mask.alias("bits")).unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = bits.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("table"))
    word, mask = _word_and_mask(F.col(column), words)
    return df.filter(F.col(column).isNotNull() & (F.get(table.scalar(), word).bitwiseAND(mask) == mask))


def join_few(df: DataFrame, keys: DataFrame, column: str, most_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``df``, which has wide columns, with ``keys``, narrow rows that match few of its rows.

    The wide columns of other rows are never shuffled: up to ``most_broadcast`` keys go to every task, and with
    more, :func:`likely_matches` comes before the shuffle. The keys are computed once and kept in the shared
    work folder.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "join-keys")
    keys.write.parquet(path)
    keys = spark.read.schema(keys.schema).parquet(path)
    if keys.count() <= most_broadcast:
        return df.join(F.broadcast(keys), on=column)
    return likely_matches(df, column, keys.select(column)).join(keys, on=column)
