"""Topics: groups of vectors that point the same way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.functions.vectors import dot, is_zero_vector, l2_norm, with_unit_vector
from kbspark.operators.runs import validate_vectors
from kbspark.session import new_work_dir

MAX_ROUNDS = 200
TRIES = 5
DIRECTION_DIGITS = 6  # unit vectors that agree so far have one direction


def vector_topics(rows: DataFrame, key: str, vector_col: str, k: int = 10) -> DataFrame:
    """``key, topic, score``: each row's topic from 0 to ``k - 1`` and its cosine with the topic's centre.

    Topics come from k-means by cosine, run until its centres rest. A centre is the mean of its members'
    unit vectors. Zero vectors are left out; with fewer than ``k`` different vectors, each is a topic.
    Vectors of different lengths raise. With fewer than ``k`` directions, different vectors of one direction
    fill the other topics. Of a few starts, the first that fills all topics counts.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "topics")
    valid = rows.where(~is_zero_vector(vector_col)).select(key, vector_col)
    with_unit_vector(valid, vector_col).write.mode("overwrite").parquet(path)
    units = spark.read.parquet(path)
    direction = F.transform("unit", lambda x: F.round(x, DIRECTION_DIGITS) + 0.0)
    # At most one vector a topic reaches the driver.
    chosen = [tuple(row) for row in units.groupBy(direction.alias("direction")).agg(F.min(vector_col)).limit(k).collect()]
    if not chosen:
        return spark.createDataFrame([], units.select(key).schema).select(key, F.lit(0).alias("topic"), F.lit(1.0).alias("score"))
    validate_vectors(units, vector_col)
    if len(chosen) < k:
        first = spark.createDataFrame([(n, *row) for n, row in enumerate(chosen)], f"topic int, direction array<double>, {vector_col} array<float>")
        others = units.select(vector_col).distinct().join(F.broadcast(first), on=vector_col, how="left_anti").limit(k - len(chosen)).collect()
        own = spark.createDataFrame([(n, row[0]) for n, row in enumerate(others, len(chosen))], f"own int, {vector_col} array<float>")
        placed = units.withColumn("direction", direction).join(F.broadcast(first.drop(vector_col)), on="direction").join(F.broadcast(own), on=vector_col, how="left")
        return placed.select(key, F.coalesce("own", "topic").alias("topic"), F.lit(1.0).alias("score"))
    features = units.select(key, "unit", array_to_vector("unit").alias("features"))
    for seed in range(TRIES):
        means = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=MAX_ROUNDS, tol=1e-12, predictionCol="topic").fit(features)
        assigned = means.transform(features)
        centres = assigned.groupBy("topic").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")).collect()
        if len(centres) == k:
            break
    centres = spark.createDataFrame(centres, "topic int, centre array<double>").withColumn("length", l2_norm("centre"))
    return assigned.join(F.broadcast(centres), on="topic").select(key, "topic", (dot("unit", "centre") / F.col("length")).alias("score"))
