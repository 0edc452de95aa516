"""Approximate cosine search through an inverted-file (IVF) index.

Points are clustered with Spark ML's distributed k-means (cosine distance) into lists, which are stored with
a small table of their centres and sizes. A question is compared exactly with the points of the lists nearest
to it. How many lists that takes is measured when the index is built: the fewest that hold
``RECALL`` of the true neighbours of a sample of points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kbspark.operators import search as S
from kbspark.session import new_work_dir, ship_package
from kbspark.sinks.files import exists

# Largest matrix of centres sent to executors, in bytes of float64 values.
MAX_CENTROID_BYTES = 256 * 1024 * 1024
# Share of the true neighbours that the lists searched should hold, and the number of points it is measured on.
RECALL = 0.97
RECALL_POINTS = 256
# Points of a list that one cell takes, on average.
CELL_POINTS = 100_000
# Tasks that write the points of one list.
LIST_WRITERS = 4


def _clustered(points: DataFrame, dim: int, n_lists: int | None, seed: int = 7, max_iter: int = 8) -> tuple[DataFrame, np.ndarray]:
    """Points with their ``list_id``, and the centres as unit vectors.

    Raises if the centres of ``n_lists`` lists are too large to send to the executors. By default there
    are as many lists as the square root of the number of points.
    """
    n = points.count()
    n_lists = max(1, min(n_lists or round(math.sqrt(n)), n))
    if 8 * dim * n_lists > MAX_CENTROID_BYTES:
        raise ValueError(f"{n_lists} lists of {dim} dimensions are too many; the limit is {MAX_CENTROID_BYTES // (8 * dim)}")
    features = points.withColumn("features", array_to_vector("vector"))
    model = KMeans(
        k=n_lists, distanceMeasure="cosine", seed=seed, maxIter=max_iter, initMode="random",
        featuresCol="features", predictionCol="list_id",
    ).fit(features)
    centres = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    return model.transform(features).select("id", "vector", F.col("list_id").cast("int")), centres


def _lists_needed(lists: DataFrame, centres: np.ndarray, dim: int, k: int) -> int:
    """The fewest lists, nearest first, that hold ``RECALL`` of the neighbours of some points."""
    sample = lists.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(RECALL_POINTS)
    asked = {row.id: np.asarray(row.vector, np.float64) for row in sample.collect()}
    near = S.cosine_top_k(lists, sample, dim, k + 1, question_key="id", question_vector="vector").where("question_id <> id")
    places = []
    for row in near.join(lists.select("id", "list_id"), "id").select("question_id", "list_id").collect():  # k for each of the sample
        likeness = centres @ asked[row.question_id]
        places.append(1 + int((likeness > likeness[row.list_id]).sum()))
    return int(np.quantile(places, RECALL, method="higher")) if places else 1


def write_ivf_index(points: DataFrame, dim: int, target: str, n_lists: int | None = None, k: int = S.TOP_K) -> None:
    """Build the index and store it in ``target``: the points by list, and a row for each list."""
    spark = points.sparkSession
    assigned, centres = _clustered(S.searchable_points(points).select("id", "vector"), dim, n_lists)
    dealt = assigned.repartition(S.n_tasks(points), "list_id", S.bucket("id", LIST_WRITERS))
    dealt.write.mode("overwrite").partitionBy("list_id").parquet(f"{target}/lists")
    lists = spark.read.parquet(f"{target}/lists")
    sizes = {row.list_id: row["count"] for row in lists.groupBy("list_id").count().collect()}
    n_probe = _lists_needed(lists, centres, dim, k)
    rows = [(i, c.tolist(), -(-sizes.get(i, 0) // CELL_POINTS), n_probe) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, "list_id int, centroid array<double>, n_cells int, n_probe int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{target}/centroids")


def _probes(questions: DataFrame, centres: np.ndarray, n_probe: int) -> DataFrame:
    """``id, list_id``: each question with the ``n_probe`` lists nearest to it, kept in shared storage."""
    ship_package(questions.sparkSession)
    sent = questions.sparkSession.sparkContext.broadcast(centres)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
                lists = np.argsort(-(vectors @ sent.value.T), axis=1, kind="stable")[:, :n_probe].astype(np.int32)
                ids = np.repeat(batch.column("id").to_numpy(), lists.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lists.ravel())], ["id", "list_id"])

    path = new_work_dir(questions.sparkSession, "probes")
    questions.select("id", "vector").mapInArrow(nearest, "id bigint, list_id int").distinct().write.parquet(path)
    return questions.sparkSession.read.parquet(path)


def search_ivf_index(
    spark: SparkSession,
    target: str,
    questions: DataFrame,
    dim: int,
    k: int = S.TOP_K,
    n_probe: int | None = None,
    question_vector: str = "embedding",
) -> DataFrame:
    """Top-k per valid question from a stored index: ``question_id, rank, id, score``.

    ``n_probe`` lists are searched for each question, by default as many as the index found to be needed.
    """
    rows = spark.read.parquet(f"{target}/centroids").orderBy("list_id").collect()  # bounded when the index was built
    centres = np.array([row.centroid for row in rows], dtype=np.float64)
    valid = S.valid_questions(questions, dim, vector_col=question_vector)
    groups = S.n_groups(valid)
    first = np.cumsum([0, *(row.n_cells for row in rows)]).tolist()
    cells = spark.createDataFrame([(row.list_id, first[k], row.n_cells) for k, row in enumerate(rows)], "list_id int, first int, n_cells int")
    probes = _probes(valid, centres, n_probe or rows[0].n_probe).withColumn("group", S.bucket("id", groups)).join(cells.where("n_cells > 0"), "list_id")
    asked = probes.join(valid, "id").withColumn("place", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)))
    searched = probes.select("list_id", "group", "first", "n_cells").distinct()  # other lists stay behind
    points = spark.read.parquet(f"{target}/lists").join(searched, "list_id")
    return S.rank_candidates(
        S.match_cells(
            asked.withColumn("cell", F.col("group") * first[-1] + F.col("first") + F.col("place")),
            points.withColumn("cell", F.col("group") * first[-1] + F.col("first") + S.bucket("id", F.col("n_cells"))),
            lambda n: S.TopK(n, k),
        ),
        k,
    )


def ivf_top_k(
    points: DataFrame,
    questions: DataFrame,
    dim: int,
    k: int = S.TOP_K,
    n_lists: int | None = None,
    n_probe: int | None = None,
    question_vector: str = "embedding",
    index_dir: str | None = None,
) -> DataFrame:
    """Search an IVF index of ``points``: approximate top-k per valid question with exact scores.

    An index already complete in ``index_dir`` (for example one built per collection version) is
    searched as is; otherwise one is built there, or in a fresh shared folder.
    """
    spark = points.sparkSession
    target = index_dir or new_work_dir(spark, "ivf")
    if not (exists(spark, f"{target}/lists/_SUCCESS") and exists(spark, f"{target}/centroids/_SUCCESS")):
        write_ivf_index(points, dim, target, n_lists, k)
    return search_ivf_index(spark, target, questions, dim, k, n_probe, question_vector)
