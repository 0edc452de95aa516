"""Cosine search over a vector collection: exact top-k and threshold pairs.

Questions and points are both dealt to cells on the executors; a task compares the questions of a cell with
the points of the same cell, by matrix products over small tiles. A task holds the questions of one cell, whose
number is bounded, and the points stream past them. No vector passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kbspark.functions.vectors import is_zero_vector
from kbspark.session import new_work_dir, ship_package

TOP_K = 5
SIMILARITY_THRESHOLD = 0.8
SCORE_DECIMALS = 6
# Questions of a group, on average: about 130 MB of vectors with 1024 dimensions.
GROUP_QUESTIONS = 16_384
# Question and point pairs scored at once.
TILE_PAIRS = 1 << 20

MATCHES = "question_id bigint, id bigint, score double"
Found = tuple[np.ndarray, np.ndarray, np.ndarray]  # places of questions, ids of points, scores


def searchable_points(points: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Points with a direction: NULL and zero vectors are left out."""
    return points.where(F.col(vector_col).isNotNull() & ~is_zero_vector(vector_col))


def valid_questions(questions: DataFrame, dim: int, key: str = "question_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` of questions whose vector is present, not all zero and of the collection's size.

    They are stored in shared storage first, so what made them runs once however often they are read.
    """
    v = F.col(vector_col)
    path = new_work_dir(questions.sparkSession, "questions")
    valid = questions.where(v.isNotNull() & (F.size(v) == dim) & ~is_zero_vector(v))
    valid.select(F.col(key).cast("bigint").alias("id"), v.alias("vector")).write.parquet(path)
    return questions.sparkSession.read.parquet(path)


def n_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def n_groups(questions: DataFrame) -> int:
    """Into how many groups questions are divided, so that a task can hold those of one group."""
    return -(-questions.count() // GROUP_QUESTIONS) or 1


def bucket(key: str, n: int | Column) -> Column:
    """A number from 0 to ``n - 1`` for each value of ``key``, spread evenly."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


class TopK:
    """The ``k`` best points of each question. Points must come in ascending order of id."""

    def __init__(self, n_questions: int, k: int):
        self.k, self.scores, self.ids = k, np.full((n_questions, k), -np.inf), np.zeros((n_questions, k), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some points; of equal rounded scores, the smaller id stays."""
        gains = np.flatnonzero(np.round(scores.max(axis=1), SCORE_DECIMALS) > np.round(self.scores[:, -1], SCORE_DECIMALS))
        joined = np.hstack([self.scores[gains], scores[gains]])
        names = np.hstack([self.ids[gains], np.broadcast_to(ids, (len(gains), len(ids)))])
        best = np.argsort(-np.round(joined, SCORE_DECIMALS), axis=1, kind="stable")[:, : self.k]
        self.scores[gains], self.ids[gains] = np.take_along_axis(joined, best, 1), np.take_along_axis(names, best, 1)

    def rest(self) -> Found:
        question, place = np.nonzero(self.scores > -np.inf)
        return question, self.ids[question, place], self.scores[question, place]


class Reaching:
    """All points that reach a threshold."""

    def __init__(self, threshold: float):
        self.threshold = threshold

    def add(self, ids: np.ndarray, scores: np.ndarray) -> Found:
        question, point = np.nonzero(scores >= self.threshold)
        return question, ids[point], scores[question, point]

    def rest(self) -> None:
        return None


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def match_cells(questions: DataFrame, points: DataFrame, new_matcher: Callable[[int], TopK | Reaching]) -> DataFrame:
    """Compare all questions of each cell with all its points: ``question_id, id, score``.

    Both frames have ``cell int, id bigint, vector``. ``new_matcher`` makes what picks the matches, from the
    number of questions in a cell.
    """
    ship_package(points.sparkSession)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Rows that follow each other and are of one cell and kind."""
        for batch in batches:
            cells, kinds = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("cell", "is_point"))
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(kinds.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if b > a:
                    yield cells[a], kinds[a], batch.column("id")[a:b].to_numpy(), _unit_rows(batch.column("vector")[a:b])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: Found) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names[found[0]]), pa.array(found[1]), pa.array(found[2])], ["question_id", "id", "score"])

        cell, waiting, matcher = None, [], None
        for at, is_point, ids, vectors in runs(batches):
            if at != cell:
                if matcher and (found := matcher.rest()):
                    yield table(found)
                cell, waiting, matcher = at, [], None
            if not is_point:
                waiting.append((ids, vectors))
                continue
            if waiting:
                names, asked = np.concatenate([x for x, _ in waiting]), np.concatenate([x for _, x in waiting])
                matcher, waiting = new_matcher(len(names)), []
            if matcher:
                step = max(1, TILE_PAIRS // len(names))
                for k in range(0, len(ids), step):
                    if found := matcher.add(ids[k : k + step], asked @ vectors[k : k + step].T):
                        yield table(found)
        if matcher and (found := matcher.rest()):
            yield table(found)

    rows = questions.select("cell", F.lit(False).alias("is_point"), "id", "vector").unionByName(
        points.select("cell", F.lit(True).alias("is_point"), "id", "vector")
    )
    dealt = rows.repartitionById(n_tasks(points), "cell").sortWithinPartitions("cell", "is_point", "id")
    return dealt.mapInArrow(scan, MATCHES)


def _match_all(questions: DataFrame, points: DataFrame, id_col: str, vector_col: str, new_matcher: Callable[[int], TopK | Reaching]) -> DataFrame:
    """Compare every question with every point: each cell has one group of questions and one share of the points."""
    groups, shares = n_groups(questions), n_tasks(points)
    asked = questions.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    asked = asked.withColumn("cell", bucket("id", groups) * shares + F.col("share"))
    pts = searchable_points(points, vector_col).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    pts = pts.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return match_cells(asked, pts.withColumn("cell", F.col("group") * shares + bucket("id", shares)), new_matcher)


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Final top-k per question: rounded score descending, smaller id first on ties."""
    w = Window.partitionBy("question_id").orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col("id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("question_id", F.col("rank").cast("int"), "id", "score")


def cosine_top_k(
    points: DataFrame,
    questions: DataFrame,
    dim: int,
    k: int = TOP_K,
    id_col: str = "id",
    vector_col: str = "vector",
    question_key: str = "question_id",
    question_vector: str = "embedding",
) -> DataFrame:
    """Exact cosine top-k points per valid question: ``question_id, rank, id, score``."""
    valid = valid_questions(questions, dim, question_key, question_vector)
    return rank_candidates(_match_all(valid, points, id_col, vector_col, lambda n: TopK(n, k)), k)


def similar_pairs(
    points: DataFrame,
    questions: DataFrame,
    dim: int,
    threshold: float = SIMILARITY_THRESHOLD,
    id_col: str = "id",
    vector_col: str = "vector",
    question_key: str = "question_id",
    question_vector: str = "embedding",
) -> DataFrame:
    """Every ``(question_id, id, score)`` whose cosine reaches ``threshold``."""
    valid = valid_questions(questions, dim, question_key, question_vector)
    return _match_all(valid, points, id_col, vector_col, lambda n: Reaching(threshold))
