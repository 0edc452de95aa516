"""Page downloads: index pages and article pages, with bounded retries.

Two transports share one result shape (``attempts, status, ok, html``):

* :func:`replay_fetch` answers from a recorded server table, one row per ``(link, attempt)``.
  It is a grouped aggregate and an outer join, fully distributed.
* :func:`live_fetch` calls a real transport from executors (``mapInPandas``), with a bounded
  thread pool per task and an injected, picklable transport factory.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from kbspark.session import ship_package

MAX_ATTEMPTS = 5
SUCCESS_STATUS = 200

FETCH_SCHEMA = StructType(
    [
        StructField("link", StringType()),
        StructField("attempts", IntegerType()),
        StructField("status", IntegerType()),
        StructField("ok", BooleanType()),
        StructField("html", StringType()),
    ]
)


def fetch_index(index_pages: DataFrame) -> DataFrame:
    """One fetch per index page: ``ok`` iff status 200, ``html`` only when ok."""
    ok = F.col("status") == SUCCESS_STATUS
    return index_pages.select("page_id", "url", ok.alias("ok"), F.when(ok, F.col("html")).alias("html"))


def replay_fetch(links: DataFrame, recorded: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch each distinct link from a recorded server: attempt ``i`` is answered by row ``(link, i)``.

    A link is tried from attempt 1 until a 200 or ``max_attempts``; a missing row is an attempt
    without answer, and no other status (204 included) succeeds. ``status`` is that of the last
    answer (NULL if none). Links are compared exactly. One row per link.
    """
    answers = recorded.where((F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts))
    per_link = answers.groupBy("link").agg(
        F.min(F.when(F.col("status") == SUCCESS_STATUS, F.struct("attempt", "body"))).alias("_ok"),
        F.max(F.struct("attempt", "status")).alias("_last"),
    )
    wanted = links.where(F.col("link").isNotNull()).select("link").distinct()
    joined = wanted.join(per_link, on="link", how="left")
    ok = F.col("_ok").isNotNull()
    return joined.select(
        "link",
        F.coalesce(F.col("_ok.attempt"), F.lit(max_attempts)).cast("int").alias("attempts"),
        F.when(ok, F.lit(SUCCESS_STATUS)).otherwise(F.col("_last.status")).cast("int").alias("status"),
        ok.alias("ok"),
        F.col("_ok.body").alias("html"),
    )


Transport = Callable[[str], tuple[int | None, str | None]]


def live_fetch(
    links: DataFrame,
    transport_factory: Callable[[], Transport],
    max_attempts: int = MAX_ATTEMPTS,
    concurrency: int = 8,
    backoff_seconds: float = 0.0,
    tasks: int = 16,
) -> DataFrame:
    """Fetch each distinct link through ``transport_factory()`` on executors.

    The transport maps a link to ``(status, body)``; an exception counts as an attempt with no
    answer. The links are dealt over ``tasks`` tasks. Each opens one transport and runs at most
    ``concurrency`` requests at a time, so the cluster-wide limit is ``tasks x concurrency``. Fetches are side effects and may repeat
    if Spark retries a task: stage the result before writing it anywhere.
    """

    def fetch_one(transport: Transport, link: str) -> tuple:
        last_status = None
        for attempt in range(1, max_attempts + 1):
            try:
                status, body = transport(link)
            except Exception:  # an attempt without answer; the error text is not kept
                status, body = None, None
            if status is not None:
                last_status = status
            if status == SUCCESS_STATUS:
                return (link, attempt, status, True, body)
            if backoff_seconds:
                time.sleep(backoff_seconds * attempt)
        return (link, max_attempts, last_status, False, None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                rows = list(pool.map(lambda link: fetch_one(transport, link), batch["link"]))
                yield pd.DataFrame(rows, columns=FETCH_SCHEMA.fieldNames())

    ship_package(links.sparkSession)
    distinct = links.where(F.col("link").isNotNull()).select("link").distinct()
    return distinct.repartition(tasks).mapInPandas(run, FETCH_SCHEMA)
