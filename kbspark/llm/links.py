"""Find which sets are similar, given keys that similar sets share.

Sets that share a key are candidates. Comparing all of them with each other would take the square of a
group's size, so each is first compared with one of the group, its hub. Then only candidates that these
comparisons have not joined are left to compare.

Keys, sets and links grow with the corpus, but their files look small enough to Spark to broadcast them. The
joins ask for a merge, so that none of them has to fit into the memory of the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kbspark.session import new_work_dir

BLOCK = 4096  # sets compared with as many others at a time


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for the ids in ``links`` (``a, b``).

    Each round joins every id to its smallest neighbour's smallest neighbour. Links within what was joined are
    done with, so they shrink from round to round.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    labels = None
    while True:
        near = links.union(links.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("next"))
        step = stored(near.join(near.select(F.col("id").alias("next"), F.col("next").alias("to")).hint("merge"), "next").select("id", "to"), "steps")
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            further = step.withColumnRenamed("id", "component").hint("merge")
            labels = stored(labels.join(further, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "components")
        ends = [step.select(F.col("id").alias(name), F.col("to").alias(f"{name}_to")).hint("merge") for name in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").filter("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels


def families(entries: DataFrame, likely: Callable[[DataFrame], DataFrame], search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, component`` of sets that are perhaps similar to others; similar sets get the same component.

    ``entries`` has a ``key`` and the ``id`` of a set that holds it; similar sets must share a key. ``likely``
    takes pairs ``a, b`` and returns those that may be similar. ``search`` takes what :func:`open_groups` gives
    and returns such pairs too.
    """
    groups = entries.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("last > hub").select("key", "hub")
    rest = stored(entries.join(groups.hint("merge"), "key").filter("id > hub"), "candidates")
    pairs = stored(likely(rest.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()), "likely-pairs")
    more = stored(search(open_groups(rest, components(pairs))).distinct(), "likely-pairs")
    return components(pairs.union(more))


def open_groups(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets with a common key that links have not connected, dealt out for comparison.

    In each ``cell``, the sets that ask are to be compared with those that don't. Sets of a key's largest
    component only answer, since they need no comparison with each other; all others do both. Keys with many
    sets have a cell for each two blocks of sets.
    """
    labelled = entries.join(labels.withColumnRenamed("id", "of").hint("merge"), F.col("id") == F.col("of"), "left").select("key", "id", F.coalesce("component", "id").alias("label"))
    sizes = labelled.groupBy("key", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("all"), F.count("*").alias("labels")).filter("labels > 1")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    found = labelled.join(main.select("key", F.col("main.label").alias("main"), blocks(F.col("all")).alias("columns"), blocks(F.col("all") - F.col("main.size")).alias("rows")).hint("merge"), "key")
    hashed = F.xxhash64("id")
    answers = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: F.struct(row.alias("row"), F.pmod(hashed, "columns").cast("int").alias("column"), F.lit(False).alias("asks")))
    asks = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: F.struct(F.pmod(hashed, "rows").cast("int").alias("row"), column.alias("column"), F.lit(True).alias("asks")))
    placed = found.select("key", "id", "label", F.explode(F.when(F.col("label") == F.col("main"), answers).otherwise(F.concat(answers, asks))).alias("place"))
    return placed.select(F.xxhash64("key", "place.row", "place.column").alias("cell"), "id", "label", "place.asks")


def _similar(percent: int):
    """Link the sets of two blocks (or one) exactly; gives each linked id with the smallest one it reaches."""

    def link(rows: pa.Table) -> pa.Table:
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        lists = rows["tokens"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        values, of = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), lengths)
        order = np.argsort(of, kind="stable")
        holders, first = owner[order], np.searchsorted(of[order], np.arange(len(values) + 1))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        root = np.arange(len(ids))

        def top(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        for k in range(len(ids)):
            tokens = of[starts[k] : starts[k + 1]]
            sharing = np.concatenate([holders[first[t] : first[t + 1]] for t in tokens]) if len(tokens) else holders[:0]
            common = np.bincount(sharing, minlength=len(ids))[:k]
            near = np.flatnonzero(100 * common >= percent * (sizes[k] + sizes[:k] - common))
            for other in np.unique(root[near]):
                a, b = top(k), top(int(other))
                if a != b:
                    root[max(a, b)] = min(a, b)
        roots = np.array([top(k) for k in range(len(ids))], np.int64)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, ids)
        linked = smallest[roots] != ids
        return pa.table({"a": pa.array(smallest[roots][linked]), "b": pa.array(ids[linked])})

    return link


def links_within(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the similar sets of each ``component``, found by exact comparison.

    ``sets`` has ``id``, size ``n`` and ``tokens``; tokens that no other set holds may be missing. Large
    components are compared block by block.
    """
    sizes = sets.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")  # few, so the sets stay where they are
    grouped = sets.select("component", "id", "n", "tokens").join(F.broadcast(sizes), "component", "left").fillna(1, "blocks")
    grouped = grouped.withColumn("block", F.pmod(F.xxhash64("id", "n"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    compared = grouped.select("component", F.explode(pairs).alias("pair"), "id", "n", "tokens")
    return compared.groupBy("component", "pair").applyInArrow(_similar(percent), "a bigint, b bigint")
