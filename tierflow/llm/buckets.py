"""Links between similar items that share a bucket, whatever the size of the bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1000

#: Given the items of a group, returns a test: which of the items at these positions are similar
#: to the one at this position?
Similar = Callable[[list], Callable[[int, np.ndarray], np.ndarray]]


def tree_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``n`` items exactly as all links between similar ones would.

    Each item is compared with those that nothing has reached yet, so a group of near copies costs
    about one comparison an item and only unrelated items are compared in pairs.
    """
    links: list[tuple[int, int]] = []
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = near(i, rest)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            reached += found
            rest = rest[~hit]
    return links


def bucket_links(members: DataFrame, similar: Similar, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between similar items of the same bucket.

    ``members`` has the columns bucket (long), id (long) and item.  The links of a bucket connect
    its items just as all its similar pairs would; the pairs themselves are not listed.  Buckets of
    one item are dropped before items move.  A bucket of more than ``block_rows`` items is dealt
    into blocks, and each pair of blocks is a unit of work of its own, so no task holds more than
    two blocks and no comparison is left out.

    Members are joined to their buckets' sizes by a merge join: Spark takes exploded rows for as few as
    there were before, and would collect them in the driver to broadcast them.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(block_rows)).cast("int")
    dealt = (members.join(sizes.hint("merge"), "bucket").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("unit", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("blocks") - 1),
                 lambda j: F.least(F.col("block"), j) * F.col("blocks") + F.greatest(F.col("block"), j))))
             .select("bucket", "unit", "id", "item"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, items = None, [], []
        out: list[tuple[int, int]] = []

        def close() -> None:
            if len(ids) > 1:
                out.extend((ids[i], ids[j]) for i, j in tree_links(len(ids), similar(items)))

        for batch in batches:
            for bucket, unit, i, item in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, unit) != key:
                    close()
                    key, ids, items = (bucket, unit), [], []
                ids.append(i)
                items.append(item)
            yield _pairs(out)
            out.clear()
        close()
        yield _pairs(out)

    return (dealt.repartition("bucket", "unit").sortWithinPartitions("bucket", "unit")
            .mapInArrow(link, "a long, b long"))


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
