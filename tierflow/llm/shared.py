"""Helpers that the corpus operators share: stored intermediate tables and bounded text slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ..session import run_dir

SLICE_CHARS = 2_000_000


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    Later steps then start from files that outlive executors instead of computing ``df`` again.
    The folder stays, as the frame returned reads it lazily.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``most`` bytes of text, so that the working
    memory of a task follows the slice, not the batch.  A longer text forms a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        first = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += size
        if first < len(sizes):
            yield batch.slice(first)
