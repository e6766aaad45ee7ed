"""Best-fit decreasing packing of tokenized documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import keep, text_slices
from .tokens import ENCODED_CHARS, read_definition, word_tokens

WINDOW = 4096
GROUP_TOKENS = 4_000_000
#: Sequence ids of the second pass start here; those of the first pass lie below.
SECOND_PASS = 1 << 62

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, in a segment tree indexed by their remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)  # of each node: windows with a capacity in its range
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the least capacity that holds ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += by
            node >>= 1


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int], list[int]]:
    """Window number and offset of each piece, and the room left in each window.

    Pieces are placed from the longest to the shortest, equal ones in their order, each in the
    open window that it fills best.
    """
    placed, offsets, room = [0] * len(lengths), [0] * len(lengths), []
    open_windows = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_windows.take_tightest(lengths[i])
        if found is None:
            found = window, len(room)
            room.append(window)
        capacity, w = found
        placed[i], offsets[i] = w, window - capacity
        room[w] = capacity - lengths[i]
        if room[w]:
            open_windows.add(room[w], w)
    return placed, offsets, room


def _rows(pieces: list[tuple], sequences: list[int | None], offsets: list[int]) -> pa.RecordBatch:
    doc_ids, starts, ids, totals = zip(*pieces) if pieces else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
         pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
        ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
         group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path of a `tokenizers` file.  Each
    document is its ids followed by ``end_id``.  One longer than a window is first cut into full
    windows and a rest.  Returns one row per piece: doc_id, start (ids of its document before it),
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (in the sequence).

    A null or empty text is one piece with the end id alone; null doc_ids and repeated rows are
    packed like any other row; an empty table gives no rows.

    Documents are packed where they are read, in groups of about ``group_tokens`` tokens, and don't
    move.  Pieces of sequences that a group could not fill wait for a second pass, which packs
    these few across the whole corpus.
    """
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition)
        sequence = TaskContext.get().partitionId() << 32
        full: list[tuple] = []
        parts: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            yield _rows(full, list(range(sequence, sequence + len(full))), [0] * len(full))
            sequence += len(full)
            placed, offsets, room = best_fit([len(p[2]) // 4 for p in parts], window)
            yield _rows(parts, [None if room[w] else sequence + w for w in placed], offsets)
            sequence += len(room)
            full.clear()
            parts.clear()

        for part in text_slices(batches, most=ENCODED_CHARS):
            texts = [text or "" for text in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode_all(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = doc_id, start, ids[4 * start:4 * (start + window)], total
                    (full if start + window <= total else parts).append(piece)
                held += total
            if held >= group_tokens:
                yield from flush()
                held = 0
        yield from flush()

    def second_pass(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["start"]))
        pieces = [(r["doc_id"], r["start"], r["ids"], r["doc_tokens"]) for r in rows]
        placed, offsets, _ = best_fit([len(p[2]) // 4 for p in pieces], window)
        first = SECOND_PASS + (key[0].as_py() << 32)
        return pa.Table.from_batches([_rows(pieces, [first + w for w in placed], offsets)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = keep(texts.mapInArrow(first_pass, PIECES), "packed")
    waiting = packed.where("sequence_id IS NULL")
    tokens = waiting.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    groups = max(1, -(-tokens // (4 * group_tokens)))
    repacked = (waiting.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
                .groupBy("part").applyInArrow(second_pass, PIECES))
    return packed.where("sequence_id IS NOT NULL").unionByName(repacked)
