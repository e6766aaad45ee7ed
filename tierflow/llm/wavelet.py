"""Token-id files: one wavelet matrix per shard, stored and read through Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import text_slices
from .tokens import ENCODED_CHARS, read_definition, word_tokens

SHARD_BYTES = 16_000_000
BLOCK_BITS = 512

SHARDS = "shard long, n_tokens long, levels int, planes binary, ranks binary, zeros array<long>, " \
         "doc_ids array<long>, doc_ends array<long>"


class WaveletMatrix:
    """A sequence of token ids as bit planes, one for each bit of an id from the highest down.

    After each plane the sequence is split: ids with a 0 there come first, those with a 1 after
    them, each in their order.  With the number of ones before every 512th bit this answers what id
    is at a position, how often an id occurs, and where, without decoding the sequence.
    """

    def __init__(self, n: int, levels: int, planes: bytes, ranks: bytes, zeros: list[int]):
        self.n, self.levels, self.zeros = n, levels, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(levels, -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(levels, -1)

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> "WaveletMatrix":
        planes, ranks, zeros = [], [], []
        now = ids.astype(np.uint32 if levels > 16 else np.uint16)
        for level in range(levels):
            one = now & now.dtype.type(1 << (levels - 1 - level)) != 0
            bits = np.packbits(one, bitorder="little")
            bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK_BITS // 8) + BLOCK_BITS // 8, np.uint8)])
            counts = np.bitwise_count(bits.view(np.uint64)).reshape(-1, BLOCK_BITS // 64).sum(axis=1)
            planes.append(bits)
            ranks.append((np.cumsum(counts) - counts).astype("<u4"))
            low = np.compress(~one, now)
            zeros.append(len(low))
            now = np.concatenate([low, np.compress(one, now)])
        return cls(len(ids), levels, np.concatenate(planes).tobytes(), np.concatenate(ranks).tobytes(), zeros)

    def _ones(self, level: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        block = end // BLOCK_BITS
        bits = self.planes[level, block * BLOCK_BITS // 8:-(-end // 8)]
        inside = int(np.unpackbits(bits, bitorder="little")[:end - block * BLOCK_BITS].sum())
        return int(self.ranks[level, block]) + inside

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level, i >> 3]) >> (i & 7) & 1

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        token = 0
        for level in range(self.levels):
            bit, ones = self._bit(level, i), self._ones(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        first = 0
        for level in range(self.levels):
            a, b = self._ones(level, first), self._ones(level, end)
            if token >> (self.levels - 1 - level) & 1:
                first, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                first, end = first - a, end - b
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token``, or those before position ``end``."""
        if token >> self.levels:
            return 0
        first, last = self._range(token, self.n if end is None else end)
        return last - first

    def locate(self, token: int, k: int) -> int:
        """The position of occurrence ``k`` of ``token``, from 0; -1 if there are fewer."""
        if k >= self.count(token):
            return -1
        i = self._range(token, self.n)[0] + k
        for level in range(self.levels - 1, -1, -1):
            bit = token >> (self.levels - 1 - level) & 1
            i = self._select(level, bit, i - self.zeros[level] if bit else i)
        return i

    def _select(self, level: int, bit: int, k: int) -> int:
        """The position of bit number ``k`` of this kind in a plane."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK_BITS // 8:(block + 1) * BLOCK_BITS // 8],
                             bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        now = np.zeros(self.n, np.uint32 if self.levels > 16 else np.uint16)
        for level in range(self.levels - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            up = np.empty_like(now)
            up[np.flatnonzero(~one)] = now[:self.zeros[level]]
            up[np.flatnonzero(one)] = now[self.zeros[level]:] | now.dtype.type(1 << (self.levels - 1 - level))
            now = up
        return now


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 shard_bytes: int = SHARD_BYTES) -> None:
    """Encode documents in ascending doc_id order and write them as token-id files under ``path``.

    ``docs`` needs doc_id and text; each document is its ids followed by ``end_id``.  Every shard,
    of about ``shard_bytes`` bytes of text, becomes one Parquet file with one row: the bit planes of
    its wavelet matrix, their rank counts, and the doc_ids with the ends of their ids.  The rows
    before shard k + 1 are those of the shards up to k.  Null doc_ids come first, repeated doc_ids
    lie side by side in the order of their texts, a null text is empty, an empty table gives files
    without rows.
    """
    definition = read_definition(tokenizer)
    levels = max(1, int(max(end_id, word_tokens(definition).tokenizer.get_vocab_size() - 1)).bit_length())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, doc_ends, ids, total = word_tokens(definition), [], [], [], 0
        for part in text_slices(batches, most=ENCODED_CHARS):
            doc_ids += part.column("doc_id").to_pylist()
            for found in encoder.encode_all([text or "" for text in part.column("text").to_pylist()]):
                ids.append(np.frombuffer(found + end, "<u4").astype(np.uint32 if levels > 16 else np.uint16))
                total += len(ids[-1])
                doc_ends.append(total)
        if doc_ids:
            m = WaveletMatrix.build(np.concatenate(ids), levels)
            row = {"shard": TaskContext.get().partitionId(), "n_tokens": m.n, "levels": levels,
                   "planes": m.planes.tobytes(), "ranks": m.ranks.tobytes(), "zeros": m.zeros,
                   "doc_ids": doc_ids, "doc_ends": doc_ends}
            yield pa.RecordBatch.from_pylist([row], SHARD_SCHEMA)

    (texts.repartitionByRange(max(1, -(-size // shard_bytes)), "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(build, SHARDS).write.option("compression", "zstd").parquet(path))


SHARD_SCHEMA = pa.schema([
    ("shard", pa.int64()), ("n_tokens", pa.int64()), ("levels", pa.int32()), ("planes", pa.binary()),
    ("ranks", pa.binary()), ("zeros", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64()))])


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(row["n_tokens"], row["levels"], row["planes"], row["ranks"], row["zeros"])


def _shards(spark, path: str) -> DataFrame:
    return spark.read.schema(SHARDS).parquet(path)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def read_documents(spark, path: str) -> DataFrame:
    """The documents of the files under ``path``: doc_id, ids (little-endian unsigned 32-bit, with the
    end id), and shard and inner (ids of the shard before them), from which ``with_starts`` gives
    their place in the whole corpus."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, bounds = _matrix(row).decode(), np.array([0, *row["doc_ends"]])
            for k in range(0, len(bounds) - 1, 1000):
                part = bounds[k:k + 1001]
                cut = pa.Array.from_buffers(pa.binary(), len(part) - 1, [
                    None, pa.py_buffer(((part - part[0]) * 4).astype(np.int32)),
                    pa.py_buffer(ids[part[0]:part[-1]].astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][k:k + 1000], pa.int64()), cut,
                     pa.array([row["shard"]] * len(cut), pa.int64()), pa.array(part[:-1], pa.int64())],
                    ["doc_id", "ids", "shard", "inner"])

    return _shards(spark, path).mapInArrow(decode, "doc_id long, ids binary, shard long, inner long")


def with_starts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with start, the number of ids of all documents before, in place of shard and inner.
    Drop or sum up ids first: rows are joined with their shards."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = _shards(docs.sparkSession, path).select(
        "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return docs.join(bases, "shard").withColumn("start", F.col("base") + F.col("inner")).drop("shard", "base", "inner")


def find_token(spark, path: str, token: int) -> DataFrame:
    """doc_id and position (in its document) of every occurrence of ``token``, looked up in the
    files' bit planes without decoding them."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            m, ends = _matrix(row), np.array([0, *row["doc_ends"]])
            found = np.array([m.locate(token, k) for k in range(m.count(token))], np.int64)
            doc = np.searchsorted(ends, found, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["doc_ids"][d] for d in doc], pa.int64()), pa.array(found - ends[doc], pa.int64())],
                ["doc_id", "position"])

    return _shards(spark, path).mapInArrow(look, "doc_id long, position long")


def count_token(spark, path: str, token: int) -> DataFrame:
    """One row with n, the number of occurrences of ``token`` in all files."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"n": pa.array([_matrix(r).count(token) for r in _rows(batches)], pa.int64())})

    return _shards(spark, path).mapInArrow(count, "n long").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
