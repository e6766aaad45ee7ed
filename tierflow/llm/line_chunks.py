"""Removal of multi-line passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import free_name, keep, text_slices


#: Lines that the rolling hash covers, and how many a chunk has on average.
ROLLED_LINES = 3
CHUNK_LINES = 8
BASE = 0x9E3779B97F4A7C15
WHOLE = (1 << 64) - 1


def chunk_ends(lines: list[bytes]) -> list[int]:
    """Where chunks of these lines end: after each line at which a rolling hash over the hashes of the
    last lines is low, and after the last line.

    Only the last lines count, so a passage is cut at the same lines whatever stands above it.
    """
    hashes = list(map(xxhash.xxh64_intdigest, lines))
    rolled, leaving, ends = 0, BASE ** ROLLED_LINES & WHOLE, []
    for i, value in enumerate(hashes, 1):
        rolled = rolled * BASE + value
        if i > ROLLED_LINES:
            rolled -= hashes[i - 1 - ROLLED_LINES] * leaving
        rolled &= WHOLE
        if i == len(hashes) or i >= ROLLED_LINES and rolled * CHUNK_LINES <= WHOLE:
            ends.append(i)
    return ends


def line_chunks(lines: list[bytes]) -> list[tuple[int, int, bytes]]:
    """The chunks of two or more lines with a word: first and last line, and their bytes."""
    full = [i for i, line in enumerate(lines) if line.strip()]
    ends = chunk_ends([lines[i] for i in full])
    return [(full[a], full[b - 1], b"\n".join(lines[full[a]:full[b - 1] + 1])) for a, b in zip([0, *ends], ends) if b - a > 1]


def line_pairs(lines: list[bytes]) -> list[tuple[int, int, bytes]]:
    """Each two neighbouring lines with a word: their places and their bytes, blank lines between
    them included.

    Every passage of several lines consists of such pairs, whatever lines stand around it.
    """
    full = [i for i, line in enumerate(lines) if line.strip()]
    return [(i, j, b"\n".join(lines[i:j + 1])) for i, j in zip(full, full[1:])]


def _texts(docs: DataFrame) -> DataFrame:
    return (docs.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))


def _pieces(docs: DataFrame) -> DataFrame:
    """doc_id, hash of each line pair, and hash of the chunk that it lies in, if any; once a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, hashes, chunks = [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                lines, inside = (text or b"").split(b"\n"), {}
                for first, last, chunk in line_chunks(lines):
                    inside.update(dict.fromkeys(range(first, last), piece_hash(chunk)))
                own = {(piece_hash(pair), inside.get(i)) for i, _, pair in line_pairs(lines)}
                ids += [doc_id] * len(own)
                for pair, chunk in own:
                    hashes.append(pair)
                    chunks.append(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(chunks, pa.int64())],
                                             ["doc_id", "hash", "chunk"])

    return _texts(docs).mapInArrow(run, "doc_id long, hash long, chunk long")


def _shared(pieces: DataFrame, name: str) -> DataFrame:
    """Those of ``pieces`` (doc_id, hash) that several documents have, with the first of these as kept_in."""
    # Stored before they are joined, so that Spark can split a piece that very many documents have.
    repeated = keep(pieces.groupBy("hash").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
                    .where("last <> kept_in").select("hash", "kept_in"), f"repeated-{name}")
    return keep(pieces.join(repeated, "hash"), f"shared-{name}")


def _ambiguous(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The hashes in ``shared`` (doc_id, hash) that stand for chunks or line pairs with different bytes."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = {}
            for text, wanted in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("wanted").to_pylist()):
                wanted, lines = set(wanted), (text or b"").split(b"\n")
                for _, _, piece in line_chunks(lines) + line_pairs(lines):
                    if (value := piece_hash(piece)) in wanted:
                        found[value, piece] = None
            hashes, pieces = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(pieces, pa.binary())], ["hash", "piece"])

    wanted = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("wanted"))
    return (_texts(docs).join(wanted.hint("merge"), "doc_id").select("text", "wanted").mapInArrow(fetch, "hash long, piece binary")
            .distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("hash"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage of two or more lines left only at its first place.

    ``docs`` needs doc_id and text; all columns stay, only text changes.  A line goes if it and a
    neighbour stand together in a document with a smaller doc_id, or further up in the same text.
    So every line stays in the document with the smallest doc_id that has it, and a line that is
    repeated without its neighbours stays wherever it is.  A document whose every line goes keeps
    its row with an empty text.  Null texts stay null.  Rows without a doc_id lose only what they
    repeat themselves, rows with the same doc_id are not compared with each other, and an empty table
    gives no rows.

    Texts are cut into chunks of lines where their content says so (see ``chunk_ends``), and repeated
    chunks go first.  What is left of a repeated passage then begins or ends inside a chunk; pairs of
    neighbouring lines find these ends, and only pairs outside the chunks that went are compared.

    Repeats are found by hash and then compared by their bytes.  Should different pieces share a
    64-bit hash, none of them counts as repeated.
    """
    pieces = keep(_pieces(docs), "pieces")
    chunks = _shared(pieces.where("chunk IS NOT NULL").select("doc_id", F.col("chunk").alias("hash")).distinct(), "chunks")
    later = chunks.where("doc_id <> kept_in").select("doc_id", F.col("hash").alias("chunk"))
    pairs = _shared(pieces.join(later, ["doc_id", "chunk"], "left_anti").select("doc_id", "hash"), "pairs")
    shared = chunks.unionByName(pairs)
    ambiguous = keep(_ambiguous(docs, shared), "ambiguous")
    key, hashes = free_name(docs, "from_doc"), free_name(docs, "hashes")
    gone = (shared.where("doc_id <> kept_in").join(ambiguous, "hash", "left_anti")
            .groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("hash").alias(hashes)))
    at, names = docs.columns.index("text"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            left = [None if text is None else without(text, set(gone or ())) for text, gone in
                    zip(part.column(at).cast(pa.binary()).to_pylist(), part.column(len(names)).to_pylist())]
            columns = part.columns[:len(names)]
            columns[at] = pa.array(left, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    # Joined in the same way at every size: what goes grows with the corpus, so it is never broadcast.
    return (docs.join(gone.hint("merge"), docs["doc_id"] == gone[key], "left").drop(key)
            .mapInArrow(cut, docs.schema))


def without(text: bytes, gone: set[int]) -> bytes:
    """``text`` without the chunks and line pairs with these hashes and the pairs that it repeats itself.

    A pair that overlaps its own first place, as in three equal lines, is no repeat.  Blank lines
    go with the piece around them, and all do if no other line is left.
    """
    lines, first, drop = text.split(b"\n"), {}, set()
    for i, j, chunk in line_chunks(lines) if gone else ():
        if piece_hash(chunk) in gone:
            drop.update(range(i, j + 1))
    for k, (i, j, pair) in enumerate(line_pairs(lines)):
        if k - first.setdefault(pair, k) > 1 or gone and piece_hash(pair) in gone:
            drop.update(range(i, j + 1))
    if not drop:
        return text
    left = [line for i, line in enumerate(lines) if i not in drop]
    return b"\n".join(left) if any(map(bytes.strip, left)) else b""


def piece_hash(piece: bytes) -> int:
    """XXH64 of a chunk or line pair as a signed long."""
    value = xxhash.xxh64_intdigest(piece)
    return value - (1 << 64) if value >> 63 else value
