"""Near-copy detection with SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buckets import bucket_links
from .components import components
from .shared import keep, text_slices

SEGMENTS = 8
BITS = 64
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set where over half of the shingles' XXH64 have
    it set.  Shingles are runs of words in lower case (A-Z only), repeats included; a text with
    fewer words is one shingle, one without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], seed) for s, e in
                          zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    # Eight bits at a time, one in each byte of a word: 255 of them add up without a carry.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    sums = np.array([((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
                     .view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64) for bit in range(8)])
    return int(np.packbits(sums.T.reshape(-1) * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = [fingerprint(t or b"", shingle_words, seed)
                      for t in part.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def budgets(max_bits: int, segments: int = SEGMENTS) -> list[int]:
    """Differing bits that a chain of 1, 2, ... consecutive segments may hold."""
    return [length * max_bits // segments for length in range(1, segments + 1)]


def bucket_masks(max_bits: int, segments: int = SEGMENTS) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree under at least one.

    Such fingerprints have a chain, from some segment on around the ring, in which every prefix
    stays within its budget.  Segments with a budget of zero must agree; of the further ones with
    a budget of one, all but one must.
    """
    width = BITS // segments
    allowed = budgets(max_bits, segments)
    same = sum(b == 0 for b in allowed)
    single = sum(b == 1 for b in allowed)
    masks = set()
    for start in range(segments):
        for spare in range(same, same + single) if single else [segments]:
            chain = [(start + k) % segments for k in range(same + single) if k != spare]
            masks.add(sum(((1 << width) - 1) << (s * width) for s in chain))
    return sorted(masks)


def within_bits(prints: np.ndarray, max_bits: int):
    """The test of ``bucket_links`` for fingerprints: some chain must keep to its budgets all
    along, and only then are the differing bits of the whole fingerprint counted."""
    allowed = np.array(budgets(max_bits))

    def near(i: int, others: np.ndarray) -> np.ndarray:
        differ = prints[others] ^ prints[i]
        parts = np.bitwise_count(differ.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int16)
        ring = np.concatenate([parts, parts], axis=1)
        chained = np.zeros(len(others), bool)
        for start in range(SEGMENTS):
            chained |= (np.cumsum(ring[:, start:start + SEGMENTS], axis=1) <= allowed).all(axis=1)
        chained[chained] = np.bitwise_count(differ[chained]) <= max_bits
        return chained

    return near


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs the columns doc_id and text; others are ignored.  Returns one row for each row
    of ``docs``: doc_id, fingerprint (long), component_id (the smallest doc_id that its fingerprint
    reaches).  A null, empty or blank text has fingerprint zero and is linked like any other.  A
    null doc_id keeps its row and counts for no component_id, which is null where all are null.

    Equal fingerprints collapse into one row before anything is compared, so a group of copies
    costs one row; links are sought among distinct fingerprints only.  No join is broadcast, as all
    tables grow with the documents.
    """
    prints = keep(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    keys = F.array(*(F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))
                     for n, mask in enumerate(bucket_masks(max_bits))))
    members = distinct.select(F.explode(keys).alias("bucket"), F.col("fingerprint").alias("id"),
                              F.col("fingerprint").alias("item"))
    links = bucket_links(members, lambda items: within_bits(np.array(items, np.int64).view(np.uint64), max_bits))
    linked = components(links)
    groups = (distinct.join(linked.hint("merge"), distinct.fingerprint == linked.node, "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    groups = keep(groups, "fingerprint-groups")
    first = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(first.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id.

    All columns stay.  Rows without a doc_id stay too, as nothing tells them apart; of repeated
    rows with the kept doc_id each one stays.
    """
    gone = (near_copies(docs, shingle_words, max_bits).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("gone")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
