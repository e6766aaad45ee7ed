"""Repeated and nearly repeated paragraphs across documents, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buckets import bucket_links
from .components import components
from .quality_rules import POWERS, SPREAD, split_words
from .shared import keep, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.98
HASHES = 16
REACH = 10
PASSAGE_WORDS = 51
WINDOW_WORDS = 15
#: The low bits of a bucket hold the number of shingles, up to this one.
MOST_SIZE = (1 << 12) - 1


def tune_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band, thus the fewest false candidates, with which pairs at
    this similarity still share a band with probability ``recall``, and as many such bands as there
    are hashes for."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - similarity ** rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def line_starts(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first words of the lines of a text."""
    line = np.cumsum(chars == 10)[starts]
    return np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else starts


def paragraph_bounds(chars: np.ndarray, starts: np.ndarray, hashes: np.ndarray, reach: int = REACH) -> np.ndarray:
    """The first words of the parts into which the lines of a text are cut.

    A part starts at each line with a word, and within a line at each word whose hash is the
    least among the ``reach`` words on either side of it, all of them in the line.  A passage copied
    into the middle of another line is thus cut at the same words there.
    """
    if not len(starts):
        return starts
    line = np.cumsum(chars == 10)[starts]
    new_line = np.concatenate([[True], line[1:] != line[:-1]])
    keys = hashes * SPREAD
    least = np.ones(len(keys), bool)
    least[:reach] = least[-reach:] = False
    for k in range(1, reach + 1):
        together = line[k:] == line[:-k]
        least[k:] &= together & (keys[k:] < keys[:-k])
        least[:-k] &= together & (keys[:-k] <= keys[k:])
    return np.flatnonzero(new_line | least)


def text_paragraphs(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, and first word, end word and hash of each paragraph with at least
    ``least_words`` words: each whole line, and the parts of lines that are cut."""
    words = split_words(text)
    n = len(words.hashes)
    parts, lines = paragraph_bounds(words.chars, words.starts, words.hashes), line_starts(words.chars, words.starts)
    ranges = [(first.astype(np.int64) << 32) + np.append(first[1:], n)[:len(first)] for first in (parts, lines)]
    ranges = np.unique(np.concatenate(ranges))
    first, end = ranges >> 32, ranges & 0xFFFFFFFF
    long = end - first >= least_words
    first, end = first[long], end[long]
    return words.hashes, first, end, range_hashes(words.hashes, first, end)


def range_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for the words of each range."""
    if not len(first):
        return np.zeros(0, np.uint64)
    sizes = end - first
    begin = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    longest = int(sizes.max())
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, POWERS[0]))
    total = np.add.reduceat(hashes[place + np.repeat(first, sizes)] * powers[place], begin)
    return (total ^ total >> np.uint64(32)) * SPREAD


def windows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of runs of ``WINDOW_WORDS`` words, so chosen that any two texts with
    ``PASSAGE_WORDS`` words in a row in common have such a run in common.

    Of each few words in a row, a run starts at the one with the least hash.  The few are as many as
    there are places for a run in the passage, so one of its runs is chosen whatever stands around.
    """
    places = PASSAGE_WORDS - WINDOW_WORDS + 1
    if len(hashes) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = np.lib.stride_tricks.sliding_window_view((hashes * SPREAD)[:len(hashes) - WINDOW_WORDS + 1], places)
    first = np.unique(keys.argmin(axis=1) + np.arange(len(keys)))
    # Hashes of their own: a run is compared with other runs only, never with the paragraph around it.
    return first, range_hashes(hashes, first, first + WINDOW_WORDS) * SPREAD + np.uint64(1)


def shingle_hashes(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    n = len(hashes) - size + 1
    runs = sum((hashes[k:k + n] * POWERS[k] for k in range(size)), np.zeros(max(n, 0), np.uint64))
    return (runs ^ runs >> np.uint64(31)) * SPREAD


def _bands(shingles: np.ndarray, first: np.ndarray, end: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys of each paragraph: from the least of its shingles' hashes under each hash function."""
    bounds = np.column_stack([first, end - SHINGLE_WORDS + 1]).reshape(-1)
    padded = np.append(shingles, np.uint64(0))
    keys = np.zeros((bands, len(first)), np.uint64)
    for k in range(bands * rows):
        mixed = (padded ^ POWERS[k + 10]) * POWERS[k + 40]
        mixed ^= mixed >> np.uint64(32)
        keys[k // rows] = keys[k // rows] * POWERS[5] + np.minimum.reduceat(mixed, bounds)[::2] + np.uint64(k)
    return (keys ^ keys >> np.uint64(30)) * SPREAD


def distinct_shingles(shingles: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many different shingles each paragraph has."""
    last = end - SHINGLE_WORDS + 1
    order = np.argsort(shingles, kind="stable")
    again = shingles[order[1:]] == shingles[order[:-1]]
    if not again.any():
        return last - first
    before = np.full(len(shingles), -1)
    before[order[1:][again]] = order[:-1][again]
    return np.array([np.count_nonzero(before[a:b] < a) for a, b in zip(first.tolist(), last.tolist())], np.int64)


def jaccard_from(similarity: float):
    """The test of ``bucket_links`` for paragraphs: exact Jaccard of their shingle sets."""
    def similar(items: list[bytes]):
        sets = [np.unique(np.frombuffer(item, np.uint64)) for item in items]
        sizes = np.array([len(s) for s in sets])

        def near(i: int, others: np.ndarray) -> np.ndarray:
            ends = np.cumsum(sizes[others])
            hit = np.isin(np.concatenate([sets[j] for j in others.tolist()]), sets[i])
            both = np.add.reduceat(hit.astype(np.int64), ends - sizes[others])
            return both >= similarity * (sizes[others] + sizes[i] - both)

        return near

    return similar


def repeated_paragraphs(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of equal and similar paragraphs that occur more than once.

    Paragraphs are whole lines, the parts into which long lines are cut, and runs of 15 words, of
    which any two texts that share over 50 words in a row have one in common.  They can overlap: a
    line may be repeated as a whole, and a part of it elsewhere too.

    ``docs`` needs doc_id and text.  Returns one row for each such paragraph: doc_id, first_word and
    end_word (its words are those from first_word up to end_word), cluster_id (the smallest doc_id
    in its group) and removed (false for the one paragraph of the group to keep, the first in the
    document with the smallest doc_id, and for those that overlap it).  Paragraphs of fewer than five
    words have no shingle and are grouped with equal ones only.  Null texts and rows without a doc_id
    are ignored; repeated rows repeat each other.

    Lines and their parts that share a band are linked if the exact Jaccard similarity of their
    five-word shingles is at least ``similarity``, and linked ones form a group.  Paragraphs move with
    their shingles only if a different one of their bucket is near enough in size to be similar, which
    a line and its own parts rarely are.  A line that is similar only to its own part is no repeat.
    """
    bands, rows = tune_bands(similarity)
    texts = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, found = part.column("doc_id").to_pylist(), []
            for text in part.column("text").to_pylist():
                words, first, end, key = text_paragraphs(text, 1)
                start, run_key = windows(words)
                found.append((np.append(first, start), np.append(end, start + WINDOW_WORDS), np.append(key, run_key).view(np.int64)))
            first, end, key = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(ids, np.int64), [len(f[0]) for f in found])), pa.array(first.astype(np.int32)),
                 pa.array(end.astype(np.int32)), pa.array(key)], ["doc_id", "first_word", "end_word", "paragraph"])

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys, ids = [], []
            for text in part.column("text").to_pylist():
                words, first, end, key = text_paragraphs(text, SHINGLE_WORDS)
                if len(first):
                    shingles = shingle_hashes(words)
                    size = np.minimum(distinct_shingles(shingles, first, end), MOST_SIZE).astype(np.uint64)
                    keys.append(_bands(shingles, first, end, bands, rows) & ~np.uint64(MOST_SIZE) | size)
                    ids.append(key)
            if keys:
                key = np.concatenate(ids)
                _, once = np.unique(key, return_index=True)
                table = np.concatenate(keys, axis=1)[:, once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table.reshape(-1).view(np.int64)), pa.array(np.tile(key[once], bands).view(np.int64))],
                    ["bucket", "id"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, items = [], []
            for text, wanted in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist()):
                words, first, end, key = text_paragraphs(text, SHINGLE_WORDS)
                runs, wanted = shingle_hashes(words), set(wanted)
                for a, b, k in zip(first.tolist(), end.tolist(), key.view(np.int64).tolist()):
                    if k in wanted:
                        wanted.discard(k)
                        ids.append(k)
                        items.append(runs[a:b - SHINGLE_WORDS + 1].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(items, pa.binary())], ["id", "item"])

    near = (texts.mapInArrow(band, "bucket long, id long")
            .repartition(F.shiftright("bucket", MOST_SIZE.bit_length())).sortWithinPartitions("bucket", "id")
            .mapInArrow(lambda batches: near_in_size(batches, similarity), "bucket long, id long"))
    near = keep(_different_buckets(keep(near, "buckets")), "candidates")

    found = keep(texts.mapInArrow(find, "doc_id long, first_word int, end_word int, paragraph long"), "paragraphs")
    # Paragraphs that occur once and resemble no other are left out before anything else moves.
    known = found.groupBy("paragraph").agg(F.min("doc_id").alias("least"), (F.count(F.lit(1)) > 1).alias("again"))
    ids = near.select(F.col("id").alias("paragraph"), F.lit(True).alias("near")).distinct()
    known = keep(known.join(ids, "paragraph", "left").where("again OR near"), "known")
    wanted = known.where("near").groupBy(F.col("least").alias("doc_id")).agg(F.collect_list("paragraph").alias("wanted"))
    items = texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(fetch, "id long, item binary").dropDuplicates(["id"])
    linked = components(bucket_links(near.join(items, "id").select("bucket", "id", "item"), jaccard_from(similarity)))
    # The smallest of each group too, so that paragraphs without a repeat can be left out here.
    linked = linked.unionByName(linked.select(F.col("component").alias("node"), "component")).distinct()
    groups = (known.join(linked, known.paragraph == linked.node, "left").where("again OR component IS NOT NULL")
              .select("paragraph", "again", F.coalesce("component", "paragraph").alias("component")))

    # Joined in the same way at every size; both joins start from files, so a hot group can be split.
    named = keep(found.join(keep(groups, "groups").hint("merge"), "paragraph").drop("paragraph"), "named")
    kept = F.min(F.struct("doc_id", "first_word", (-F.col("end_word")).alias("back"))).alias("kept")
    clusters = (named.groupBy("component")
                .agg(kept, F.max("doc_id").alias("most"), F.max("again").alias("again"),
                     F.max("first_word").alias("start"), F.min("end_word").alias("stop"))
                .where("again OR most > kept.doc_id OR start >= stop")
                .select("component", F.col("kept.doc_id").alias("cluster_id"), (-F.col("kept.back")).alias("kept_end")))
    return (named.join(keep(clusters, "clusters").hint("merge"), "component")
            .select("doc_id", "first_word", "end_word", "cluster_id",
                    ((F.col("doc_id") != F.col("cluster_id")) | (F.col("first_word") >= F.col("kept_end"))).alias("removed")))


def _different_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id) with one bucket of those that hold the same ids, as near copies share
    several bands and need to be compared only once."""
    ids = (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    once = members.groupBy("bucket").agg(*ids).groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    return members.join(once, "bucket").select("bucket", "id")


def near_in_size(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket and id, one for each id with a neighbour that may be similar to it.

    Sets can be that similar only if the smaller has at least this share of the larger one's size.
    The ids of a bucket come in order of size, so where two neighbours lie further apart the bucket
    is divided: nothing before is similar to anything behind.  Sizes from MOST_SIZE on count as equal.
    """
    bits = MOST_SIZE.bit_length()
    bucket = ids = np.zeros(0, np.int64)
    run, linked = np.int64(0), False  # of the last row so far, which waits for the one after it
    for batch in batches:
        bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
        ids = np.concatenate([ids, batch.column(1).to_numpy()])
        if not len(ids):
            continue
        new = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1])])
        bucket, ids = bucket[new], ids[new]
        size = bucket & MOST_SIZE
        near = (bucket[1:] >> bits == bucket[:-1] >> bits) & (size[:-1] >= similarity * size[1:] - 1e-6)
        before = np.concatenate([[linked], near])
        start = np.maximum.accumulate(np.where(np.concatenate([[False], ~near]), np.arange(len(ids)), 0))
        runs = np.where((start == 0) & linked, run, bucket[start])
        out = before[:-1] | near
        yield pa.RecordBatch.from_arrays([pa.array(runs[:-1][out]), pa.array(ids[:-1][out])], ["bucket", "id"])
        bucket, ids, run, linked = bucket[-1:], ids[-1:], runs[-1], bool(before[-1])
    if linked:
        yield pa.RecordBatch.from_arrays([pa.array([int(run)], pa.int64()), pa.array(ids)], ["bucket", "id"])
