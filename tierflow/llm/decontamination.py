"""Search for benchmark items in training documents: BM25 with block-max WAND, then overlap."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import text_slices

WORD = re.compile(r"\w+")
PART_WORDS = 32
SHINGLE_WORDS = 5
OVERLAP = 0.8
SCORE = 0.6
BLOCK_PARTS = 8
#: The most that the common terms of any part may weigh together.
COMMON = 0.35
#: Sums kept at a time while a document is searched.
SUMS = 2_000_000
#: Bytes of item texts searched for in one pass over the documents.
INDEX_BYTES = 16_000_000
K1, B = 1.2, 0.75


def item_words(text: str | None) -> tuple[list[str], list[str]]:
    """The words of an item's question and answer.  The answer is what follows the last line break,
    or else the last sentence; an item of one sentence is all question."""
    text = (text or "").strip()
    cut = text.rfind("\n") + 1 or max((m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)", text)), default=len(text))
    return WORD.findall(text[:cut].lower()), WORD.findall(text[cut:].lower())


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """Runs of ``size`` words; fewer words form one run, none form none."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class Index:
    """An inverted index of the items' parts of at most 32 words, in blocks of parts.

    A posting's weight is the term's share of the BM25 score that the part gives itself, so a
    passage with the whole part scores 1 and one threshold serves parts of every length.  Terms that
    most parts have count as common, as long as no part gets more than COMMON from them together.
    For the other terms the index has the highest weight in each block.
    """

    def __init__(self, items: list[tuple[int | None, list[str], list[str]]]):
        self.items = items
        self.terms: dict[str, int] = {}
        self.owner: list[int] = []  # the item of each part
        parts: list[Counter] = []
        for n, (_, question, answer) in enumerate(items):
            words = question + answer
            count = -(-len(words) // PART_WORDS)
            for k in range(count):
                parts.append(Counter(words[k * len(words) // count:(k + 1) * len(words) // count]))
                self.owner.append(n)
        found = Counter(term for part in parts for term in part)
        mean = sum(p.total() for p in parts) / max(1, len(parts))
        self.weights: list[dict[int, float]] = []  # of the terms of each part
        lists: list[list[int]] = []
        for at, part in enumerate(parts):
            scores = {t: np.log(1 + (len(parts) - found[t] + 0.5) / (found[t] + 0.5)) * c * (K1 + 1)
                      / (c + K1 * (1 - B + B * part.total() / mean)) for t, c in part.items()}
            own = sum(scores.values())
            self.weights.append({self.terms.setdefault(t, len(self.terms)): s / own for t, s in scores.items()})
            lists += [[] for _ in range(len(self.terms) - len(lists))]
            for term in self.weights[-1]:
                lists[term].append(at)
        common = [0.0] * len(parts)
        blocks, most, ends = [], [], [0]
        for term in sorted(range(len(lists)), key=lambda t: -len(lists[t])):
            if all(common[p] + self.weights[p][term] <= COMMON for p in lists[term]):
                for p in lists[term]:
                    common[p] += self.weights[p][term]
                lists[term] = []
        for term, own in enumerate(lists):
            highest: dict[int, float] = {}
            for p in own:
                highest[p // BLOCK_PARTS] = max(self.weights[p][term], highest.get(p // BLOCK_PARTS, 0.0))
            blocks += highest
            most += highest.values()
            ends.append(len(blocks))
        self.blocks, self.most = np.array(blocks, np.int64), np.array(most, float)
        self.first = np.array([*ends[:-1], len(blocks)], np.int64)  # the last one: words that no part has
        self.counts = np.array([*np.diff(ends), 0], np.int64)
        self.n_blocks = -(-len(parts) // BLOCK_PARTS)

    def search(self, ids: np.ndarray, least: float) -> set[int]:
        """Items with a part that scores at least ``least`` for one of the passages of a document.

        ``ids`` has the term of each word, or -1.  A passage begins every 32 words and has 64.  For
        all passages at once the highest weights of its less common terms are added up by block.
        Blocks that can't reach the threshold, even with all that common terms may add, are passed
        over; the parts of the others are scored in full.
        """
        hits: set[int] = set()
        halves = max(1, -(-len(ids) // PART_WORDS) - 1)
        step = max(1, SUMS // max(1, self.n_blocks))
        for low in range(0, halves, step):
            high = min(low + step, halves) + 1
            terms = ids[low * PART_WORDS:high * PART_WORDS]
            counts = self.counts[terms]
            total = int(counts.sum())
            if not total:
                continue
            flat = np.arange(total) + np.repeat(self.first[terms] - np.cumsum(counts) + counts, counts)
            half = np.repeat(np.arange(len(terms)) // PART_WORDS, counts)
            sums = np.bincount(half * self.n_blocks + self.blocks[flat], self.most[flat], (high - low) * self.n_blocks)
            sums = sums.reshape(-1, self.n_blocks)
            for passage, block in np.argwhere(sums[:-1] + sums[1:] >= least - COMMON - 1e-9).tolist():
                have = set(terms[passage * PART_WORDS:(passage + 2) * PART_WORDS].tolist())
                for part in range(block * BLOCK_PARTS, min((block + 1) * BLOCK_PARTS, len(self.owner))):
                    weights = self.weights[part]
                    if self.owner[part] not in hits and sum(map(weights.__getitem__, have & weights.keys())) >= least - 1e-9:
                        hits.add(self.owner[part])
        return hits

    def matches(self, text: str, overlap: float, score: float) -> list[tuple[int, float, float]]:
        """(item_id, question overlap, answer overlap) of the items that ``text`` holds."""
        words = WORD.findall(text.lower())
        found = self.search(np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words)), score)
        return self._verify(words, found, overlap) if found else []

    def _verify(self, words: list[str], found: set[int], overlap: float) -> list[tuple[int, float, float]]:
        have = shingles(words)
        out = []
        for n in sorted(found):
            item_id, question, answer = self.items[n]
            whole, size = shingles(question + answer), len(question) + len(answer)
            if len(whole & (have if size >= SHINGLE_WORDS else shingles(words, size))) >= overlap * len(whole):
                out.append((item_id, _held(question, have, words), _held(answer, have, words)))
        return out


def _held(part: list[str], have: set, words: list[str]) -> float:
    """The share of a question's or answer's shingles that the document has; a part too short for
    one counts by its words."""
    if len(part) < SHINGLE_WORDS:
        return len(set(part) & set(words)) / len(set(part)) if part else 1.0
    want = shingles(part)
    return len(want & have) / len(want)


def build_indexes(benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> Iterator[Index]:
    """Indexes over all items of ``benchmark`` (item_id, text), each of about ``index_bytes`` bytes of them.

    Items without a word are left out, repeated rows count once.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
             .where("text IS NOT NULL").distinct())
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // index_bytes))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        split = [(r["item_id"], *item_words(r["text"])) for r in sorted(rows, key=lambda r: (str(r["item_id"]), r["text"]))]
        yield Index([s for s in split if s[1] or s[2]])


LEAKS = "doc_id long, item_id long, question_overlap double, answer_overlap double"


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP, score: float = SCORE,
               index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, question_overlap, answer_overlap.

    Every passage of 64 words, one each 32 words, is a query against the index of item parts.  All
    items with a part that reaches ``score`` of its own BM25 score are retrieved, without a limit
    on their number, and hold as leaked if the document has at least ``overlap`` of the five-word
    shingles of question and answer together; an item of fewer words must stand in the document word
    for word.  Both overlaps are returned.  Case and punctuation
    don't matter.  A null or empty text holds nothing, an empty benchmark gives no rows, a repeated
    document row gives its leaks again.

    The documents are read once for each ``index_bytes`` of items, in a scan without a shuffle.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for index in build_indexes(benchmark, index_bytes):
        part = texts.mapInArrow(_search(texts.sparkSession.sparkContext.broadcast(index), overlap, score), LEAKS)
        found = part if found is None else found.union(part)
    return found


def _search(index, overlap: float, score: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [(doc_id, *m) for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    for m in index.value.matches(text or "", overlap, score)]
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["doc_id", "item_id", "question_overlap", "answer_overlap"])

    return run


def drop_leaking(docs: DataFrame, benchmark: DataFrame, overlap: float = OVERLAP, score: float = SCORE,
                 index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, as ``find_leaks`` finds them; all
    columns stay, as do null and empty texts and repeated rows of clean documents."""
    for index in build_indexes(benchmark, index_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                clean = [not shared.value.matches(t or "", overlap, score) for t in part.column("text").to_pylist()]
                yield part.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
