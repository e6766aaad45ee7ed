"""Quality rules for documents: fixed text statistics and a trained n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import text_slices

SIDE = 2048  # hashed features of each kind: characters and words
SAMPLE_ROWS = 3000
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_FROM = 0.5

SYMBOLS = np.zeros(128, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
SPREAD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(256, np.uint64(0xD6E8FEB86659FD93)))


@dataclass(frozen=True)
class Words:
    """A text as code points, with the first characters and the 64-bit hashes of its words."""
    chars: np.ndarray
    word_chars: int
    starts: np.ndarray
    hashes: np.ndarray


def split_words(text: str) -> Words:
    """Words are runs of characters other than space, tab, line feed and the like (9 to 13)."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inside = (chars != 32) & ((chars < 9) | (chars > 13))
    first = inside & ~np.concatenate([[False], inside[:-1]])
    starts, at = np.flatnonzero(first), np.arange(len(chars))
    if not len(starts):
        return Words(chars, 0, starts, np.zeros(0, np.uint64))
    place = at - np.maximum.accumulate(np.where(first, at, 0))
    powers = POWERS if place.max() < len(POWERS) else np.cumprod(np.full(place.max() + 1, POWERS[0]))
    mixed = np.where(inside, (chars + SPREAD) * SPREAD, np.uint64(0))
    hashes = np.add.reduceat((mixed ^ (mixed >> np.uint64(29))) * powers[place], starts)
    return Words(chars, int(inside.sum()), starts, hashes ^ (hashes >> np.uint64(31)))


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words in runs of ``window`` words that occur at least twice in the text, first ones included."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    runs = sum((hashes[k:k + n] * POWERS[k] for k in range(window)), np.zeros(n, np.uint64))
    in_order = np.sort(runs)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    hit = np.flatnonzero(np.isin(runs, twice))
    change[hit] += 1
    change[hit + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def features(words: Words) -> np.ndarray:
    """Hashed counts of character pairs and triples and of words and word pairs, as square roots
    scaled to length one for each of the two kinds."""
    c, h = words.chars.astype(np.uint32), words.hashes
    bits = np.uint32(32 - (SIDE - 1).bit_length())
    pairs = (c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    triples = (pairs[:-1] + c[2:] * np.uint32(0x27D4EB2F)) * np.uint32(0x165667B1)
    chars = np.bincount(pairs >> bits, minlength=SIDE) + np.bincount(triples >> bits, minlength=SIDE)
    wide = np.uint64(64 - (SIDE - 1).bit_length())
    grams = np.concatenate([h * SPREAD, (h[:-1] * POWERS[1] + h[1:]) * SPREAD]) >> wide
    both = np.concatenate([chars, np.bincount(grams.astype(np.int64), minlength=SIDE)])
    root = np.sqrt(both, dtype=np.float32).reshape(2, SIDE)
    return (root / np.maximum(np.linalg.norm(root, axis=1, keepdims=True), 1)).reshape(-1)


@dataclass(frozen=True)
class Classifier:
    """Logistic regression over ``features``; scale and shift turn its score into the calibrated
    log-odds that a document is good."""
    weights: np.ndarray
    scale: float
    shift: float

    def log_odds(self, words: Words) -> float:
        return float(features(words) @ self.weights) * self.scale + self.shift


def _fit(x: np.ndarray, y: np.ndarray, share: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression without intercept, by accelerated gradient steps."""
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (0.25 * float((share[:, None] * x * x).sum()) + ridge)
    for k in range(steps):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        new = ahead - rate * (x.T @ (share * (p - y)) + ridge * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def train(x: np.ndarray, good: np.ndarray, good_share: float, ridge: float = 1e-4) -> Classifier:
    """Fit on two thirds of the rows and calibrate on the others.

    ``good_share`` is the share of good rows among all labelled ones: it sets the weight of both
    classes in the calibration, so that probabilities hold for the corpus and not for the sample.
    """
    held_out = np.arange(len(x)) % 3 == 2
    y = good.astype(float)

    def shares(rows: np.ndarray, of_good: float) -> np.ndarray:
        part = np.where(good, of_good / max(1, (rows & good).sum()), (1 - of_good) / max(1, (rows & ~good).sum()))
        return part[rows]

    weights = _fit(x[~held_out].astype(np.float64), y[~held_out], shares(~held_out, 0.5), ridge, 400)
    score = x[held_out] @ weights
    line = np.column_stack([score, np.ones(len(score))])
    a = np.zeros(2)
    share = shares(held_out, good_share)
    for _ in range(30):  # Newton's method, with a small ridge for classes that a line separates
        p = 1 / (1 + np.exp(-(line @ a)))
        slope = line.T @ (share * (p - y[held_out])) + 1e-4 * a
        curve = (line * (share * p * (1 - p))[:, None]).T @ line + 1e-4 * np.eye(2)
        a = a - np.linalg.solve(curve, slope)
    return Classifier(weights.astype(np.float32), float(a[0]), float(a[1]))


def _texts(docs: DataFrame, *more) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def train_on(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier | None:
    """A classifier for ``docs``, trained on ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``sample_rows`` labelled documents are used, half of each class if there are enough,
    chosen by a hash of their doc_id.  Returns None unless both classes have at least six.  Rows
    with a null doc_id or another quality are ignored.
    """
    rated = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "quality")
    counts = {r["quality"]: r["count"] for r in rated.groupBy("quality").count().collect()}
    sides = [rated.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
             for q in (0, 1)]
    chosen = sides[0].union(sides[1])  # at most sample_rows small rows, so it can be broadcast

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [features(split_words(t or "")).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "x"])

    rows = (_texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int"))
            .mapInArrow(run, "doc_id long, quality int, x binary").collect())
    rows.sort(key=lambda r: (hash(r["doc_id"] * 2654435761 % 2**32), r["quality"]))
    good = np.array([r["quality"] == 1 for r in rows], bool)
    if min(good.sum(), (~good).sum()) < 6:
        return None
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows])
    return train(x, good, counts[1] / (counts[0] + counts[1]))


RULED = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
        "base_failed boolean, kept boolean, quality double"


def _rule(text: str, model: Classifier | None, keep_from: float) -> tuple:
    words = split_words(text)
    n, repeated = len(words.hashes), repeated_words(words.hashes)
    plain = words.chars[words.chars < 128]
    failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
    good = None if model is None else float(1 / (1 + np.exp(-model.log_odds(words))))
    return (n, words.word_chars, int(SYMBOLS[plain].sum()), repeated_lines(text), repeated, failed,
            not failed and (good is None or good >= keep_from), good)


def apply_rules(docs: DataFrame, model: Classifier | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """The statistics of every document, whether it fails the fixed rules, and the verdict.

    ``docs`` needs doc_id and text.  A document fails with fewer than 20 words or with over 30 % of
    its words in repeated runs of eight.  Otherwise it is kept if the probability that it is good
    (column quality) is at least ``keep_from``; without a model every such document is kept.  A
    null text counts as empty and fails.  Each repeated row gets a row of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [_rule(t or "", model, keep_from) for t in part.column("text").to_pylist()]
            names = [c.split()[0] for c in RULED.split(", ")]
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names)

    return _texts(docs).mapInArrow(run, RULED)


def keep_good(docs: DataFrame, model: Classifier | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` without the documents that ``apply_rules`` rejects, null and empty texts among them; all
    columns and repeated rows stay, an empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array([_rule(t or "", model, keep_from)[-2] for t in part.column("text").to_pylist()],
                                       pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
