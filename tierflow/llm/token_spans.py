"""Token counts of the sections of a document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import text_slices
from .tokens import read_definition, word_tokens

Sections = Callable[[str], list[tuple[int, int]]]


def line_sections(text: str) -> list[tuple[int, int]]:
    """Lines with a word as sections [start, end), in code points.  A section runs up to the next
    one, so it holds the line breaks and blank lines after it; the first one starts at 0.  A text
    without words is one section."""
    starts, at = [], 0
    for line in text.split("\n"):
        if line.strip():
            starts.append(at)
        at += len(line) + 1
    starts[:1] = [0]
    return list(zip(starts, [*starts[1:], len(text)]))


def section_tokens(docs: DataFrame, tokenizer: str, sections: Sections = line_sections,
                   rule: str = "first") -> DataFrame:
    """How many tokens of its document each section takes.

    ``docs`` needs doc_id and text; ``sections`` gives the sections of a text in order, without
    overlaps.  Returns doc_id, section (from 0), start, end (code points), n_tokens.  Each document
    is encoded once as a whole, so the counts are those of training on it, and every token goes to
    one section: with rule "first" to that of its first character, with "most" to that of most of
    its characters, the earlier one on a tie.  Tokens outside all sections are counted in a section
    -1, which is left out if there are none.  A null or empty text has one section of no tokens;
    each repeated row gets its own rows.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    definition = read_definition(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(definition)
        for part in text_slices(batches):
            out: list[np.ndarray] = []
            ids: list[int | None] = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                rows = attribute(encoder.token_starts(text or ""), len(text or ""), sections(text or ""), rule)
                out.append(rows)
                ids += [doc_id] * len(rows)
            table = np.concatenate(out) if out else np.zeros((0, 4), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, table.T.copy())],
                                             ["doc_id", "section", "start", "end", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, section long, start long, end long, n_tokens long"))


def attribute(tokens: np.ndarray, length: int, sections: list[tuple[int, int]], rule: str) -> np.ndarray:
    """Rows (section, start, end, tokens): the token spans, which start at ``tokens`` and reach up
    to the next start, joined with the sections by their positions."""
    spans = np.array(sections, np.int64).reshape(-1, 2)
    ends = np.maximum(np.append(tokens[1:], length), tokens + 1) if len(tokens) else tokens
    owner = np.searchsorted(spans[:, 0], tokens, "right") - 1
    if rule == "most":
        first = owner
        reach = np.searchsorted(spans[:, 0], ends, "left") - 1 - first
        for k in range(1, int(reach.max(initial=0)) + 1):
            later = np.minimum(first + k, len(spans) - 1)
            owner = np.where(_shared(spans, later, tokens, ends) > _shared(spans, owner, tokens, ends), later, owner)
        inside = _shared(spans, owner, tokens, ends) > 0
    else:
        inside = _shared(spans, owner, tokens, tokens + 1) > 0
    counts = np.bincount(owner[inside], minlength=len(spans))
    rows = np.column_stack([np.arange(len(spans)), spans, counts])
    outside = len(tokens) - int(inside.sum())
    return np.concatenate([rows, [[-1, 0, length, outside]]]) if outside else rows


def _shared(spans: np.ndarray, section: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters that each token has in common with this section."""
    if not len(spans):
        return np.zeros(len(section), np.int64)
    return np.where(section < 0, 0, np.minimum(spans[section, 1], ends) - np.maximum(spans[section, 0], starts))
