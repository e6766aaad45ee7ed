"""How far the sources of each language lie apart in the words they use."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import keep, text_slices

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SOURCES_IN_BLOCK = 64
TERMS_IN_BLOCK = 4096
HELD_TERMS = 300_000
PIECE = 4_000_000

#: Letters in lower case and everything beyond ASCII stay, other bytes separate terms.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"
CELL = "lang string, source string, other string, term_block int, place int, value long"


def term_pieces(text: bytes, most: int = PIECE) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, those of a very long one in several lists."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + most)
        yield text[start:end if end >= 0 else len(text)].split()
        start = end if end >= 0 else len(text)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each (lang, source), and documents with it; a null term, with
    zeros, for each (lang, source)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(*group, None, 0, 0) for group in groups]
            rows += [(*group, term, n, docs[term]) for group, (found, docs) in groups.items() for term, n in found.items()]
            columns = list(zip(*rows)) or [()] * 5
            groups.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.binary()).cast(pa.string()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

        for part in text_slices(batches):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(),
                                          part.column("text").cast(pa.binary()).to_pylist()):
                found, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                own: set[bytes] = set()
                for terms in term_pieces(text):
                    found.update(terms)
                    own.update(terms)
                docs.update(own)
            if sum(len(found) for found, _ in groups.values()) > HELD_TERMS:
                yield flush()
        yield flush()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (texts.mapInArrow(run, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (counts + 2) / (total + 2 * terms)), by long division in steps of 1000, which
    stays exact in 64 bits up to totals of 9 * 10**15."""
    bottom, rest, quotient = total + 2 * terms, counts + 2, 0
    for _ in range(3):
        quotient, rest = quotient * 1000 + rest * 1000 // bottom, rest * 1000 % bottom
    return quotient + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_cell(key: tuple, cell: pa.Table) -> pa.Table:
    """The part that one block of terms has in the divergences between two blocks of sources.

    ``cell`` holds the counts of both blocks and of the language as a whole.  If both blocks are the same,
    each source's top terms against the language come too, with their places in the block of terms.
    """
    lang, first, second, block = (k.as_py() for k in key)
    rows = sorted(zip(*(cell.column(c).to_pylist() for c in ("whole", "source_block", "source", "total", "terms")), range(len(cell))))
    order = [r[-1] for r in rows]
    places, counts = ([cell.column(c)[i].values.to_numpy() for i in order] for c in ("places", "counts"))
    dense = np.zeros((len(rows), len(places[-1])), np.int64)  # the language is last and has every term
    for row, at, n in zip(dense, places, counts):
        row[at] = n
    names, side = [r[2] for r in rows[:-1]], np.array([r[1] for r in rows[:-1]])
    p = shares(dense, np.array([[r[3]] for r in rows], np.int64), rows[-1][4]) if dense.size else dense
    out: list[tuple] = []
    for i in np.flatnonzero(side == first):
        others = np.arange(i + 1, len(names)) if first == second else np.flatnonzero(side == second)
        values = distances(p[i], p[others]).sum(axis=1)
        out += [(names[i], names[j], None, value) for j, value in zip(others, values.tolist())]
        if first == second:
            above = np.flatnonzero((dense[i] > 0) & (p[i] > p[-1]))
            values = distances(p[i, above], p[-1, above])
            top = np.lexsort((above, -values))[:TOP_TERMS]
            out += [(names[i], None, place, value) for place, value in zip(above[top].tolist(), values[top].tolist())]
    source, other, place, value = zip(*out) if out else ((),) * 4
    return pa.table([pa.array([lang] * len(out), pa.string()), pa.array(source, pa.string()), pa.array(other, pa.string()),
                     pa.array([block] * len(out), pa.int32()), pa.array(place, pa.int32()), pa.array(value, pa.int64())],
                    ["lang", "source", "other", "term_block", "place", "value"])


def source_divergence(docs: DataFrame, sources_in_block: int = SOURCES_IN_BLOCK, terms_in_block: int = TERMS_IN_BLOCK) -> DataFrame:
    """Distance between every two sources of a language, and the terms that mark each source.

    ``docs`` needs text, lang and source, where null counts as empty text.  Terms are runs of letters
    and non-ASCII characters, A-Z in lower case; those in fewer than ten documents of their language are
    ignored.  A term's share p is smoothed by two occurrences, in whole billionths, and the distance
    between two sources is the sum of (p - q)^2 / (p + q), floored for each term.

    Returns lang, source, part, item, value and rank: for part 'pair' every other source of the language,
    the farthest first; for part 'term' up to ten terms that the source uses more than its language, the
    strongest first.  Ties are ordered by item.  Repeated rows count as often as they occur, an empty table
    gives no rows, and a language without a term has distances of 0.

    The work is a cube: each task compares two blocks of sources on one block of terms, so neither a large
    source nor a large vocabulary has to fit one task, and the parts are summed up over the blocks of terms.
    """
    counts = keep(term_counts(docs), "term-counts")
    known = (counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    known = keep(known, "known-terms")
    term_blocks = max(1, -(-known.count() // terms_in_block))
    block = known.withColumn("term_block", F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int"))
    terms = keep(block.withColumn("place", F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1),
                 "placed-terms")

    sources = counts.where("term IS NULL").select("lang", "source", F.lit(False).alias("whole"))
    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    source_blocks = max(1, -(-most // sources_in_block))
    group = ["lang", "whole", "source"]
    entries = (counts.join(terms.select("lang", "term", "term_block", "place"), ["lang", "term"])
               .select("lang", F.lit(False).alias("whole"), "source", "term_block", "place", "n")
               .union(terms.select("lang", F.lit(True), F.lit(""), "term_block", "place", "n")))
    slices = keep(entries.groupBy(*group, "term_block").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("entries"),
                                                            F.sum("n").alias("n")), "slices")
    totals = slices.groupBy(*group).agg(F.sum("n").alias("total"), F.sum(F.size("entries")).alias("terms"))
    languages = sources.select("lang", F.lit(True).alias("whole"), F.lit("").alias("source")).distinct()
    everywhere = (sources.select(*group).union(languages).join(totals, group, "left")
                  .withColumn("term_block", F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1))))
                  .join(slices.drop("n"), [*group, "term_block"], "left")
                  .withColumn("source_block", F.pmod(F.xxhash64("source"), F.lit(source_blocks)).cast("int")))
    # A slice goes to the cells of its block with every other one, the language's own slice to all cells.
    last = F.lit(source_blocks - 1)
    dealt = (everywhere.withColumn("a", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("b", F.explode(F.when(F.col("whole"), F.sequence("a", last)).otherwise(F.array("source_block")))))
    nothing = F.array().cast("array<long>")
    cells = dealt.select(
        "lang", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"), "term_block", "whole", "source_block",
        "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "terms")],
        F.coalesce(F.col("entries.place").cast("array<long>"), nothing).alias("places"), F.coalesce("entries.n", nothing).alias("counts"))
    parts = keep(cells.groupBy("lang", "first", "second", "term_block").applyInArrow(compare_cell, CELL), "cells")

    pairs = parts.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    marks = parts.where("other IS NULL").join(terms, ["lang", "term_block", "place"])
    items = (pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
             .union(pairs.select("lang", "other", F.lit("pair"), "source", "value"))
             .union(marks.select("lang", "source", F.lit("term"), "term", "value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
