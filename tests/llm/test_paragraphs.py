import random

import numpy as np
import pyarrow as pa

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import paragraphs as pg
from tierflow.llm.quality_rules import split_words


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_bands_reach_the_recall():
    bands, rows = pg.tune_bands()
    assert 1 - (1 - 0.8**rows) ** bands >= 0.98 and bands * rows <= 16
    assert 1 - (1 - 0.8 ** (rows + 1)) ** (16 // (rows + 1)) < 0.98
    assert bands == 16 // rows and (1 - 0.8**rows) ** bands < 0.0005


def plain_clusters(texts, similarity=0.8):
    """Groups of paragraphs by comparing all pairs: {(doc_id, first word, end word): smallest doc_id}.
    A line and its own parts alone are no group."""
    parts = {}
    for i, text in texts.items():
        _, first, end, _ = pg.text_paragraphs(text, 5)
        w = text.split()
        for a, b in zip(first.tolist(), end.tolist()):
            parts[i, a, b] = {tuple(w[k:k + 5]) for k in range(a, b - 4)}
    root = {p: p for p in parts}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for p in parts:
        for q in parts:
            if p < q and len(parts[p] & parts[q]) >= similarity * len(parts[p] | parts[q]):
                x, y = sorted((find(p), find(q)))
                root[y] = x
    groups = {}
    for p in parts:
        groups.setdefault(find(p), []).append(p)
    return {p: g[0] for g in groups.values()
            if any(p[0] != q[0] or p[2] <= q[1] for p in g for q in g) for p in g}


def test_clusters_match_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(12)]
    texts = {}
    for i in range(70):
        w = list(base[i % 12])
        if i % 3 == 0:
            w[rng.choice([0, 1, 58, 59])] = "edited"
        texts[i] = " ".join(words(rng, rng.randrange(30)) + w + words(rng, rng.randrange(30))) + "\n" + " ".join(words(rng, 20))
    found = pg.repeated_paragraphs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    want = plain_clusters(texts)
    got = {(r.doc_id, r.first_word, r.end_word): r.cluster_id for r in found}
    # Runs of a few words are repeated word for word.
    flat = {i: text.split() for i, text in texts.items()}
    runs = {p for p in got if p not in want}
    for i, a, b in runs:
        run = " ".join(flat[i][a:b])
        assert b - a == pg.WINDOW_WORDS and sum(f" {run} " in f" {' '.join(w)} " for w in flat.values()) > 1
        del got[i, a, b]
    missing = {p for p in want if p not in got}
    assert set(got) <= set(want) and len(missing) <= 0.03 * len(want)
    # A passage of 60 words has at least one whole paragraph inside with all but a small chance.
    assert len({r.doc_id for r in found}) >= 68
    kept = [(r.cluster_id, r.doc_id) for r in found if not r.removed]
    assert kept and all(a == b for a, b in kept)


def test_line_with_a_replaced_word_is_reported_whole(spark):
    rng = random.Random(6)
    texts = {}
    for k in range(40):
        line = words(rng, 60 + k)
        edited = line[:20 + k // 2] + ["replaced"] + line[21 + k // 2:]
        texts[2 * k] = " ".join(words(rng, 9)) + "\n" + " ".join(line)
        texts[2 * k + 1] = " ".join(edited) + "\n" + " ".join(words(rng, 30))
    found = pg.repeated_paragraphs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    whole = {(r.doc_id, r.cluster_id, r.removed) for r in found if r.end_word - r.first_word >= 60}
    assert len(whole & {(i, i - i % 2, i % 2 == 1) for i in texts}) >= 0.95 * len(texts)
    assert all(r.cluster_id == r.doc_id - r.doc_id % 2 for r in found)


def test_passages_of_51_words_inside_other_lines_are_all_found():
    rng = random.Random(7)
    for _ in range(500):
        passage = words(rng, 51)
        a, b = (split_words(" ".join(words(rng, rng.randrange(60)) + passage + words(rng, rng.randrange(60)))).hashes for _ in "ab")
        assert set(pg.windows(a)[1].tolist()) & set(pg.windows(b)[1].tolist())


def test_bounds_follow_the_words_around_them():
    rng = random.Random(4)
    shared = words(rng, 200)
    cuts = []
    for lead in (3, 17):
        text = " ".join(words(rng, lead) + shared)
        w = split_words(text)
        cuts.append({int(k) - lead for k in pg.paragraph_bounds(w.chars, w.starts, w.hashes) if k >= lead + 10})
    assert cuts[0] == cuts[1] and len(cuts[0]) > 8
    assert np.diff(sorted(cuts[0])).min() > 10


def test_distinct_shingles_match_sets():
    rng = random.Random(8)
    for _ in range(50):
        shingles = np.array([rng.randrange(30) for _ in range(40)], np.uint64)
        first = np.array([0, 3, 20])
        end = np.array([44, 15, 44])
        want = [len(set(shingles[a:b - 4].tolist())) for a, b in zip(first, end)]
        assert pg.distinct_shingles(shingles, first, end).tolist() == want


def test_only_candidates_too_different_in_size_are_left_out():
    rng = random.Random(9)
    bits = pg.MOST_SIZE.bit_length()
    for cut in (1, 3, 1000):
        size_of = {i: rng.choice([5, 6, 7, 30, 36, 200, pg.MOST_SIZE]) for i in range(300)}
        rows = sorted((rng.randrange(-40, 40) << bits | size_of[i], i) for i in [*range(300), *range(0, 300, 3)] for _ in "ab")
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[k:k + cut])], ["bucket", "id"])
                   for k in range(0, len(rows), cut)]
        kept = {}
        for batch in pg.near_in_size(batches, 0.8):
            for bucket, i in zip(*(c.to_pylist() for c in batch.columns)):
                assert i not in kept.setdefault(bucket, set())
                kept[bucket].add(i)
        together = {(a, b) for ids in kept.values() for a in ids for b in ids if a < b}
        members = {}
        for bucket, i in rows:
            members.setdefault(bucket >> bits, set()).add(i)
        close = {(a, b) for ids in members.values() for a in ids for b in ids
                 if a < b and min(size_of[a], size_of[b]) >= 0.8 * max(size_of[a], size_of[b])}
        assert close <= together and {i for pair in close for i in pair} == {i for ids in kept.values() for i in ids}


def test_equal_lines_of_a_few_words_are_found(spark):
    rows = [(1, "only four words here\nfirst"), (2, "second\nonly four  words here"), (3, "only four words there")]
    found = pg.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 4, 1, False), (2, 1, 5, 1, True)]


def test_odd_rows(spark):
    found = pg.repeated_paragraphs(odd_documents(spark, [(8, "five words are just enough"), (9, "five words are just enough")]))
    assert sorted(tuple(r) for r in found.collect() if r.doc_id > 7) == [(8, 0, 5, 8, False), (9, 0, 5, 8, True)]
    assert pg.repeated_paragraphs(no_documents(spark)).count() == 0
