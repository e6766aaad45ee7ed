import random

import numpy as np

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import decontamination as dc


def plain_leaks(texts, items):
    """All documents against all items, by the shingles of the whole item."""
    have = {i: [dc.shingles(dc.WORD.findall((t or "").lower()), size) for size in range(1, 6)] for i, t in texts.items()}
    want = {n: dc.shingles(sum(dc.item_words(t), [])) for n, t in items.items()}
    return {(i, n) for i, h in have.items() for n, w in want.items() if len(w & h[len(next(iter(w))) - 1]) >= 0.8 * len(w)}


def tables():
    rng = random.Random(6)
    vocabulary = [f"term{i}" for i in range(800)] + ["the", "of", "and"] * 150
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = {n: f"{text(rng.randrange(8, 90))}?\n{text(rng.randrange(1, 12))}" for n in range(120)}
    items |= {120 + n: f"Rare{n} {text(n % 4)}".strip() for n in range(12)}  # one to four words
    texts = {}
    for i in range(300):
        words = text(rng.randrange(0, 300)).split()
        if i % 3 == 0:
            item = items[rng.randrange(120)].split()
            for _ in range(rng.randrange(3)):
                item[rng.randrange(len(item))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in item[:len(item) if i % 2 else len(item) * 2 // 3]]
        if i % 11 == 0:
            words += items[120 + i % 12].lower().split()[:1 + i % 4]
        texts[i] = " ".join(words)
    return texts, items


def test_leaks_match_comparison_of_all_pairs(spark):
    texts, items = tables()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = plain_leaks(texts, items)
    assert 30 < len(want) < 130 and any(n >= 120 for _, n in want)
    for index_bytes in (10**6, 9000):
        found = dc.find_leaks(docs, benchmark, index_bytes=index_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    clean = dc.drop_leaking(docs, benchmark, index_bytes=9000)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {i for i, _ in want}


def test_search_returns_every_part_above_the_threshold():
    texts, items = tables()
    index = dc.Index([(n, *dc.item_words(t)) for n, t in items.items()])
    for text in texts.values():
        ids = np.array([index.terms.get(w, -1) for w in dc.WORD.findall(text.lower())], np.int64)
        for least in (0.4, 0.6):
            want = {index.owner[p] for start in range(0, max(1, len(ids) - 32), 32) for p, weights in enumerate(index.weights)
                    if sum(weights.get(t, 0) for t in set(ids[start:start + 64].tolist())) >= least}
            assert index.search(ids, least) == want


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "too few words"), (4, "no id at all but a text"), (4, "no id at all but a text"),
                                       (None, "word1 of1 word2 of2 word3")], "item_id long, text string")
    found = [tuple(r)[:2] for r in dc.find_leaks(odd_documents(spark), benchmark).collect()]
    assert sorted(found, key=str) == [(4, None), (None, 4)]
    assert dc.drop_leaking(odd_documents(spark), benchmark).columns == odd_documents(spark).columns
    assert dc.find_leaks(no_documents(spark), benchmark).count() == 0
    assert dc.find_leaks(odd_documents(spark), benchmark.limit(0)).count() == 0
