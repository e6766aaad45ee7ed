import random
import re
from collections import Counter, defaultdict

from tests.llm.odd_rows import LONG, no_documents, odd_documents
from tierflow.llm import divergence

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_divergence(rows):
    """Every pair of sources compared term by term in plain Python."""
    groups, languages, documents = defaultdict(Counter), defaultdict(set), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        languages[lang or ""].add(source or "")
        documents[lang or ""].update(set(terms))
    out = []
    for lang, sources in languages.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def far(p, q):
            return (p - q) * (p - q) // (p + q)

        own = {s: shares(groups[lang, s]) for s in sources}
        whole = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-far(p[t], whole[t]), t.encode()) for t in kept if groups[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)]
    return sorted(out)


def made_up_rows(n=400):
    rng = random.Random(5)
    words = [rng.choice("abcdefgÄéß中") + rng.choice("xyzABC") for _ in range(90)]
    return [("".join(rng.choice(words[s % 7 * 5:][:60]) + rng.choice(" \t\n.1_") for _ in range(rng.randrange(40))),
             rng.choice(["en", "en", "de", None, "rare"]) if i % 50 else "once", f"s{s}" if s else None)
            for i in range(n) for s in [rng.randrange(9)]]


def test_divergence_equals_plain_comparison(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    want = plain_divergence(rows)
    assert len({r[0] for r in want}) == 5 and sum(r[2] == "term" for r in want) > 100
    for blocks in ({}, {"sources_in_block": 2, "terms_in_block": 7}):  # one cell a language, and many
        found = divergence.source_divergence(docs, **blocks)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == want


def test_shares_are_exact_for_large_counts():
    import numpy as np
    counts = np.array([0, 5 * 10**14, 8 * 10**15 - 1])
    assert divergence.shares(counts, 8 * 10**15, 3).tolist() == [1 + 10**9 * (int(n) + 2) // (8 * 10**15 + 6) for n in counts]


def test_pieces_of_a_long_text_hold_all_its_terms():
    pieces = list(divergence.term_pieces(LONG.encode(), 1000))
    assert len(pieces) > 100 and sum(pieces, []) == re.findall(rb"[a-z]+", LONG.encode())


def test_odd_rows(spark):
    docs = odd_documents(spark, [(i, "same Words here", ) for i in range(20, 32)])
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == plain_divergence(rows)
    assert divergence.source_divergence(no_documents(spark)).count() == 0
