import random
import re

import numpy as np
import xxhash

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import buckets, components, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """{doc_id: smallest reachable doc_id} by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in prints}


def texts():
    """Random texts, with copies, near copies and chains of near copies."""
    rng = random.Random(5)
    out = {}
    for i in range(60):
        words = [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(rng.randrange(0, 400))]
        for k in range(5):
            out[len(out)] = " ".join(words)
            if words and k % 2:
                words[rng.randrange(len(words))] = "Changed"
    return out


def test_groups_match_comparison_of_all_pairs(spark):
    rows = texts()
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    found = simhash.near_copies(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert 20 < len(set(groups.values())) < 290


def test_close_fingerprints_share_a_bucket_and_pass_the_chain_test():
    rng = random.Random(1)
    masks = simhash.bucket_masks(3)
    assert len(masks) == 24 and {m.bit_count() for m in masks} == {32}
    a = rng.getrandbits(64)
    others = []
    for _ in range(3000):
        b = a
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            b ^= 1 << bit
        others.append(b)
        if (a ^ b).bit_count() <= 3:
            assert any(a & m == b & m for m in masks)
    near = simhash.within_bits(np.array([a, *others], np.uint64), 3)
    assert near(0, np.arange(1, 3001)).tolist() == [(a ^ b).bit_count() <= 3 for b in others]


def test_large_buckets_are_split_without_losing_links(spark):
    values = random.Random(2).sample(range(1000), 60)
    members = spark.createDataFrame([(7, v, v) for v in values] + [(8, 5000, 5000)], "bucket long, id long, item long")
    links = buckets.bucket_links(members, lambda items: lambda i, o: abs(np.array(items)[o] - items[i]) <= 12, block_rows=7)
    found = {r.node: r.component for r in components.components(links).collect()}
    first = None
    for a, b in zip([None, *sorted(values)], sorted(values)):
        first = b if a is None or b - a > 12 else first
        assert found.get(b, b) == first


def test_exploded_members_are_not_broadcast(spark):
    members = spark.range(100).selectExpr("explode(sequence(id, id + 20)) AS bucket", "id", "id AS item")
    links = buckets.bucket_links(members, lambda items: lambda i, o: np.ones(len(o), bool))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {r.component for r in components.components(links).collect()} == {0}


def test_components_of_a_long_chain_with_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (700, 700), (None, 3), (4, None)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(2, 201)}, 501: 500}


def test_groups_of_copies_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)], "doc_id long, text string")
    found = simhash.near_copies(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(r.component_id <= r.doc_id // 2 * 2 for r in found.collect())


def test_odd_rows(spark):
    found = simhash.near_copies(odd_documents(spark)).collect()
    assert len(found) == 10
    assert {r.component_id for r in found if r.fingerprint == 0} == {1}
    assert len([r for r in found if r.doc_id is None]) == 2
    kept = simhash.drop_near_copies(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 5, 6, 7]
    assert simhash.near_copies(no_documents(spark)).count() == 0
