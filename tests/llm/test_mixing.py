import re
from collections import defaultdict

import pytest

from tests.llm.odd_rows import no_documents, odd_documents
from tierflow.llm import mixing


def plain_targets(sizes, weights, total, most):
    """Share by weight, cut what is over, share it again until nothing is."""
    target, full = {}, set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def plain_quotas(parties, seats):
    """Every quotient of every party, the highest first."""
    rows = [(-votes / (2 * n + 1), key, shard) for key, shard, votes, most in parties if votes for n in range(most)]
    quotas = defaultdict(int)
    for _, key, shard in sorted(rows)[:seats]:
        quotas[key, shard] += 1
    return quotas


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 151, 10_000])
def test_quotas_are_those_of_the_highest_quotients(spark, seats):
    parties = [("a", 0, 100.0, 40), ("a", 1, 100.0, 200), ("b", 0, 33.0, 200), ("c", 0, 0.4, 9), ("d", 0, 0.0, 5), ("e", 0, 61.5, 1)]
    frame = spark.createDataFrame(parties, "key string, shard long, votes double, most long")
    got = {(r.key, r.shard): r.quota for r in mixing.apportion(frame, seats, 2.0).collect()}
    want = plain_quotas(parties, seats)
    assert got == {(k, s): want[k, s] for k, s, *_ in parties}


def test_mix_meets_its_targets(spark):
    sizes = {"big": 900, "mid": 60, "small": 20, "": 30, None: 25}  # documents
    rows = [(n * 1000 + i, " ".join(["w"] * (i % 90)), source) for n, (source, count) in enumerate(sizes.items()) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    weights = mixing.repeating_weights(docs, (5, 2, 1))
    order = ["", "big", "mid", "small", None]
    assert {r.source: r.weight for r in weights.collect()} == dict(zip(order, [5, 2, 1, 5, 2]))
    mixed = mixing.mix(docs, weights, shard_words=5000)
    found = mixed.collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, mixing.mix(docs.repartition(2), weights, shard_words=5000).collect()), key=repr)
    words, taken = defaultdict(int), defaultdict(int)
    for r in found:
        words[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    target = plain_targets(words, dict(zip(order, [5, 2, 1, 5, 2])), 1.5 * sum(words.values()), 2)
    assert len(found) == len(rows) and {r.size for r in found} == set(range(90))
    for r in found:
        assert r.source_size == words[r.source] and r.target == pytest.approx(target[r.source])
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 0.01 * wanted + mixing.BLOCK_WORDS


def test_odd_rows(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id}
    found = mixing.mix(docs, mixing.repeating_weights(docs, (5, 2, 1))).collect()
    assert len(found) == 10 and all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in found if r.doc_id)
    assert all(r.taken <= 2 * r.size for r in found)
    unweighted = spark.createDataFrame([], "source string, weight int")
    assert {r.taken for r in mixing.mix(docs, unweighted).collect()} == {0}
    empty = no_documents(spark)
    assert mixing.mix(empty, mixing.repeating_weights(empty, (5, 2, 1))).count() == 0
