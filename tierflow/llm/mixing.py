"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.generic import broadcast_if_small, sequence_within
from .shared import keep

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks are never listed, so short ones cost nothing, and with them small sources meet their targets too.
BLOCK_WORDS = 32
SHARD_WORDS = 4_000_000


def repeating_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """source and weight: the sources in code point order, null last, take ``weights`` in turn."""
    named = docs.select("source").distinct().withColumn("_key", _key("source"))
    ranked = sequence_within(named, [], ["_key"], F.substring("_key", 1, 3), "_rank")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"))


def _key(source: str):
    """A text without nulls that orders and joins like the source, null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))


def targets(sources: DataFrame, total: float, most_repeats: int) -> DataFrame:
    """``sources`` (source_size, weight) with target, their part of ``total`` by weight.

    No target is above ``most_repeats`` times the source's size; what is over goes to the others by
    weight, until none is above.  Three numbers a round reach the driver.
    """
    most, level, full = F.col("source_size") * most_repeats, 0.0, -1
    while True:
        is_full = most <= F.col("weight") * F.lit(level)
        count, taken, weight = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most)),
                                           F.sum(F.when(~is_full, F.col("weight").cast("double")))).first()
        if count == full or not weight:
            break
        full, level = count, (total - (taken or 0)) / weight
    return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))


def apportion(parties: DataFrame, seats: int, per_seat: float) -> DataFrame:
    """``parties`` (key, shard, votes, most) with quota: ``seats`` dealt by the highest quotients.

    A party's quotients are its votes divided by 1, 3, 5, ..., as many as it can hold (``most``); the
    greatest win, equal ones by key and shard.  Of a divisor follows how many quotients lie above it, so
    two divisors near ``per_seat`` enclose the last winner, and only the quotients between these are
    listed: a few for each party, however many seats there are.
    """
    def quota(divisor: float):
        return F.least("most", F.floor(F.col("votes") / F.lit(divisor) + 0.5))

    def given(divisor: float) -> int:
        return parties.agg(F.sum(quota(divisor))).first()[0] or 0

    count, capacity = parties.agg(F.count(F.lit(1)), F.sum(F.when(F.col("votes") > 0, F.col("most")))).first()
    seats = min(seats, capacity or 0)
    if not seats:
        return parties.withColumn("quota", F.lit(0).cast("long"))
    few = many = per_seat
    step = count / seats
    while (sure := given(few)) > seats:
        few, step = few * (1 + step), 2 * step
    step = count / seats
    while given(many) < seats:
        many, step = many / (1 + step), 2 * step
    rest = (parties.where(quota(few) < quota(many))
            .select("key", "shard", "votes", F.explode(F.sequence(quota(few), quota(many) - 1)).alias("seat"))
            .orderBy((F.col("votes") / (2 * F.col("seat") + 1)).desc(), "key", "shard", "seat").limit(seats - sure)
            .groupBy("key", "shard").agg(F.count(F.lit(1)).alias("more")))
    return (parties.join(rest, ["key", "shard"], "left")
            .withColumn("quota", quota(few) + F.coalesce("more", F.lit(0))).drop("more"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: int = 2, seed: int = 1,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How many words of each document a mix takes that has ``share`` times the words of ``docs``.

    ``docs`` needs doc_id, source and text, ``weights`` source and weight (zero or more, one row a source).
    Returns doc_id, source, size (its words), source_size, target (the words wanted of its source, see
    ``targets``), and taken, at most ``most_repeats`` times its size.

    Each source is cut into shards of about ``shard_words`` words by a hash of its documents, so even a
    source with most of all rows spreads over many tasks.  Blocks of ``block_words`` words are dealt to
    the shards by ``apportion``.  A shard lines up its documents in a seeded order and takes its quota of
    blocks from them at even distances from a seeded start, the whole shard first if it needs more than it
    has.  The same input gives the same mix.

    A null text has no words, a null source is one source, a source without a weight is not taken.  Repeated
    rows count as often as they occur.  An empty table gives no rows.
    """
    sized = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                 .withColumn("key", _key("source")), "sizes")
    sources = (sized.groupBy("key").agg(F.sum("size").alias("source_size"))
               .join(weights.select(_key("source").alias("key"), "weight"), "key", "left")
               .withColumn("weight", F.coalesce("weight", F.lit(0))))
    sources = keep(sources, "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = (targets(sources, total, most_repeats).drop("weight")
               .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))))
    dealt = (sized.join(broadcast_if_small(sources), "key")
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("shards"))))
    shards = (dealt.groupBy("key", "shard", "target", "source_size").agg(F.sum("size").alias("words"))
              .where("words > 0")
              .select("key", "shard", F.ceil(F.col("words") / block_words).alias("blocks"),
                      (F.col("target") * F.col("words") / F.col("source_size")).alias("votes"))
              .withColumn("most", F.col("blocks") * most_repeats))
    quotas = apportion(keep(shards, "shards"), round(total / block_words), block_words).select("key", "shard", "blocks", "quota")
    placed = dealt.withColumn("until", F.expr(f"""sum(size) OVER (
        PARTITION BY key, shard ORDER BY xxhash64({seed + 1}, doc_id, size), doc_id, size ROWS UNBOUNDED PRECEDING)"""))
    start = f"pmod(xxhash64({seed}, key, shard), blocks)"

    def taken_before(word: str) -> str:
        """The words taken of a shard's first ``word`` words."""
        whole, block = f"(({word}) div {block_words})", f"({start} + quota * (({word}) div {block_words}))"
        return (f"(({block} div blocks) * {block_words} + (({word}) - {whole} * {block_words})"
                f" * (({block} + quota) div blocks - {block} div blocks))")

    taken = F.expr(f"{taken_before('until')} - {taken_before('until - size')}")
    return placed.join(quotas, ["key", "shard"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))
