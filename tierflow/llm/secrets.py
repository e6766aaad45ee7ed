"""Secret scans over all versions of files, with a ledger of the contents scanned so far."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.generic import broadcast_if_small
from ..sources.store import path_exists, stage, unstage


@dataclass(frozen=True)
class Rule:
    """Finds secrets of one kind: matches of ``pattern`` of which group ``group`` has at least
    ``least`` characters.  Raise ``version`` with every change, so that old contents are scanned
    again with this rule alone."""
    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    # Runs of 24 and more are all that "[0-9a-f]+" leaves after the length check.
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)

SPAN = "array<struct<start:int,end:int>>"
#: So many hashes of 32 bytes are broadcast at most; beyond that, texts are joined with them by a shuffle.
BROADCAST_BLOBS = 500_000
#: Places over which the rows of one content are spread when they get their findings.
SPREAD = 16
LEDGER = f"blob binary, kind string, version int, spans {SPAN}"


def find_spans(text: Column, rule: Rule) -> Column:
    """The matches of a rule from left to right as spans [start, end) in code points.

    Splitting at the matches gives the lengths between them, so positions are running sums.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.transform(hits, lambda hit: F.struct(
        F.length(hit).alias("whole"),
        F.length(F.regexp_extract(hit, rule.pattern, rule.group) if rule.group else hit).alias("part")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["hit"]["whole"]
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(step["hit"]["part"] >= rule.least, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), sized,
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return (F.when(text.rlike(rule.pattern), F.aggregate(steps, empty, add, lambda state: state["spans"]))
            .otherwise(F.array().cast(SPAN)))


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the contents in ``versions`` that the ledger doesn't know yet and return all findings.

    ``versions`` has one row for each version of each file: any columns that name it, and text.
    ``ledger`` is the folder of the ledger table; it is made if missing.  Contents are known by
    their SHA-256.  Each distinct content is scanned once by each rule version, however many paths
    and versions have it, and never again in later calls.  Returns the naming columns of every row,
    with findings: an array of (kind, start, end) by start, then in the order of ``rules``.  A column
    of that name in ``versions`` is left out.

    A null text counts as empty; repeated rows each get their findings; an empty table gives no
    rows and leaves the ledger as it is.  If a run is stopped, the next one finds the ledger as it
    was or with all rows of that run, as Spark commits an append as a whole.
    """
    spark = versions.sparkSession
    names = [c for c in versions.columns if c not in ("text", "findings")]
    rows = versions.select(F.struct(*names).alias("name") if names else F.lit(0).alias("name"),
                           F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    if path_exists(spark, ledger):
        unseen, staged = stage(_unseen(rows, ledger, rules), "unseen")
        _scan(rows.join(broadcast_if_small(unseen, BROADCAST_BLOBS), "blob"), ledger, rules)
        unstage(spark, staged)
    else:
        _scan(rows.withColumn("missing", F.array(*map(_rule_version, rules))), ledger, rules)
    return _join_findings(rows, ledger, rules).select(*(F.col("name")[c].alias(c) for c in names), "findings")


def _rule_version(rule: Rule) -> Column:
    return F.lit(f"{rule.kind}:{rule.version}")


def _unseen(rows: DataFrame, ledger: str, rules: Sequence[Rule]) -> DataFrame:
    """Contents with the rule versions that have not scanned them.  Only hashes are shuffled for this."""
    known = (_read(rows.sparkSession, ledger).groupBy("blob")
             .agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("known")))
    missing = F.array_except(F.array(*map(_rule_version, rules)), F.coalesce("known", F.array().cast("array<string>")))
    return (rows.select("blob").distinct().join(known, "blob", "left")
            .select("blob", missing.alias("missing")).where(F.size("missing") > 0))


def _scan(rows: DataFrame, ledger: str, rules: Sequence[Rule]) -> None:
    """Scan each content once by its missing rule versions and add the results to the ledger."""
    entries = F.array(*(F.when(F.array_contains("missing", _rule_version(r)), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules))
    (rows.select("blob", "text", "missing").dropDuplicates(["blob"])
     .select("blob", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
     .select("blob", "e.kind", "e.version", "e.spans").write.mode("append").option("compression", "zstd").parquet(ledger))


def _join_findings(rows: DataFrame, ledger: str, rules: Sequence[Rule]) -> DataFrame:
    """``rows`` with the findings in their contents.

    One content may have a large share of all rows, so these are spread over ``SPREAD`` places by their
    names.  The findings go to each place; contents without any, which are most, need none.
    """
    order = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)))
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), order[F.col("kind")].alias("rank"),
                                                    s["end"].alias("end"), F.col("kind").alias("kind")))
    found = (_read(rows.sparkSession, ledger)
             .where(F.array_contains(current, F.struct("kind", "version")) & (F.size("spans") > 0))
             .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(spans))).alias("found"))
             .select("blob", F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                    s["end"].alias("end"))).alias("findings")))

    def place(number: Column) -> Column:
        return F.concat("blob", F.unhex(F.lpad(F.hex(number), 2, "0"))).alias("place")

    places = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("number")
    found = found.select("blob", "findings", places).select(place(F.col("number")), "findings")
    own = F.pmod(F.xxhash64(F.col("name").cast("string")), F.lit(SPREAD))
    return (rows.select("name", place(own)).join(found, "place", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType))))


def _read(spark, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(ledger)
