"""Document quality from a document's own text and from the sites and site sections around it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality_rules import Classifier, split_words
from .shared import keep, text_slices

KEEP_FROM = 0.5
STRENGTH = (1.0, 1000.0)  # bounds of a prior's weight, in documents


#: Parts of a web page that no reader sees or that repeat on every page of a site.
UNREAD = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->"


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as documents for ``classify``: doc_id, text, host and path.

    The text is what stands between the tags.  The host is in lower case; the path is the first folder
    of the URL's path.  Both are null if the URL is null or unreadable, the path also without a folder.
    """
    text = F.regexp_replace(F.regexp_replace("html", UNREAD, " "), "<[^>]*>", " ")
    folder = F.regexp_extract(F.try_parse_url("url", F.lit("PATH")), "^/([^/]+)/", 1)
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"),
                        F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), F.nullif(folder, F.lit("")).alias("path"))


def document_evidence(docs: DataFrame, model: Classifier | None, host: str, path: str) -> DataFrame:
    """doc_id, host, path and p, the probability that the text alone is good (0.5 without a model)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            odds = [0.0 if model is None else model.log_odds(split_words(t or "")) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), part.column("path"),
                 pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -12, 12))))], ["doc_id", "host", "path", "p"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path")
                       ).mapInArrow(run, "doc_id long, host string, path string, p double")


def _log_odds(p):
    return F.ln(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """The weight of the prior over the groups' rates, in documents, by moments.

    ``groups`` has n documents with the sums s and q of their probabilities and squared probabilities,
    and all_s and all_n, the sums over the parent that a group is drawn towards.  The weight is the
    variance within groups over that of the groups' rates around their parents: the less the rates
    differ beyond chance, the more documents a group needs to move away from its parent.
    """
    rows, parents = F.sum("n") - F.count(F.lit(1)), F.sum(F.col("n") / F.col("all_n"))
    sums = groups.agg(
        rows.alias("rows"), F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("all_s") / F.col("all_n"), 2)).alias("around"),
        (F.count(F.lit(1)) - parents).alias("free"), (F.sum("n") - F.sum(F.col("n") * F.col("n") / F.col("all_n"))).alias("room")).first()
    if not sums["rows"] or sums["room"] < 1e-6:
        return STRENGTH[1]
    within = max(0.0, sums["within"] / sums["rows"])
    spread = (sums["around"] - sums["free"] * within) / sums["room"]
    return min(STRENGTH[1], max(STRENGTH[0], within / spread)) if spread > 1e-9 else STRENGTH[1]


def classify(docs: DataFrame, model: Classifier | None, host: str = "source", path: str = "lang",
             keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge each document by its text and by the other documents of its host and site section.

    ``docs`` needs doc_id, text and the columns named by ``host`` and ``path``.  Returns doc_id,
    p_text, p_host, p_path, quality (the combined probability) and kept (quality of at least
    ``keep_from``).  The rate of good documents of a host is drawn towards the corpus, that of a
    section towards its host, the more the fewer documents they have.  A document's own text doesn't
    count for its site.  Null hosts and paths form one group each, a null text counts as empty,
    repeated rows count as often as they occur.

    Sites are summed up in grouped aggregates with one small row a section, so a site that holds a
    third of all documents costs no more than others; a dozen numbers reach the driver.
    """
    scored = keep(document_evidence(docs, model, host, path), "evidence")
    sections = keep(scored.groupBy("host", "path").agg(F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("q"),
                                                         F.count(F.lit(1)).cast("double").alias("n")), "sections")
    hosts = sections.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("s", "q", "n")])
    total = hosts.agg(F.sum("s"), F.sum("n")).first()
    mean = min(1 - 1e-6, max(1e-6, total[0] / total[1])) if total[1] else 0.5
    sites = sections.join(hosts.select("host", F.col("s").alias("host_s"), F.col("n").alias("host_n")), "host")
    for_host = _strength(hosts.select("*", F.lit(total[0]).alias("all_s"), F.lit(total[1]).alias("all_n")))
    for_path = _strength(sites.withColumnsRenamed({"host_s": "all_s", "host_n": "all_n"}))
    p_host = (F.col("host_s") - F.col("p") + for_host * mean) / (F.col("host_n") - 1 + for_host)
    p_path = (F.col("s") - F.col("p") + for_path * F.col("p_host")) / (F.col("n") - 1 + for_path)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("p_path")) - _log_odds(F.lit(mean))
    return (scored.join(sites, ["host", "path"]).withColumn("p_host", p_host).withColumn("p_path", p_path)
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", F.col("p").alias("p_text"), "p_host", "p_path", "quality",
                    (F.col("quality") >= keep_from).alias("kept")))
