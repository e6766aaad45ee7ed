"""The corpus operators applied to the tables of a folder, each as one query.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names, unless
a query is given another one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import table_path
from . import (centroids, decontamination, divergence, line_chunks, mixing, packing, paragraphs, quality_rules, secrets,
               simhash, site_quality, token_spans, wavelet)

WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 0
MIX_WEIGHTS = 5, 2, 1


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups of all documents: doc_id, fingerprint (16 hex digits), component_id."""
    return simhash.near_copies(read(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: how many of each kind, and their places as kind:start:end."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, run_dir(spark, "ledger"))
    places = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(F.filter("findings.kind", F.lit(r.kind).eqNullSafe)).cast("long").alias(f"n_{r.kind}")
                    for r in secrets.RULES),
        F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with repeated multi-line chunks left only at their first place."""
    return line_chunks.drop_repeated_chunks(read(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(read(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers), WORD_END)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as read back from their token-id files: first id, number of ids, checksum."""
    path = run_dir(spark, "token-files")
    wavelet.write_shards(read(spark, root, "documents"), path, tokenizer_file(BYTE_TOKENIZER, tokenizers), BYTE_END)
    docs = wavelet.read_documents(spark, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "shard", "inner")
    return wavelet.with_starts(docs, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that several documents share or nearly share, in groups."""
    return paragraphs.repeated_paragraphs(read(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of all documents."""
    docs = read(spark, root, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train_on(docs, read(spark, root, "labels")))


def site_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents from their texts, their sources and the languages within these."""
    docs = read(spark, root, "documents")
    return site_quality.classify(docs, quality_rules.train_on(docs, read(spark, root, "labels")))


def page_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all web pages from their texts, their hosts and the first folders of their URLs.

    The classifier learns from the labelled documents; doc_id is the page's id."""
    model = quality_rules.train_on(read(spark, root, "documents"), read(spark, root, "labels"))
    return site_quality.classify(site_quality.pages_as_documents(read(spark, root, "pages")), model, "host", "path")


def section_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens that each line of each document takes."""
    return token_spans.section_tokens(read(spark, root, "documents"), tokenizer_file(BYTE_TOKENIZER, tokenizers))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return divergence.source_divergence(read(spark, root, "documents"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all documents takes of each; sources weigh 5, 2 and 1 in turn."""
    docs = read(spark, root, "documents")
    return mixing.mix(docs, mixing.repeating_weights(docs, MIX_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All usable vectors with their cluster, its centroid's checksum and the summed distances."""
    assigned, found = centroids.cluster(read(spark, root, "embeddings"))
    checksums = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(found.tolist())]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = (spark.createDataFrame(checksums, "cluster int, centroid_sha256 string").join(sums, "cluster")
                .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())))
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row a centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
