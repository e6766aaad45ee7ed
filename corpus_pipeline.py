"""From raw documents to packed training sequences: the stages of the corpus pipeline.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result to
the cluster's shared folder and goes on from there, so a lost executor costs part of one stage.

All stages bear nulls in any column, very long texts, further columns of any name and empty tables,
which give no rows.  What happens to null and empty texts, ties and repeated rows is said at each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import decontamination, line_chunks, packing, quality_rules, simhash
from tierflow.llm.queries import WORD_END, WORD_TOKENIZER, read, tokenizer_file
from tierflow.llm.shared import keep


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or that the classifier takes for bad.

    Null and empty texts fail.  A probability of exactly one half is enough.  Repeated rows share their verdict.
    """
    return quality_rules.keep_good(docs, quality_rules.train_on(docs, read(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each repeated run of lines only where it comes first; n_chars, if there, follows the text.

    Every row stays.  Null and empty texts stay as they are.  Rows with the same doc_id don't count as
    repeats of each other, so whole repeated rows are left for the next stage.
    """
    left = line_chunks.drop_repeated_chunks(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: one row with the smallest doc_id.

    All null and empty texts are copies of each other.
    """
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Null and empty texts hold none.  Repeated rows share their verdict.
    """
    return decontamination.drop_leaking(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences.

    A null or empty text is one piece with the end id alone.  Repeated rows are packed each.
    """
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER), WORD_END)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
