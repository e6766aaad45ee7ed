"""Lasting bill numbers: a stored register that every delivery of the billing export is held against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..operators.generic import sequence_within
from ..operators.revenue import CLEAN_BILL_COLUMNS, bill_rows, parse_bills
from ..sources import store


def register_bills(bills: DataFrame, delivery: int, path: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Number the bills of a delivery that the register at ``path`` doesn't know, and return the register.

    Bills are cleaned as in ``clean_bills`` and known by everything they say, so a bill with a changed
    value is a new one.  New bills take the next free numbers; known ones keep theirs, and the delivery
    that first brought them.  Numbers are 1 .. n without gaps.  The register changes all at once with its
    list of deliveries, so a stopped delivery can be repeated and one given twice is skipped.
    """
    spark = bills.sparkSession
    tables = store.StoredTables(spark, path)
    if delivery in tables.batches:
        return read_register(spark, path)
    rows = bill_rows(bills, params)
    # Null fields are left out of the text, so they differ from empty ones.
    rows = rows.withColumn("bill_key", F.sha2(F.to_json(F.struct(*rows.columns)), 256))
    known = tables.read("bills", spark.createDataFrame([], "bill_key string, bill_no bigint").schema).select("bill_key", "bill_no")
    taken = known.agg(F.max("bill_no")).first()[0] or 0
    new, staged = store.stage(rows.join(known, "bill_key", "left_anti"), "new-bills")  # read twice to be numbered
    numbered = sequence_within(new, [], ["bill_key"], F.substring("bill_key", 1, 3), "bill_no")
    numbered = parse_bills(numbered).withColumns({"bill_no": F.col("bill_no") + taken, "delivery": F.lit(delivery)})
    tables.append("bills", numbered.select("bill_key", "bill_no", "delivery", *CLEAN_BILL_COLUMNS[1:]), "delivery")
    tables.commit(delivery)
    store.unstage(spark, staged)
    return read_register(spark, path)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The stored register: bill_id ('bill' and the number), delivery, and the columns of clean bills."""
    return (store.StoredTables(spark, path).read("bills")
            .select(F.concat(F.lit("bill"), "bill_no").alias("bill_id"), "delivery", *CLEAN_BILL_COLUMNS[1:]))
