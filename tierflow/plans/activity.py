"""Active and returning customers of any period, from one small stored summary per month.

A summary is a theta sketch of the month's customers.  Sketches can be united and intersected, so the
transactions are read once, when they arrive, and never again for another period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_start
from ..session import run_dir
from ..sources import store
from ..sources.tables import read_table

#: A sketch counts exactly up to 2 ** 16 customers; beyond that its expected error is 0.4 %.
LOG_ENTRIES = 16


def add_activity(txns: DataFrame, path: str, batch_id: int) -> None:
    """Add transactions to the monthly summaries at ``path``.

    Late rows change the summary of their own month, and only months with new rows are rewritten.  A
    batch given again changes nothing, nor do repeated rows.  Rows without a customer still give their
    month a summary.
    """
    tables = store.StoredTables(txns.sparkSession, path)
    if batch_id in tables.batches:
        return
    new = txns.groupBy(month_start("event_ts").alias("month")).agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers"))
    new, staged = store.stage(new, "activity")
    months = [r.month for r in new.select("month").collect()]
    both = tables.read("months", new.schema, months).unionByName(new)
    tables.replace("months", both.groupBy("month").agg(F.theta_union_agg("customers", LOG_ENTRIES).alias("customers")), "month", months)
    tables.commit(batch_id)
    store.unstage(txns.sparkSession, staged)


def _count(sketch):
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")


def active_customers(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> int:
    """How many customers were active in the months from ``first`` to ``last``, both included."""
    months = store.StoredTables(spark, path).read("months").filter(F.col("month").between(F.lit(first), F.lit(last)))
    return months.agg(_count(F.theta_union_agg("customers", LOG_ENTRIES))).first()[0]


def returning_customers(spark: SparkSession, path: str, months: int = 12) -> DataFrame:
    """Per stored month, the customers active in the ``months`` calendar months ending with it
    (``active_12m``), and those active both in it and in one of the others (``returning_customers``)."""
    stored = store.StoredTables(spark, path).read("months")
    counted_in = stored.select(F.posexplode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_n", "_back"), "month", "customers")
    earlier = F.when(F.col("_back") > 0, F.col("customers"))
    periods = counted_in.groupBy(F.add_months("month", F.col("_back")).alias("month")).agg(
        F.max(F.when(F.col("_back") == 0, F.col("customers"))).alias("_now"),
        F.theta_union_agg(earlier, LOG_ENTRIES).alias("_earlier"))
    return periods.filter(F.col("_now").isNotNull()).select(
        "month", _count(F.theta_union("_now", "_earlier", LOG_ENTRIES)).alias("active_12m"),
        _count(F.theta_intersection("_now", "_earlier")).alias("returning_customers"))


def approx_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active and returning customers per month of the transactions under ``root``."""
    path = run_dir(spark, "activity")
    add_activity(read_table(spark, root, "transactions"), path, 0)
    return returning_customers(spark, path)
