"""Generic operators the business steps are composed from."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def repair_header(names: Iterable[str]) -> list[str]:
    """Usable, unique column names for a sheet header.

    Names are stripped; a blank name becomes 'column'; a repeated name gets '_2', '_3', ...,
    raising the suffix until the name is free.  Names compare ignoring case, as Spark's do.
    """
    taken: set[str] = set()
    seen: dict[str, int] = {}
    out = []
    for raw in names:
        base = (raw or "").strip() or "column"
        name = base
        if name.lower() in taken:
            n = seen.get(base.lower(), 1)
            while name.lower() in taken:
                n += 1
                name = f"{base}_{n}"
            seen[base.lower()] = n
        taken.add(name.lower())
        out.append(name)
    return out


def drop_listed(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; rows with a null ``col`` stay."""
    return df.filter(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger frame is returned unhinted, so the
    join falls back to a shuffle join that adaptive execution can still convert at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    bucket: Column, name: str = "seq") -> DataFrame:
    """Number the rows of each ``keys`` group 1, 2, 3, ... in ``order``, without one task per group.

    ``bucket`` must be a coarsening of ``order`` (rows of an earlier bucket come first).  Rows are
    numbered inside each (keys, bucket) part, and each part is offset by the row counts of the
    earlier parts of its group, so a group holding a large share of all rows is spread over
    many tasks instead of being sorted by one.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    # Rows may arrive laid out by the keys alone, which Spark would take as good enough.
    numbered = b.repartition(*keys, "_bucket").withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_bucket", "_pos", "_offset"))


def surrogate_id(df: DataFrame, name: str, prefix: str, buckets: int = 4096) -> DataFrame:
    """Give every row a distinct id ``prefix`` + 1 .. n, computed without a global sort.

    Rows are spread over ``buckets`` hash buckets of their content, numbered inside their bucket
    in content order, and offset by the sizes of the earlier buckets.  Equal inputs give equal
    ids on every run and after retries.
    """
    cols = df.columns
    content = F.xxhash64(*[F.col(c) for c in cols])
    numbered = sequence_within(df, [], [F.col(c).asc_nulls_first() for c in cols],
                               F.pmod(content, F.lit(buckets)), "_row_no")
    return numbered.withColumn(name, F.concat(F.lit(prefix), F.col("_row_no").cast("string"))) \
                   .drop("_row_no")


def with_global_stat(df: DataFrame, stat: Column, name: str) -> DataFrame:
    """Attach a whole-table statistic (a one-row aggregate) to every row.

    ``df`` is read twice, so it is stored first and whatever gives it runs once."""
    df = materialize(df)
    return df.crossJoin(F.broadcast(df.agg(stat.alias(name))))


def month_index(c: Column) -> Column:
    """Months since year 0, for calendar range frames."""
    return F.year(c) * 12 + F.month(c)


def rolling_sums(df: DataFrame, keys: Sequence[str], order: str, cols: dict[str, str],
                 periods: int = 12, frame: str = "rows") -> DataFrame:
    """Rolling sums of ``cols`` (source -> output name) over each key's last ``periods`` rows.

    ``frame='rows'`` sums the row and up to ``periods - 1`` preceding rows, however far apart;
    ``frame='calendar'`` sums the rows of the ``periods`` calendar months ending with the row's.
    """
    w = Window.partitionBy(*keys)
    if frame == "rows":
        w = w.orderBy(order).rowsBetween(-(periods - 1), 0)
    elif frame == "calendar":
        w = w.orderBy(month_index(F.col(order))).rangeBetween(-(periods - 1), 0)
    else:
        raise ValueError(f"unknown frame {frame!r}")
    return df.withColumns({out: F.sum(src).over(w) for src, out in cols.items()})


def keyed_lookup(df: DataFrame, lookup: DataFrame, needs: Column, keys: Sequence[str],
                 spread: str) -> DataFrame:
    """Left-join ``lookup`` onto the rows of ``df`` that satisfy ``needs``; other rows pass.

    Rows that need no lookup, or whose key is null, would all hash to one shuffle partition if
    they joined on a null key.  They join instead on a key built from their own ``spread``
    column (a near-unique id), which matches nothing and spreads them over all partitions.
    The first key must be a whole-number column.  Adaptive execution still turns the join into
    a broadcast when the lookup turns out small at run time.
    """
    keys = list(keys)
    lookup_row = needs & F.lit(True)
    for k in keys:
        lookup_row = lookup_row & F.col(k).isNotNull()
    first_type = df.schema[keys[0]].dataType
    left = df.withColumns({
        "_lk_kind": F.when(lookup_row, F.lit(0)).otherwise(F.lit(1)),
        f"_lk_{keys[0]}": F.when(lookup_row, F.col(keys[0]))
                          .otherwise(F.col(spread).cast(first_type)),
        **{f"_lk_{k}": F.when(lookup_row, F.col(k)) for k in keys[1:]},
    })
    right = lookup.select(F.lit(0).alias("_lk_kind"),
                          *[F.col(k).alias(f"_lk_{k}") for k in keys],
                          *[c for c in lookup.columns if c not in keys])
    on = ["_lk_kind", *[f"_lk_{k}" for k in keys]]
    return left.join(right, on, "left").drop(*on)
