"""The transaction ledger: eligibility, revenue allocation and contribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportParams
from ..functions import MONEY, as_money, month_start, try_parse_number
from ..sources.schemas import TRANSACTION_COLUMNS
from .generic import broadcast_if_small, with_global_stat

CONTRIBUTION_COLUMNS = ("txn_id", "event_ts", "txn_type", "practice_id", "customer_id", "program",
                        "is_monetised", "speciality", "channel", "city", "platform", "month",
                        "share", "unit_cost", "contribution")


def customer_plans(txns: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Per customer: whether all rows are corporate-plan rows (a null type counts as not corporate),
    and the row count."""
    only = F.bool_and(F.col("txn_type").eqNullSafe(params.corporate_type))
    return (txns.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(only.alias("corporate_only"), F.count(F.lit(1)).alias("txn_rows")))


def corporate_only_customers(txns: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Customers all of whose rows are corporate-plan rows, judged on every row, with their row count."""
    return customer_plans(txns, params).filter("corporate_only").drop("corporate_only")


def eligible_transactions(txns: DataFrame, params: ReportParams = DEFAULT, corporate: DataFrame | None = None) -> DataFrame:
    """Rows that enter the report: corporate-only customers removed (null customers stay),
    monetisable rows only, the fixed retail share, and the programme lower-cased (not trimmed).

    Only corporate rows can belong to a corporate-only customer, so only these are looked up; the
    others do not move, however many of them one customer holds.  If ``txns`` are not all rows of their
    customers, ``corporate`` names the customers to remove."""
    if corporate is None:
        corporate = corporate_only_customers(txns, params)
    corporate = corporate.select("customer_id")
    retail = F.col("txn_type") == params.retail_type
    rows = txns.filter(F.col("is_monetisable") == 1)
    in_doubt = F.col("txn_type").eqNullSafe(params.corporate_type) & F.col("customer_id").isNotNull()
    return (rows.filter(~in_doubt)
            .unionByName(rows.filter(in_doubt).join(corporate, "customer_id", "left_anti"))
            .withColumns({
                "share": F.when(retail, F.lit(params.retail_share).cast("decimal(18,6)"))
                          .otherwise(F.col("share")),
                "program": F.lower("program"),
            })
            .select(*TRANSACTION_COLUMNS))


def program_txn_counts(eligible: DataFrame, program: str, keys: tuple[str, ...]) -> DataFrame:
    """Monetised rows of one programme per ``keys`` and event month (repeats and retail rows
    included): the divisors of that programme's revenue allocation."""
    return (eligible.filter((F.col("program") == program) & (F.col("is_monetised") == 1)
                            & F.col("practice_id").isNotNull())
            .groupBy(*keys, month_start("event_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("txns")))


def allocation_counts(eligible: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The counts of both programmes in one pass: program, practice_id, relation_id (null for clinic
    rows, which no relation divides), month and txns."""
    rows = eligible.filter(F.col("program").isin(params.clinic_program, params.billed_program)
                           & (F.col("is_monetised") == 1) & F.col("practice_id").isNotNull())
    relation = F.when(F.col("program") == params.billed_program, F.col("relation_id"))
    return (rows.groupBy("program", "practice_id", relation.alias("relation_id"), month_start("event_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("txns")))


def clinic_txn_counts(eligible: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    return program_txn_counts(eligible, params.clinic_program, ("practice_id",))


def billed_txn_counts(eligible: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    return program_txn_counts(eligible, params.billed_program, ("practice_id", "relation_id"))


def _rate(revenue: str, txns: str):
    return as_money(F.col(revenue).cast(MONEY) / F.col(txns))


def clinic_allocation_rates(counts: DataFrame, clinic_revenue: DataFrame) -> DataFrame:
    """Share per clinic transaction of each (practice_id, month) group: its revenue divided by its
    transactions; groups without revenue take the plain mean of the other groups' rates."""
    groups = (counts.join(clinic_revenue, ["practice_id", "month"], "left")
              .withColumn("rate", _rate("revenue", "txns")))
    return (with_global_stat(groups, as_money(F.avg("rate")), "_fallback")
            .select("practice_id", "month", "txns",
                    F.coalesce("rate", "_fallback").alias("rate")))


def live_relations(relations: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    return relations.filter(F.col("status") == params.live_status)


def billed_allocation_rates(counts: DataFrame, billed_revenue: DataFrame, relations: DataFrame,
                            params: ReportParams = DEFAULT) -> DataFrame:
    """Share per billed transaction of each (practice_id, relation_id, month) group.

    Bill revenue of a (practice, doctor) reaches every live relation of that pair.  A group with
    revenue gets revenue / transactions; the others take the mean rate of their relation's
    groups, and then the mean over all groups after that first fill.  With the parameter
    ``unmended_billed_rates`` every rate is null.
    """
    live = live_relations(relations, params).select("practice_id", "doctor_id", "relation_id")
    revenue = (billed_revenue.join(live, ["practice_id", "doctor_id"])
               .select("practice_id", "relation_id", "month", "revenue"))
    groups = counts.join(revenue, ["practice_id", "relation_id", "month"], "left")
    if params.unmended_billed_rates:
        groups = groups.withColumn("rate", F.lit(None).cast(MONEY))
    else:
        groups = groups.withColumn("rate", _rate("revenue", "txns"))
    relation = Window.partitionBy("practice_id", "relation_id")
    filled = groups.withColumn(
        "rate", F.coalesce("rate", as_money(F.avg("rate").over(relation))))
    return (with_global_stat(filled, as_money(F.avg("rate")), "_fallback")
            .select("practice_id", "relation_id", "month", "txns",
                    F.coalesce("rate", "_fallback").alias("rate")))


def _route(params: ReportParams) -> Column:
    """Which programme's revenue a row shares in, if any."""
    return (F.when(F.col("program") == params.clinic_program, F.lit("clinic"))
            .when(F.col("program") == params.billed_program, F.lit("billed")))


def ledger_rows(eligible: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """The eligible rows that the ledger keeps: clinic and billed ones only if monetised."""
    return eligible.filter(_route(params).isNull() | (F.col("is_monetised") == 1))


def allocate_ledger(eligible: DataFrame, clinic_rates: DataFrame, billed_rates: DataFrame,
                    params: ReportParams = DEFAULT) -> DataFrame:
    """The ledger with programme revenue spread over transactions.

    Clinic and billed rows are kept only when monetised and take their group's rate (retail
    rows too); a null practice or a missing group gives a null share.  Rows of every other
    programme pass unchanged.  One lookup join serves both programmes; rows that need no
    lookup carry their own txn_id in the join key, so they spread evenly over the shuffle
    instead of piling onto one null-key partition.
    """
    rows = ledger_rows(eligible, params).withColumn("_route", _route(params))
    lookup = F.col("_route").isNotNull() & F.col("practice_id").isNotNull()
    keyed = rows.withColumns({
        "_key_route": F.when(lookup, F.col("_route")).otherwise(F.lit("none")),
        "_key_practice": F.coalesce(F.col("practice_id"), F.lit(-1).cast("bigint")),
        "_key_relation": F.when(lookup & (F.col("_route") == "billed"), F.col("relation_id"))
                          .when(lookup, F.lit(0).cast("bigint"))
                          .otherwise(F.col("txn_id")),
        "_key_month": month_start("event_ts"),
    })
    rates = (clinic_rates.select(F.lit("clinic").alias("_key_route"),
                                 F.col("practice_id").alias("_key_practice"),
                                 F.lit(0).cast("bigint").alias("_key_relation"),
                                 F.col("month").alias("_key_month"), "rate")
             .unionByName(billed_rates.select(F.lit("billed").alias("_key_route"),
                                              F.col("practice_id").alias("_key_practice"),
                                              F.col("relation_id").alias("_key_relation"),
                                              F.col("month").alias("_key_month"), "rate")))
    joined = keyed.join(rates, ["_key_route", "_key_practice", "_key_relation", "_key_month"],
                        "left")
    share = F.when(F.col("_route").isNotNull(), F.col("rate")).otherwise(as_money("share"))
    return joined.withColumn("share", share).select(*TRANSACTION_COLUMNS)


def allocate_stored_ledger(rows: DataFrame, clinic_rates: DataFrame, billed_rates: DataFrame,
                           params: ReportParams = DEFAULT) -> DataFrame:
    """``allocate_ledger`` for rows that are cheap to read twice: those of other programmes, mostly the greater
    part, are read apart and stay out of the lookup join."""
    shared = _route(params).isNotNull()
    own = ledger_rows(rows.filter(~shared), params).withColumn("share", as_money("share")).select(*TRANSACTION_COLUMNS)
    return allocate_ledger(rows.filter(shared), clinic_rates, billed_rates, params).unionByName(own)


def parse_unit_costs(unit_costs: DataFrame) -> DataFrame:
    """The unit-cost sheet with its cost text read as a number (unreadable text gives null)."""
    return unit_costs.select("txn_type", "channel", F.col("unit_cost").alias("unit_cost_text"),
                             try_parse_number("unit_cost").alias("unit_cost"))


def contribution_ledger(allocated: DataFrame, unit_costs: DataFrame,
                        params: ReportParams = DEFAULT) -> DataFrame:
    """Every ledger row with its unit cost and contribution = share - unit cost.

    A missing channel becomes the text 'NULL' and a missing speciality 'Others'.  Costs are
    looked up by exact (txn_type, channel); a pair listed twice gives two rows and no match
    gives a null cost.  Retail rows take the fixed retail share.  The cost sheet is a lookup by
    type and channel, broadcast after checking its size.
    """
    costs = broadcast_if_small(parse_unit_costs(unit_costs).drop("unit_cost_text"))
    ledger = allocated.withColumns({
        "channel": F.coalesce(F.col("channel"), F.lit("NULL")),
        "speciality": F.coalesce(F.col("speciality"), F.lit("Others")),
    })
    retail = F.col("txn_type") == params.retail_type
    return (ledger.join(costs, ["txn_type", "channel"], "left")
            .withColumn("share", F.when(retail, F.lit(params.retail_share).cast(MONEY))
                        .otherwise(F.col("share")))
            .withColumn("contribution", as_money(F.col("share") - F.col("unit_cost")))
            .select(*CONTRIBUTION_COLUMNS))


def unit_cost_coverage(contribution: DataFrame) -> DataFrame:
    """(txn_type, channel) pairs of the ledger whose rows get no usable unit cost."""
    return (contribution.filter(F.col("unit_cost").isNull()).groupBy("txn_type", "channel")
            .agg(F.count(F.lit(1)).alias("txns")))


def unit_cost_conflicts(unit_costs: DataFrame, eligible: DataFrame,
                        params: ReportParams = DEFAULT) -> DataFrame:
    """(txn_type, channel) pairs that the cost sheet lists with different costs, and how many ledger
    rows the cost lookup repeats for them.  An unreadable cost differs from every number."""
    unreadable = F.count_if(F.col("unit_cost").isNull())
    pairs = (parse_unit_costs(unit_costs).groupBy("txn_type", "channel")
             .agg(F.count(F.lit(1)).alias("entries"), unreadable.alias("unreadable"),
                  F.min("unit_cost").alias("least_cost"), F.max("unit_cost").alias("greatest_cost"))
             .filter((F.col("least_cost") != F.col("greatest_cost"))
                     | F.col("unreadable").between(1, F.col("entries") - 1)))
    allocated = F.coalesce(F.col("program").isin(params.billed_program, params.clinic_program), F.lit(False))
    rows = (eligible.filter(~allocated | (F.col("is_monetised") == 1))
            .groupBy("txn_type", F.coalesce("channel", F.lit("NULL")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("ledger_rows")))
    return (pairs.join(rows, ["txn_type", "channel"], "left")
            .withColumn("ledger_rows", F.coalesce("ledger_rows", F.lit(0).cast("bigint"))))


def unallocated_clinic_revenue(clinic_revenue: DataFrame, counts: DataFrame) -> DataFrame:
    """Clinic revenue of practice-months without a monetised clinic transaction to carry it."""
    return clinic_revenue.join(counts, ["practice_id", "month"], "left_anti") \
                         .select("practice_id", "month", "revenue")


def practice_relation_coverage(billed_revenue: DataFrame, relations: DataFrame,
                               params: ReportParams = DEFAULT) -> DataFrame:
    """Billed revenue of (practice, doctor) pairs without a live relation, which no transaction
    can receive."""
    live = live_relations(relations, params).select("practice_id", "doctor_id")
    return (billed_revenue.join(live, ["practice_id", "doctor_id"], "left_anti")
            .groupBy("practice_id", "doctor_id")
            .agg(F.count(F.lit(1)).alias("months"), as_money(F.sum("revenue")).alias("revenue")))


def _times(amount: str, count: Column) -> Column:
    """A product that keeps all twelve decimals, for amounts below 10**14."""
    return F.col(amount).cast("decimal(26,12)") * count.cast("decimal(10,0)")


def revenue_allocation_bridge(billed_revenue: DataFrame, billed_rates: DataFrame, clinic_revenue: DataFrame,
                              clinic_rates: DataFrame, relations: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Per month and programme, what lies between the revenue and the share that transactions got.

    Revenue is lost where no transaction can take it, and repeated for each further relation of a practice
    and doctor that takes it too; fallback rates make up a share for groups without revenue.  So revenue
    - lost + repeated + made_up = allocated.  Missing rates and sums count as 0.
    """
    live = live_relations(relations, params).select("practice_id", "doctor_id", "relation_id")
    paths = {  # how revenue rows reach groups, by the keys of both
        "clinic": (clinic_revenue, clinic_rates, ["practice_id", "month"], clinic_revenue),
        "billed": (billed_revenue, billed_rates, ["practice_id", "relation_id", "month"],
                   billed_revenue.join(live, ["practice_id", "doctor_id"])),
    }
    parts = []
    for program, (revenue, rates, keys, path) in paths.items():
        own = [c for c in revenue.columns if c != "revenue"]
        reached = path.join(rates.select(*keys), keys).groupBy(*own).agg(F.count(F.lit(1)).alias("_groups"))
        rows = revenue.join(reached, own, "left").withColumn("_groups", F.coalesce("_groups", F.lit(0)))
        amount = _times("rate", F.col("txns"))
        given = rates.join(path.select(*keys).distinct().withColumn("_paid", F.lit(True)), keys, "left")
        parts.append(rows.select(
            "month", F.lit(program).alias("program"), "revenue", F.when(F.col("_groups") == 0, F.col("revenue")).alias("lost"),
            F.when(F.col("_groups") > 1, _times("revenue", F.col("_groups") - 1)).alias("repeated")))
        parts.append(given.select("month", F.lit(program).alias("program"), F.when(F.col("_paid").isNull(), amount).alias("made_up"),
                                  amount.alias("allocated")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    return union.groupBy("month", "program").agg(*[
        as_money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("revenue", "lost", "repeated", "made_up", "allocated")])


def relation_live_duplicates(relations: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """(practice, doctor) pairs with two or more live relations, which double billed revenue."""
    return (live_relations(relations, params).groupBy("practice_id", "doctor_id")
            .agg(F.count(F.lit(1)).alias("live_relations"))
            .filter(F.col("live_relations") >= 2))


def program_routes(eligible: DataFrame, params: ReportParams = DEFAULT) -> DataFrame:
    """Monthly eligible volume per programme route: 'billed', 'clinic' or 'other'."""
    program = F.col("program")
    route = (F.when(program == params.billed_program, F.lit("billed"))
             .when(program == params.clinic_program, F.lit("clinic")).otherwise(F.lit("other")))
    return (eligible.groupBy(route.alias("route"), month_start("event_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count(F.when(F.col("is_monetised") == 1, 1)).alias("monetised_txns")))


def mean_share_by(allocated: DataFrame, key: str) -> DataFrame:
    """Rows and mean non-null share per non-null ``key``, a check on the allocation."""
    return (allocated.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("txns"), F.avg("share").alias("mean_share")))


# SQL statements of the ledger steps, for checking the operators on another engine; the tables
# are visible under their names.
CORPORATE_ONLY_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS txn_rows
FROM transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING BOOL_AND(COALESCE(txn_type = 'corporate', FALSE))
"""

ELIGIBLE_TRANSACTIONS_SQL = """
SELECT t.txn_id, t.event_ts, t.txn_type, t.practice_id, t.relation_id, t.is_monetisable, t.city,
       t.customer_id, lower(t.program) AS program, t.is_monetised, t.speciality, t.channel,
       t.platform, t.search_type, t.revenue, t.month,
       CASE WHEN t.txn_type = 'retail' THEN CAST(137 AS DECIMAL(18,6)) ELSE t.share END AS share
FROM transactions t
WHERE t.is_monetisable = 1
  AND (t.customer_id IS NULL
       OR t.customer_id NOT IN (SELECT customer_id FROM (""" + CORPORATE_ONLY_CUSTOMERS_SQL + """)))
"""

CLINIC_TXN_COUNTS_SQL = """
SELECT practice_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, COUNT(*) AS txns
FROM (""" + ELIGIBLE_TRANSACTIONS_SQL + """)
WHERE program = 'clinic' AND is_monetised = 1 AND practice_id IS NOT NULL
GROUP BY 1, 2
"""

BILLED_TXN_COUNTS_SQL = """
SELECT practice_id, relation_id, CAST(date_trunc('month', event_ts) AS DATE) AS month,
       COUNT(*) AS txns
FROM (""" + ELIGIBLE_TRANSACTIONS_SQL + """)
WHERE program = 'billed' AND is_monetised = 1 AND practice_id IS NOT NULL
GROUP BY 1, 2, 3
"""

PROGRAM_ROUTES_SQL = """
SELECT CASE WHEN program = 'billed' THEN 'billed' WHEN program = 'clinic' THEN 'clinic'
            ELSE 'other' END AS route,
       CAST(date_trunc('month', event_ts) AS DATE) AS month,
       COUNT(*) AS txns, COUNT(*) FILTER (WHERE is_monetised = 1) AS monetised_txns
FROM (""" + ELIGIBLE_TRANSACTIONS_SQL + """)
GROUP BY 1, 2
"""

RELATION_LIVE_DUPLICATES_SQL = """
SELECT practice_id, doctor_id, COUNT(*) AS live_relations
FROM relations
WHERE status = 'LIVE'
GROUP BY practice_id, doctor_id
HAVING COUNT(*) >= 2
"""

UNIT_COST_PARSE_SQL = """
SELECT txn_type, channel, unit_cost AS unit_cost_text,
       CASE WHEN regexp_full_match(trim(unit_cost), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(CAST(trim(unit_cost) AS DECIMAL(18,6)) AS DOUBLE) END AS unit_cost
FROM unit_costs
"""
