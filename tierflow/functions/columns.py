"""Column expressions.

All are built-in Spark SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import FALLBACK_TIER, TIER_RULES

# Money inside the report: exact decimals with room for allocated shares (a revenue divided by
# a transaction count) and for sums over the whole history.  Results are published as doubles.
MONEY = T.DecimalType(30, 12)

# Decimal places kept before comparing a money sum with a tier bound or truncating it, which
# absorbs the rounding of allocated shares (each exact to 1e-12) over up to a million rows.
COMPARE_SCALE = 6

_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(?:\.0*)?$"
_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?[eE][+]?[0-9]+$"
_BILL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c) -> Column:
    return _col(c).cast(MONEY)


def as_double(c) -> Column:
    return _col(c).cast("double")


def trim_space(c) -> Column:
    """Text without the white space around it, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def try_parse_number(c) -> Column:
    """Plain decimal text (optional sign, digits, optional point) to MONEY; else null.

    Surrounding white space is ignored; '1,130', 'n/a', '' and 'TBD' give null.
    """
    text = trim_space(c)
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def normalize_key(c) -> Column:
    """Text, integer or float ids to bigint: '123', ' 123.0 ' and 123 agree; '12.5', 'NA' -> null."""
    text = trim_space(_col(c).cast("string"))
    whole = F.regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")
    # Floating-point columns write large numbers with an exponent.
    return F.when(text.rlike(_WHOLE_NUMBER), whole).when(
        text.rlike(_EXPONENT), F.when(text.try_cast("decimal(38,10)") == F.floor(text.try_cast("decimal(38,10)")),
                                      text.try_cast("decimal(38,10)").try_cast("bigint")))


def parse_bill_date(c) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' with a real calendar date to timestamp_ntz, else null."""
    text = _col(c)
    return F.when(text.rlike(_BILL_DATE), text.try_cast("timestamp_ntz"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def shift_months(c, months: int) -> Column:
    """Calendar shift of a timestamp by whole months; the day clamps to the month end and the
    time of day is kept (``add_months`` would drop the time)."""
    return _col(c) + F.make_ym_interval(F.lit(0), F.lit(months))


def tier_expr(contribution, txns, monetised, rules=TIER_RULES, fallback=FALLBACK_TIER) -> Column:
    """Label of the first tier rule that the rolling totals satisfy."""
    c = F.round(_col(contribution), COMPARE_SCALE)
    t, m = _col(txns), _col(monetised)
    expr = None
    for tier, contribution_test, least_txns, least_monetised in rules:
        cond = F.lit(True)
        if contribution_test is not None:
            op, bound = contribution_test
            cond = cond & (c >= F.lit(bound) if op == ">=" else c < F.lit(bound))
        if least_txns is not None:
            cond = cond & (t >= least_txns)
        if least_monetised is not None:
            cond = cond & (m >= least_monetised)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(fallback))


def truncate_money(c) -> Column:
    """A money sum truncated toward zero to a whole number (1.9 -> 1, -1.9 -> -1)."""
    return F.round(_col(c), COMPARE_SCALE).cast("bigint")
