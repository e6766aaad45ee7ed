"""Column expressions shared by the operators: parsing, keys, months, money and tiers."""

from .columns import (MONEY, as_double, as_money, month_start, normalize_key, parse_bill_date,
                      shift_months, tier_expr, trim_space, try_parse_number)

__all__ = ["MONEY", "as_double", "as_money", "month_start", "normalize_key", "parse_bill_date",
           "shift_months", "tier_expr", "trim_space", "try_parse_number"]
