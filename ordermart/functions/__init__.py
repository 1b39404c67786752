"""Column expressions shared by all operators."""

from ordermart.functions.money import (
    MONEY,
    exact_mean,
    exact_sum,
    mean_of,
    mean_rounded,
    money,
    pct,
    ratio_pct,
    round_half_up,
    round_quotient,
)
from ordermart.functions.dates import day_diff, month_start, ntz

__all__ = [
    "MONEY",
    "day_diff",
    "exact_mean",
    "exact_sum",
    "mean_of",
    "mean_rounded",
    "money",
    "month_start",
    "ntz",
    "pct",
    "ratio_pct",
    "round_half_up",
    "round_quotient",
]
