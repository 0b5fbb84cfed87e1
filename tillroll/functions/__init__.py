"""Column expressions shared by the operators: exact money arithmetic and text keys."""

from tillroll.functions.money import (
    cents,
    from_cents,
    exact_mean,
    growth_percent,
    money,
    money_sum,
    percent,
    rounded,
    sum2,
    zero_if_missing,
)
from tillroll.functions.text import name_key, normalize_header

__all__ = [
    "cents",
    "from_cents",
    "exact_mean",
    "growth_percent",
    "money",
    "money_sum",
    "name_key",
    "normalize_header",
    "percent",
    "rounded",
    "sum2",
    "zero_if_missing",
]
