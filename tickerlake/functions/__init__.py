"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tickerlake.functions.coerce import bar_date, nan_to_null, to_price, to_volume
from tickerlake.functions.decimals import (
    price_ticks,
    rounded_mean,
    rounded_return_pct,
    rounded_sample_std,
)

__all__ = [
    "bar_date",
    "nan_to_null",
    "price_ticks",
    "rounded_mean",
    "rounded_return_pct",
    "rounded_sample_std",
    "to_price",
    "to_volume",
]
