"""Column expressions shared by the jobs: time bounds, formatting, addresses."""

from offerlog.functions.address import normalise_address
from offerlog.functions.arith import floor_div, idiv
from offerlog.functions.time import (
    DAY,
    day_bounds,
    day_end_of,
    epoch_to_iso,
    in_window,
    lookback_block,
    previous_day_bounds,
    utc_day,
)

__all__ = [
    "DAY",
    "day_bounds",
    "day_end_of",
    "epoch_to_iso",
    "floor_div",
    "idiv",
    "in_window",
    "lookback_block",
    "normalise_address",
    "previous_day_bounds",
    "utc_day",
]
