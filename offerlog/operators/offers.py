"""Which offers of the active nodes are worth comparing."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlog.operators.nodes import active_nodes
from offerlog.schema import OFFER_COLS

SIZES, PRICE = OFFER_COLS[:-1], OFFER_COLS[-1]
#: Offers that are settled, and sent to every task, at a time.
BLOCK = 4096


def unbeaten_offers(requests: DataFrame, as_of: int, block: int = BLOCK) -> DataFrame:
    """The active nodes whose newest offer no other active node's offer beats.

    An offer beats another when it is at least as large in every resource
    and in duration, at most as dear, and not the same.  Nodes without an
    address don't count.

    Each distinct offer is judged once, in order of size minus price: only
    offers further up can beat one.  So the first ``block`` offers are
    settled among themselves, and every offer that one of them matches or
    beats is dropped before the next block.  Most go in the first pass.
    """
    offers = active_nodes(requests, as_of).filter("dproc <> ''").select("dproc", "dpRequestId", *OFFER_COLS).checkpoint()
    left = offers.select(*OFFER_COLS).distinct()
    score = reduce(operator.add, [F.col(c).cast("bigint") for c in SIZES]) - F.col(PRICE)
    unbeaten = offers.select(*OFFER_COLS).limit(0)
    while True:
        first = left.orderBy(score.desc(), *OFFER_COLS).limit(block).checkpoint()
        if first.isEmpty():
            return offers.join(unbeaten, OFFER_COLS, "left_semi").select(*offers.columns)
        others = F.broadcast(first.select(*[F.col(c).alias(f"other_{c}") for c in OFFER_COLS]))
        differs = reduce(operator.or_, [F.col(c) != F.col(f"other_{c}") for c in OFFER_COLS])
        unbeaten = unbeaten.union(first.join(others, _matched() & differs, "left_anti"))
        left = left.join(others, _matched(), "left_anti").checkpoint()


def _matched() -> Column:
    """Whether the other offer is as good in every respect."""
    return reduce(operator.and_, [F.col(f"other_{c}") >= F.col(c) for c in SIZES]) & (F.col(f"other_{PRICE}") <= F.col(PRICE))
