"""Node address normalisation.

One node may be stored under several spellings of its wallet address
(mixed, lower or upper case).  Every comparison of addresses goes through
``normalise_address`` so that the spellings become one node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_address(c: Column | str = "dproc") -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))
