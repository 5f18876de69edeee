"""Exact top-k search by inner product: columnar branch and bound.

Vectors are packed into blocks in vertical layout, one row per dimension.
Within a block, a query adds up its scores a few dimensions at a time; after
each step, a candidate whose score so far plus the most that the remaining
dimensions can add (the product of the remaining norms) stays below the
current k-th best is dropped, and the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlog.llm.vectors import Best, pack, ranked, unpack, usable_vectors

BLOCK_ROWS = 8192
QUERY_ROWS = 4096
STEP = 8


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float | None = None,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score for each query's ``k`` highest inner products.

    Queries are the rows where ``is_query`` holds; candidates are all rows
    with another id, met in blocks.  Ties go to the smaller id.  With
    ``scale``, each component x counts as floor(scale * x), and scores are
    exact integers while they stay below 2**53.  Vectors without an id,
    null, empty or with null or non-finite components take no part; a
    shorter vector counts as if filled up with zeros.
    """
    usable, width = usable_vectors(vectors, is_query, id_column, vector_column)
    if scale is not None:
        usable = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    rows, queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-queries // QUERY_ROWS))
    # Every block of candidates is a key of its own and meets all queries, so as many tasks work as there are blocks.
    columns = _dealt(usable, blocks, BLOCK_ROWS, width)
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = _dealt(usable.where("is_query"), query_blocks, QUERY_ROWS, width).select(
        F.col("ids").alias("qids"), F.col("cells").alias("qcells"), each_part.alias("part"))
    # The queries are repeated for every block, so that their size as estimated before that must not lead to a broadcast.
    found = columns.join(asked.hint("merge"), "part").select("ids", "cells", "qids", "qcells").mapInArrow(
        lambda batches: _search(batches, k, width), "query_id long, vec_id long, score double")
    return ranked(found, k, "long" if scale is not None else "double")


def _dealt(rows: DataFrame, parts: int, most: int, width: int) -> DataFrame:
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(parts)).alias("part")
    return pack(rows.select(part, "id", "vector").repartition(parts, "part").sortWithinPartitions("part"), most, width)


def _search(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    best = Best(k)
    for batch in batches:
        for row in range(len(batch)):
            ids, cells = unpack(batch, row, "ids", "cells", width)
            for found in _in_block(ids, cells, *unpack(batch, row, "qids", "qcells", width), k):
                yield from best.add(*found)
    yield from best.rest()


def _remaining(cells: np.ndarray) -> np.ndarray:
    """Norm of the dimensions from each step on, one row per step; slightly rounded up."""
    squares = np.add.reduceat(cells * cells, np.arange(0, len(cells), STEP), axis=0)
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1]) * (1 + 1e-12)


def _in_block(ids: np.ndarray, cells: np.ndarray, qids: np.ndarray, queries: np.ndarray,
              k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best candidates of a block for each query."""
    rest, query_rest = _remaining(cells), _remaining(queries)
    for at, qid in enumerate(qids):
        query = queries[:, at]
        alive, block, bounds = np.arange(len(ids)), cells, rest
        scores = np.where(ids == qid, -np.inf, 0.0)
        for step, d in enumerate(range(0, len(query), STEP)):
            scores = scores + query[d : d + STEP] @ block[d : d + STEP]
            if d + STEP >= len(query) or len(scores) <= k:
                continue
            slack = bounds[step + 1] * query_rest[step + 1, at]
            floor = np.partition(scores - slack, -k)[-k]  # k candidates are sure to reach this
            keep = scores + slack >= floor - 1e-9 * abs(floor) if np.isfinite(floor) else scores > -np.inf
            if keep.mean() < 0.7:
                alive, scores, block, bounds = alive[keep], scores[keep], block[:, keep], bounds[:, keep]
        keep = scores > -np.inf
        if len(scores) > k:
            keep &= scores >= np.partition(scores, -k)[-k]
        alive, scores = alive[keep], scores[keep]
        first = np.lexsort((ids[alive], -scores))[:k]
        yield np.full(len(first), qid), ids[alive[first]], scores[first]
