"""Shared parts of the vector searches: usable rows, packed blocks, ranked results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.session import ensure_checkpoint_dir, ship_package

BLOCK = "part long, ids binary, cells binary"


def usable_vectors(vectors: DataFrame, is_query: Column, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """(id, vector, is_query) of the rows that can be compared, staged; and the common length.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, are left out.  Shorter vectors are filled up with
    zeros.  Of rows that repeat an id, the one with the greatest vector counts.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.groupBy("id").agg(F.max(F.struct("vector", "is_query")).alias("r")).select("id", "r.*").checkpoint()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return rows.withColumn("vector", filled), width


def matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def pack(dealt: DataFrame, most: int, width: int) -> DataFrame:
    """Blocks of at most ``most`` vectors of the same part, from rows (part, id, vector).

    Rows must come sorted by part within each partition.  ``cells`` holds the
    vectors in vertical layout: one row per dimension.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        part, size = None, 0
        for batch in batches:
            parts = batch.column("part").to_numpy()
            ids, cells = batch.column("id").to_numpy(), matrix(batch, width)
            edges = np.r_[0, np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)] if len(parts) else [0]
            for start, end in zip(edges[:-1], edges[1:]):
                while start < end:
                    if held and (parts[start] != part or size == most):
                        yield block(part, held)
                        held, size = [], 0
                    part, stop = int(parts[start]), min(end, start + most - size)
                    held.append((ids[start:stop], cells[start:stop]))
                    size += stop - start
                    start = stop
        if held:
            yield block(part, held)

    def block(part: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, cells = (np.concatenate(x) for x in zip(*held))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([ids.astype(np.int64).tobytes()], pa.binary()),
             pa.array([np.ascontiguousarray(cells.T).tobytes()], pa.binary())], ["part", "ids", "cells"])

    return dealt.select("part", "id", "vector").mapInArrow(blocks, BLOCK)


def unpack(batch: pa.RecordBatch, row: int, ids: str, cells: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vertical cells of one block."""
    found = np.frombuffer(batch.column(ids)[row].as_buffer(), np.int64)
    return found, np.frombuffer(batch.column(cells)[row].as_buffer()).reshape(width, len(found))


class Best:
    """The k best results per query so far, given out again when they become many."""

    FLUSH_ROWS = 1 << 20

    def __init__(self, k: int):
        self.k, self.held, self.size = k, [], 0

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((queries, ids, scores))
        self.size += len(ids)
        if self.size > 2 * self.FLUSH_ROWS:
            self._shrink()
            if self.size > self.FLUSH_ROWS:
                yield from self.rest()

    def _shrink(self) -> None:
        queries, ids, scores = (np.concatenate(x) for x in zip(*self.held))
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        new = np.r_[True, (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])]
        queries, ids, scores = queries[new], ids[new], scores[new]
        starts = np.flatnonzero(np.r_[True, queries[1:] != queries[:-1]])
        rank = np.arange(len(queries)) - np.repeat(starts, np.diff(np.r_[starts, len(queries)]))
        keep = rank < self.k
        self.held, self.size = [(queries[keep], ids[keep], scores[keep])], int(keep.sum())

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            self._shrink()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in self.held[0]], ["query_id", "vec_id", "score"])
            self.held, self.size = [], 0


def ranked(found: DataFrame, k: int, kind: str) -> DataFrame:
    """query_id, rank, vec_id, score: the k highest scores per query, each pair of ids once."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").cast(kind).alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
