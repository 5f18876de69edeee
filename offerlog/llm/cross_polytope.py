"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random sign flips and a fast Hadamard
transform) turns each unit vector; its hash is the signed axis nearest to
the result.  Every table has its own rotations and holds every row once.  A
query looks into the nearest few buckets of each table, and the candidates
found there are ranked by their exact inner products.

The number of buckets follows the number of vectors: large tables join the
axes of several rotations into one bucket, the last of them with only as
many axes as needed.  A query then probes more buckets, but only as the
square root of their number, so its work grows more slowly than the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlog.llm.vectors import Best, matrix, pack, ranked, unpack, usable_vectors

TABLES = 12
#: Buckets that a query probes per table, while one rotation is enough.
PROBES = 10
#: Mean size of a bucket beyond which buckets become finer.
BUCKET_ROWS = 256
BLOCK_ROWS = 4096
#: Numbers that a task holds at once while it looks for the nearest buckets.
HELD_CELLS = 1 << 20
SPREAD = 4
#: The probed buckets of a table hold at least so many times k vectors on average.
ENOUGH = 4


def nearest(vectors: DataFrame, is_query: Column, k: int, tables: int = TABLES, probes: int = PROBES, bucket_rows: int = BUCKET_ROWS,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` largest inner products found per query.

    Queries are the rows where ``is_query`` holds; candidates are all rows
    with another id.  Scores are exact, in double precision; ties go to the
    smaller id.  Buckets hold at most about ``bucket_rows`` vectors each on
    average.  ``probes`` counts the buckets searched per table while one
    rotation makes enough of them; it rises with the square root of their
    number, and so far that they hold several times ``k`` vectors on average.
    If the probed buckets still hold fewer than ``k`` candidates, fewer come
    back.

    Vectors without an id, null, empty, zero or with null or non-finite
    components take no part; shorter vectors are filled up with zeros.
    """
    usable, width = usable_vectors(vectors, is_query, id_column, vector_column)
    usable = usable.where(F.exists("vector", lambda x: x != 0))
    rows = usable.count()
    axes = bucket_axes(rows, width, bucket_rows)
    buckets = math.prod(2 * n for n in axes)
    probes = math.ceil(max(probes * math.sqrt(buckets / (2 * axes[0])), ENOUGH * k * buckets / max(1, rows)))

    def hashed(rows: DataFrame, each: int) -> DataFrame:
        return rows.select("id", "vector").mapInArrow(
            lambda batches: _buckets(batches, width, axes, tables, each), "part long, id long, vector array<double>")

    salt = F.pmod(F.xxhash64("id"), F.lit(SPREAD))
    held = hashed(usable, 1).withColumn("part", F.col("part") * SPREAD + salt)
    asked = hashed(usable.where("is_query"), probes)
    held, asked = (pack(x.repartition("part").sortWithinPartitions("part"), BLOCK_ROWS, width) for x in (held, asked))
    asked = asked.selectExpr("part as bucket", "ids as qids", "cells as qcells")
    met = held.join(asked, F.expr(f"part div {SPREAD} = bucket")).select("ids", "cells", "qids", "qcells")
    found = met.mapInArrow(lambda batches: _rank(batches, k, width), "query_id long, vec_id long, score double")
    return ranked(found, k, "double")


def rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sign flips and a Hadamard transform, once for each row of ``signs``; scaling is left out."""
    n = rows.shape[1]
    for flip in signs:
        rows, half = rows * flip, n // 2
        while half:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, n)
            half //= 2
        rows = rows / np.sqrt(n)
    return rows


def bucket_axes(rows: int, width: int, bucket_rows: int) -> list[int]:
    """How many axes each rotation of a bucket offers; the first one offers all."""
    full = 1 << (width - 1).bit_length()
    axes, missing = [full], rows / bucket_rows / (2 * full)
    while missing > 1:
        axes.append(min(full, 1 << max(0, math.ceil(math.log2(missing)) - 1)))
        missing /= 2 * axes[-1]
    return axes


def nearest_buckets(unit: np.ndarray, signs: np.ndarray, axes: list[int], each: int) -> np.ndarray:
    """Numbers of the ``each`` buckets nearest to every row (all, if fewer), by the sum of a bucket's coordinates.

    A bucket among the best has one of the best beginnings, so only those go on to the next rotation.
    """
    codes, sums = np.zeros((len(unit), 1), np.int64), np.zeros((len(unit), 1))
    for flips, n in zip(signs, axes):
        turned = rotate(unit, flips)[:, :n]
        ends = np.concatenate([turned, -turned], axis=1)
        codes = (codes[:, :, None] * (2 * n) + np.arange(2 * n)).reshape(len(unit), -1)
        sums = (sums[:, :, None] + ends[:, None, :]).reshape(len(unit), -1)
        if each < sums.shape[1]:
            best = np.argpartition(-sums, each - 1, axis=1)[:, :each]
            codes, sums = np.take_along_axis(codes, best, 1), np.take_along_axis(sums, best, 1)
    return codes


def _buckets(batches: Iterator[pa.RecordBatch], width: int, axes: list[int], tables: int, each: int) -> Iterator[pa.RecordBatch]:
    """Every row once per table and bucket: the ``each`` buckets nearest to it."""
    signs = np.random.Generator(np.random.PCG64(11)).choice([-1.0, 1.0], (tables, len(axes), 3, axes[0]))
    buckets, step = math.prod(2 * n for n in axes), max(1, HELD_CELLS // (each * 2 * axes[0]))
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            rows = matrix(part, width)
            unit = np.zeros((len(rows), axes[0]))
            unit[:, :width] = rows / np.abs(rows).max(axis=1, keepdims=True)
            for table in range(tables):
                near = nearest_buckets(unit, signs[table], axes, each)
                again = np.repeat(np.arange(len(rows)), near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table * buckets + near.ravel()), part.column("id").take(pa.array(again)),
                     pa.FixedSizeListArray.from_arrays(pa.array(rows[again].ravel()), width).cast(pa.list_(pa.float64()))],
                    ["part", "id", "vector"])


def _rank(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    best = Best(k)
    for batch in batches:
        for row in range(len(batch)):
            ids, cells = unpack(batch, row, "ids", "cells", width)
            qids, queries = unpack(batch, row, "qids", "qcells", width)
            scores = queries.T @ cells
            scores[qids[:, None] == ids] = -np.inf
            if len(ids) > k:
                last = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
                pairs = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
            else:
                pairs = np.nonzero(scores > -np.inf)
            yield from best.add(qids[pairs[0]], ids[pairs[1]], scores[pairs])
    yield from best.rest()
