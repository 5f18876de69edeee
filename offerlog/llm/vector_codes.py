"""Vector compression to a few bytes, with learned codebooks.

A vector of integers is cut into equal parts, and each part becomes the
number of the nearest entry in the codebook of its position.  Components have
few distinct values, so vectors are staged in blocks with a dictionary of
values per dimension.  To compare a block with a codebook, the squared
difference of every distinct value to every entry is tabulated once; the
distance of a part is then a sum of rows looked up by dictionary code.

Learning sends one sum per codebook cell and task through a shuffle.  Only
codebooks reach Spark's driver, whose size doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.session import ship_package, work_dir

#: Rows of a block: dictionary codes then fit into 16 bits.
BLOCK_ROWS = 16384
#: Rows whose distances are held at a time.
STEP_ROWS = 1024
#: Larger components count as this, so that distances fit into 64 bits.
LARGEST = 2**26


@dataclass
class Codebooks:
    """``entries[part, entry, place]``: integer components by part, entry and place in the part."""

    entries: np.ndarray

    def text(self) -> str:
        """All components in decimal, by part, entry and place, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0,
             id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors (id, ``code``, ``error``), and the codebooks they refer to.

    A component x counts as floor(scale * x).  ``code`` has one byte per part;
    ``error`` is the squared distance to the entries that it names.
    Codebooks start as the parts of the first ``entries`` vectors, by
    ascending id.  Each round assigns every part to the nearest
    entry, ties to the lower number, and moves each entry to the floored
    mean of its parts; an entry without any stays.  With fewer vectors,
    codebooks have fewer entries; ``entries`` is at most 256.

    Vectors that are null or hold a null or non-finite component are left
    out.  Shorter vectors are filled up with zeros, also to a multiple of
    ``parts``.  Components beyond ``LARGEST`` count as that.  Repeated rows
    each get their row.  Without a usable vector there are no codes, and
    codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so codebooks have 1 to 256 entries")
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = vectors.schema[id_column].dataType.simpleString()
    usable = vectors.where(finite).select(F.col(id_column).alias("id"), vector.cast("array<double>").alias("vector"))
    longest = usable.agg(F.max(F.size("vector"))).first()[0]
    width = max(1, -(-(longest or 0) // parts))
    path = work_dir(spark, "vector-blocks")
    usable.mapInArrow(lambda batches: _blocks(batches, parts * width, scale),
                      f"ids array<{kind}>, sizes binary, values binary, codes binary").write.parquet(path)
    blocks = spark.read.parquet(path)

    start = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    books = _integers(start.column("vector").combine_chunks(), parts * width, scale).reshape(-1, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        sums = blocks.mapInArrow(lambda batches, books=books: _sums(batches, books), "cell int, total long, n long")
        sums = sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        books = books.copy()
        cells = sums.column("cell").to_numpy()
        books.reshape(-1)[cells] = sums.column("total").to_numpy() // sums.column("n").to_numpy()
    coded = blocks.mapInArrow(lambda batches: _codes(batches, books), f"id {kind}, code binary, error long")
    return coded.withColumnRenamed("id", id_column), Codebooks(books)


def _integers(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """The floored components of a column of vectors, one row each."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    values = np.clip(np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale), -LARGEST, LARGEST)
    out[np.arange(width) < sizes[:, None]] = values.astype(np.int64)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int, scale: float) -> Iterator[pa.RecordBatch]:
    """Vectors as dictionary codes: per dimension, its distinct values in order and every row's place among them."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            found = [np.unique(c, return_inverse=True) for c in _integers(part.column("vector"), width, scale).T]
            sizes = np.array([len(values) for values, _ in found], np.int32)
            values, codes = (np.concatenate(x) for x in zip(*found))
            ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id"))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array([x.tobytes()], pa.binary()) for x in (sizes, values, codes.astype(np.uint16)))], ["ids", "sizes", "values", "codes"])


class Block:
    """One staged block: dictionaries and codes by dimension."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
        sizes = read("sizes", np.int32)
        self.ids = batch.column("ids")[row].values
        self.values = np.split(read("values", np.int64), np.cumsum(sizes)[:-1])
        self.codes = read("codes", np.uint16).reshape(len(sizes), len(self.ids))

    def nearest(self, book: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """For the part from dimension ``first`` on: each row's nearest entry and its squared distance."""
        tables = [(self.values[first + k][:, None] - book[:, k]) ** 2 for k in range(book.shape[1])]
        number, distance = np.empty(len(self.ids), np.int64), np.empty(len(self.ids), np.int64)
        for at in range(0, len(self.ids), STEP_ROWS):
            some = slice(at, at + STEP_ROWS)
            total = tables[0][self.codes[first, some]]
            for k, table in enumerate(tables[1:], 1):
                total += table[self.codes[first + k, some]]
            number[some] = total.argmin(axis=1)
            distance[some] = total[np.arange(len(total)), number[some]]
        return number, distance


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum and number of the values that a task assigns to each codebook cell."""
    parts, entries, width = books.shape
    total, n = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for row in range(len(batch)):
            block = Block(batch, row)
            for part in range(parts):
                number, _ = block.nearest(books[part], part * width)
                n[part] += np.bincount(number, minlength=entries)
                for k in range(width):
                    d = part * width + k
                    own = block.values[d][block.codes[d]]
                    total[part, :, k] += np.bincount(number, own, entries).astype(np.int64)  # exact: 2**14 values up to 2**26
    n = np.repeat(n.ravel(), width)
    cells = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total.ravel()[cells]), pa.array(n[cells])], ["cell", "total", "n"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    for batch in batches:
        for row in range(len(batch)):
            block = Block(batch, row)
            numbers, distances = zip(*(block.nearest(books[part], part * width) for part in range(parts)))
            codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(block.ids), [None, pa.py_buffer(np.stack(numbers, axis=1).astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays([block.ids, codes.cast(pa.binary()), pa.array(np.sum(distances, axis=0))], ["id", "code", "error"])
