"""The append-only request store and the versioned node summary.

Plain Parquet has no ``MERGE``, and overwriting a path that the same job
reads destroys it.  So the request store is a set of base datasets plus a
folder of appended parts, each written by one Spark job and visible only
once its ``_SUCCESS`` marker exists.  A part name may be given by the
caller (a stream's epoch, a batch id): a part that is already committed is
never written again, which makes a replayed step add nothing.

The node summary is kept as numbered versions; readers take the newest
committed one, so the previous version stays readable until the next is
complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlog.functions import normalise_address
from offerlog.operators.shaping import first_delivery, to_store_rows
from offerlog.schema import REQUEST_SCHEMA, SUMMARY_COLS, SUMMARY_SCHEMA
from offerlog.sinks import files

# The column that numbers the groups of a part, and the beginning of the name of the mark at the last visible one.
GROUP = "_group"
GROUPED_SCHEMA = T.StructType([*REQUEST_SCHEMA.fields, T.StructField(GROUP, T.LongType())])
MARK = "_upto-"


class RequestStore:
    """Stored requests: read-only base datasets plus appended parts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = list(base or [])

    @property
    def parts_dir(self) -> str:
        return f"{self.root}/parts"

    def part_path(self, name: str) -> str:
        return f"{self.parts_dir}/{name}"

    def committed_parts(self) -> list[str]:
        return [self.part_path(folder) for folder in files.committed_dirs(self.spark, self.parts_dir)]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The whole store with its declared schema; empty when nothing is stored.

        ``parts`` is a listing from ``committed_parts`` taken by the caller,
        to save listing the parts twice in one step or to read only some.
        Of a part that is being committed group by group, the groups
        committed so far are read too.
        """
        paths = [*self.base, *(self.committed_parts() if parts is None else parts)]
        read = self.spark.read.schema(REQUEST_SCHEMA)
        whole = read.parquet(*paths) if paths else self.spark.createDataFrame([], REQUEST_SCHEMA)
        return reduce(DataFrame.union, self._begun_parts(), whole)

    def committed_part(self, name: str, parts: list[str] | None = None) -> str | None:
        """Path of the committed attempt of part ``name``, if there is one."""
        for path in self.committed_parts() if parts is None else parts:
            if path.rsplit("/", 1)[-1].split("~", 1)[0] == name:
                return path
        return None

    def has_part(self, name: str) -> bool:
        return self.committed_part(name) is not None

    def append(self, rows: DataFrame, name: str | None = None, extra: Sequence[str] = ()) -> str:
        """Write ``rows`` as one new part and return its path.

        Each attempt writes its own folder ``<name>~<attempt>``; a name that
        already has a committed attempt is not written again, and a folder
        left by a failed attempt is ignored by readers.  The columns ``extra``
        are written too, for those who read the part by its path.
        """
        name = name or f"part-{uuid.uuid4().hex}"
        done = self.committed_part(name)
        if done is not None:
            return done
        return self.write_part(rows, name, extra=extra)

    def write_part(self, rows: DataFrame, name: str, id_range: tuple[int, int] | None = None, extra: Sequence[str] = ()) -> str:
        """Write a new attempt of part ``name``; rows sorted by index within each file.

        The sort lets row-group statistics skip data under later range
        filters.  ``id_range`` (lowest, highest index the rows can hold) is
        recorded in the folder name, ``<name>~<attempt>~<lo>_<hi>``, so that
        readers of a range can skip the whole part without opening it.
        """
        suffix = "" if id_range is None else f"~{id_range[0]}_{id_range[1]}"
        path = self.part_path(f"{name}~{uuid.uuid4().hex[:8]}{suffix}")
        (
            rows.select(*REQUEST_SCHEMA.fieldNames(), *extra)
            .sortWithinPartitions("dpRequestId")
            .write.mode("errorifexists")
            .parquet(path)
        )
        return path

    def write_groups(self, rows: DataFrame, key: str, name: str) -> str:
        """Write ``rows`` in one job as a part of ordered groups, the values of ``key``; none is visible yet.

        However many groups there are, their rows share a few files, in
        which the column ``GROUP`` tells them apart.  Returns the part's path.
        """
        path = self.part_path(f"{name}~{uuid.uuid4().hex[:8]}")
        (
            rows.select(*REQUEST_SCHEMA.fieldNames(), F.col(key).cast("bigint").alias(GROUP))
            .repartitionByRange(GROUP, "dpRequestId")
            .sortWithinPartitions(GROUP, "dpRequestId")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(path)
        )
        return path

    def read_groups(self, path: str) -> DataFrame:
        """All rows of a part written by ``write_groups``, visible or not, with their ``GROUP``."""
        return self.spark.read.schema(GROUPED_SCHEMA).parquet(path)

    def commit_groups(self, path: str) -> int:
        """Make the groups of a part visible one after the other, in ascending order; return their number.

        The part's mark names the last visible group.  Moving it on is one
        rename, so each group is committed before the next, and a stop
        leaves all groups up to the mark in the store.
        """
        groups = [row[0] for row in self.read_groups(path).select(GROUP).distinct().filter(F.col(GROUP).isNotNull()).orderBy(GROUP).collect()]
        files.move_along(self.spark, [f"{path}/{MARK}{group}" for group in groups])
        files.touch(self.spark, f"{path}/_SUCCESS")
        return len(groups)

    def _begun_parts(self) -> list[DataFrame]:
        """The visible rows of parts whose groups are not all committed."""
        begun = []
        for mark in files.glob(self.spark, self.parts_dir, f"*/{MARK}*"):
            path, _, last = mark.rpartition(f"/{MARK}")
            if not files.committed(self.spark, path):
                begun.append(self.read_groups(path).filter(F.col(GROUP) <= int(last)).drop(GROUP))
        return begun


def part_range(path: str) -> tuple[int, int] | None:
    """The index range recorded in a part's folder name, or None when it has none."""
    pieces = path.rstrip("/").rsplit("/", 1)[-1].split("~")
    if len(pieces) < 3:
        return None
    lo, hi = pieces[2].split("_")
    return int(lo), int(hi)


def _overlaps(recorded: tuple[int, int] | None, wanted: tuple[int, int]) -> bool:
    return recorded is None or (recorded[0] <= wanted[1] and wanted[0] <= recorded[1])


def id_bounds(df: DataFrame, col: str = "dpRequestId") -> tuple[int | None, int | None]:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def new_rows(batch: DataFrame, stored: DataFrame, bounds: tuple[int, int], use_batch: bool = True) -> DataFrame:
    """Rows of ``batch`` (fetched records) for indexes the store lacks.

    One row per index is chosen by ``first_delivery`` and shaped for the
    store.  The stored side is first limited to the batch's index range
    ``bounds``; with parts sorted by index this prunes most of the store's
    row groups.
    """
    lo, hi = bounds
    stored_ids = stored.select("dpRequestId").filter(F.col("dpRequestId").between(lo, hi))
    records = batch if use_batch or "batch_id" not in batch.columns else batch.drop("batch_id")
    chosen = first_delivery(records)
    return to_store_rows(chosen).join(stored_ids, "dpRequestId", "left_anti")


def store_new_requests(store: RequestStore, batch: DataFrame, name: str | None = None) -> str | None:
    """Write the rows of ``batch`` for indexes the store lacks as one part.

    Returns the part's path, or None when part ``name`` is already committed
    (a replayed step, which adds nothing).  The parts are listed once for
    both the check and the read, and only the parts whose recorded index
    range meets the batch's are read, so the cost of a step does not grow
    with the number of earlier parts.
    """
    name = name or f"part-{uuid.uuid4().hex}"
    parts = store.committed_parts()
    if store.committed_part(name, parts) is not None:
        return None
    lo, hi = id_bounds(batch)
    if lo is None:
        return store.write_part(store.spark.createDataFrame([], REQUEST_SCHEMA), name)
    nearby = [p for p in parts if _overlaps(part_range(p), (lo, hi))]
    return store.write_part(new_rows(batch, store.read(nearby), (lo, hi)), name, (lo, hi))


def append_new_requests(store: RequestStore, batch: DataFrame, name: str | None = None) -> DataFrame:
    """Insert a batch, ignoring indexes already stored; return the added rows.

    First write wins: a stored row is never changed.  The added rows are
    read back from the part just written, so the result is what was stored.
    """
    path = store_new_requests(store, batch, name)
    if path is None:
        return store.spark.createDataFrame([], REQUEST_SCHEMA)
    return store.spark.read.schema(REQUEST_SCHEMA).parquet(path)


class SummaryVersions:
    """Numbered versions of the node summary under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        """Committed versions as (number, folder), oldest first."""
        return sorted(
            (int(name[2:].split("~", 1)[0]), name)
            for name in files.committed_dirs(self.spark, self.root)
            if name.startswith("v=")
        )

    def latest_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/{versions[-1][1]}" if versions else None

    def latest(self) -> DataFrame | None:
        path = self.latest_path()
        return None if path is None else self.spark.read.schema(SUMMARY_SCHEMA).parquet(path)

    def write(self, summary: DataFrame) -> str:
        """Write ``summary`` as the next version; a failed attempt leaves the old one current."""
        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        path = f"{self.root}/v={number}~{uuid.uuid4().hex[:8]}"
        summary.select(*SUMMARY_COLS).write.mode("errorifexists").parquet(path)
        return path


def upsert_node_summary(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Insert or replace summary rows by address; never drop one.

    Old rows whose address has no new row are kept, address lower-cased;
    copies of one old address collapse to the row with the latest
    ``updated_at``.  New and old rows meet in one aggregation, so ``new`` is
    computed once.
    """
    if old is None:
        return new.select(*SUMMARY_COLS)
    values = F.struct(*SUMMARY_COLS).alias("row")
    order = ["updated_at", "dpRequestId", "nodes_count", "id"]
    ranked = lambda rows, rank: rows.select("dproc", values, F.struct(F.lit(rank), *order).alias("rank"))
    both = ranked(new, 1).union(ranked(old.withColumn("dproc", normalise_address("dproc")), 0))
    return both.groupBy("dproc").agg(F.max_by("row", "rank").alias("row")).select("row.*")
