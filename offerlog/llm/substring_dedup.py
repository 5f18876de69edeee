"""Removal of long passages that an earlier document already has.

A compressed FM-index per shard finds them: backward search gives, for
streamed passages, how far each match reaches.  To keep every search
within one bounded shard, the text is cut by content.  All windows whose
smallest word-run hash (the anchor) is the same form one run, so equal
windows of different documents always meet in the shard of their anchor.
Runs whose anchor only one document has can't match and are dropped first;
runs that are equal as a whole are settled by their earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.llm.fm_index import FMIndex, RangeMinimum
from offerlog.llm.text import byte_views, gram_hashes, span_hashes, word_bounds, word_hashes
from offerlog.session import ship_package, work_dir

ANCHOR_WORDS = 8
#: Words of an index, about; anchors whose runs have more words are matched window by window.
SHARD_WORDS = 500_000
LARGEST_ANCHOR = 2_000_000
PIECE_WINDOWS = 79


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   shard_words: int = SHARD_WORDS, largest_anchor: int = LARGEST_ANCHOR) -> DataFrame:
    """One row per document: id, n_words, n_removed, spans, kept_text.

    A word goes if some ``window`` consecutive words around it also occur in
    a document with a smaller id.  ``spans`` lists the removed words as
    [from, to) word numbers; ``kept_text`` joins the other words by one space.

    Null and empty texts have no words.  Texts shorter than ``window`` and
    rows without an id stay whole.  Rows that share an id don't count as
    earlier than each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    path = work_dir(spark, "runs")
    texts.where("doc is not null").mapInArrow(
        lambda batches: _runs(batches, window), "anchor long, run long, doc long, version long, start int, size int").write.parquet(path)
    runs = spark.read.parquet(path)

    met = runs.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b"), F.min("run").alias("r"), F.max("run").alias("s"))
    met = met.where("a <> b").select("anchor", (F.col("r") != F.col("s")).alias("differ"))
    runs = runs.join(met, "anchor")
    first = runs.groupBy("anchor", "run", "differ").agg(F.min(F.struct("doc", "version", "start", "size")).alias("f")).select("anchor", "run", "differ", "f.*").checkpoint()
    spans = _partial_matches(first.where("differ").drop("differ"), texts, window, shard_words, largest_anchor)

    earliest = first.select("anchor", "run", F.col("doc").alias("first_doc")).join(spans, ["anchor", "run"], "left")
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("size").alias("b")))
    found = runs.join(earliest, ["anchor", "run"]).select(
        "doc", "version", "start", F.explode(F.when(F.col("doc") > F.col("first_doc"), whole).otherwise(F.col("spans"))).alias("x"))
    removed = found.select("doc", "version", F.struct((F.col("start") + F.col("x.a")).alias("a"), (F.col("start") + F.col("x.b")).alias("b")).alias("x"))
    removed = removed.groupBy("doc", "version").agg(F.collect_list("x").alias("found"))
    rows = texts.join(removed, ["doc", "version"], "left").select("doc", "text", "found")
    out = rows.mapInArrow(_without, "doc long, n_words long, n_removed long, spans array<struct<a: int, b: int>>, kept_text string")
    return out.withColumnRenamed("doc", id_column)


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Maximal runs of windows with the same anchor, in words."""
    for batch in batches:
        rows, columns = [], [[], [], [], []]
        for i, data in enumerate(byte_views(batch.column("text"))):
            words = word_hashes(data, word_bounds(data)[0])
            if len(words) < window:
                continue
            least = sliding_minimum(gram_hashes(words, min(ANCHOR_WORDS, window)), window - min(ANCHOR_WORDS, window) + 1)
            starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
            sizes = np.diff(np.r_[starts, len(least)]) + window - 1
            content = span_hashes(words, starts, starts + sizes)
            rows.append(np.full(len(starts), i))
            for column, values in zip(columns, (least[starts].view(np.int64), content.view(np.int64), starts, sizes)):
                column.append(values)
        if not rows:
            continue
        anchor, run, start, size = (np.concatenate(c) for c in columns)
        ids = batch.select(["doc", "version"]).take(pa.array(np.concatenate(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(run), *ids.columns, pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))],
                                         ["anchor", "run", "doc", "version", "start", "size"])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _partial_matches(first: DataFrame, texts: DataFrame, window: int, shard_words: int, largest: int) -> DataFrame:
    """anchor, run, spans: what earlier documents have of each run, for runs that differ from others at their anchor."""
    sizes = first.groupBy("anchor").agg(F.sum("size").alias("words"))
    total = sizes.where(F.col("words") <= largest).agg(F.sum("words")).first()[0] or 0
    large = sizes.where(F.col("words") > largest).select("anchor", F.lit(True).alias("large"))
    wanted = first.join(large, "anchor", "left").groupBy("doc", "version").agg(F.collect_list(F.struct("anchor", "run", "start", "size", "large")).alias("runs"))
    cut = texts.join(wanted, ["doc", "version"]).select("doc", "text", "runs").mapInArrow(
        _cut, "anchor long, run long, doc long, large boolean, words binary")
    kind = "anchor long, run long, spans array<struct<a: int, b: int>>"
    shard = F.pmod("anchor", F.lit(max(1, -(-total // shard_words)))).alias("shard")
    indexed = cut.where("large is null").select(shard, "anchor", "run", "doc", "words").groupBy("shard").applyInArrow(
        lambda table: _search_shard(table, window), kind)
    return indexed if large.isEmpty() else indexed.union(_by_window(cut.where("large"), window))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, data, runs in zip(batch.column("doc").to_pylist(), byte_views(batch.column("text")), batch.column("runs").to_pylist()):
            words = (word_hashes(data, word_bounds(data)[0]) >> np.uint64(32)).astype(np.uint32)
            for r in runs:
                rows.append((r["anchor"], r["run"], doc, r["large"], words[r["start"] : r["start"] + r["size"]].tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [("anchor", pa.int64()), ("run", pa.int64()), ("doc", pa.int64()), ("large", pa.bool_()), ("words", pa.binary())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])


def _search_shard(table: pa.Table, window: int) -> pa.Table:
    """Index all runs of a shard and search each of them for windows of earlier documents."""
    table = table.combine_chunks()
    runs = [np.frombuffer(w.as_buffer(), np.uint32) for w in table.column("words")]
    sizes = np.array([len(r) for r in runs])
    known, text = np.unique(np.concatenate([x for r in runs for x in (r, r[:1])]), return_inverse=True)
    text = text.astype(np.int64) + 1
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[starts + sizes] = 0  # the end of a run
    docs = table.column("doc").to_numpy()
    index = FMIndex(text, len(known) + 1, PIECE_WINDOWS + window - 1)
    earliest = RangeMinimum(np.repeat(docs, sizes + 1)[index.suffixes])

    pieces = [(start + at, start + min(at + PIECE_WINDOWS, size - window + 1) - 1, doc)
              for start, size, doc in zip(starts, sizes, docs) for at in range(0, size - window + 1, PIECE_WINDOWS)]
    low, high, doc = (np.array(c) for c in zip(*pieces))
    matched = np.zeros(len(text), np.int32)  # +1 where a run of matching windows starts, -1 after its last window

    def reach(end: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Where the longest match that ends at ``end`` breaks off on its left; stop - 1 if it doesn't."""
        at, out = end.copy(), stop - 1
        alive = np.arange(len(end))
        a, b = np.zeros(len(end), np.int64), np.full(len(end), len(text), np.int64)
        while len(alive):
            a, b = index.extend(text[at[alive]], a, b)
            good = b > a
            good[good] = earliest.get(a[good], b[good]) < doc[alive[good]]
            out[alive[~good]] = at[alive[~good]]
            at[alive] -= 1
            good &= at[alive] >= stop[alive]
            alive, a, b = alive[good], a[good], b[good]
        return out

    while len(low):
        # From the right end of all open windows: whatever the match covers is settled.
        broken = reach(high + window - 1, low, doc)
        hit = broken < high
        np.add.at(matched, broken[hit] + 1, 1)
        np.add.at(matched, high[hit] + 1, -1)
        high = np.minimum(broken, high - 1)
        keep = low <= high
        low, high, doc = low[keep], high[keep], doc[keep]
        # The first open window: where its match breaks off, all windows up to there fail too.
        broken = reach(low + window - 1, low, doc)
        hit = broken < low
        np.add.at(matched, low[hit], 1)
        np.add.at(matched, low[hit] + 1, -1)
        low = np.where(hit, low, broken) + 1
        keep = low <= high
        low, high, doc = low[keep], high[keep], doc[keep]
    return _spans(table, np.cumsum(matched) > 0, starts, sizes, window)


def _spans(table: pa.Table, hit: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int) -> pa.Table:
    """The words covered by matching windows, run by run."""
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    spans: list[list] = [[] for _ in starts]
    of = np.searchsorted(starts, edges[::2], side="right") - 1
    for run, a, b in zip(of.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
        spans[run].append({"a": a - int(starts[run]), "b": b - int(starts[run]) + window - 1})
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    return pa.table({"anchor": table.column("anchor"), "run": table.column("run"), "spans": pa.array(spans, kind)})


def _by_window(cut: DataFrame, window: int) -> DataFrame:
    """The same result for anchors too large for one index: every window is a row, and the earliest document of each wins."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], np.uint32).astype(np.uint64)
                n = len(words) - window + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * n, pa.int64()) for c in ("anchor", "run", "doc")]
                    + [pa.array(np.arange(n, dtype=np.int32)), pa.array(gram_hashes(words, window).view(np.int64))], ["anchor", "run", "doc", "at", "same"])

    rows = cut.mapInArrow(windows, "anchor long, run long, doc long, at int, same long")
    earliest = rows.groupBy("anchor", "same").agg(F.min("doc").alias("first"))
    hits = rows.join(earliest, ["anchor", "same"]).where("first < doc")
    return hits.groupBy("anchor", "run").agg(F.collect_list(F.struct(F.col("at").alias("a"), (F.col("at") + window).alias("b"))).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for data, found in zip(byte_views(batch.column("text")), batch.column("found")):
            starts, ends = word_bounds(data)
            change = np.zeros(len(starts) + 1, np.int64)
            for span in found.as_py() or ():
                change[span["a"]] += 1
                change[span["b"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            spans.append([{"a": a, "b": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            content = data.tobytes()
            kept.append(b" ".join([content[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())]))
            sizes.append(len(starts))
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc", "n_words", "n_removed", "spans", "kept_text"])
