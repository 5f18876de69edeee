"""Ranked lexical search of many queries at once, with partial scores that queries share.

Queries about the same subject have many terms in common, and every document
would be scored for each of them again.  Instead, terms that the same queries
hold become one unit, and sets of units that several queries share become
nodes of a graph: a query is the sum of some nodes and of its own units.  A
block of documents gets one accumulator per node, filled once, and all
queries that use the node add it up.

Queries are taken in groups of bounded size, each in two passes over the
documents: the first keeps the counts of the group's terms and all
statistics, the second scores.  A task holds only the best documents per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.llm.text import BYTES, run_hashes
from offerlog.session import ensure_checkpoint_dir, ship_package, work_dir

#: Queries of a group hold about so many terms at most, and are about so many.
GROUP_TERMS = 65_536
GROUP_QUERIES = 1024
#: A set of units is worth an accumulator from this size on.
LEAST_SHARED = 3
#: Cells of all accumulators that a task holds, and results before it drops all but the best.
CELLS = 1 << 22
HELD_RESULTS = 1 << 20
_CHUNK_BYTES = 1 << 20
_IN_TERM = np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)])
_LOWERED = BYTES.copy()
_LOWERED[65:91] = BYTES[97:123]
_LOWERED[~_IN_TERM] = 0


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text", group_terms: int = GROUP_TERMS) -> DataFrame:
    """The ``k`` best documents of each query: query id, rank (from 1), document id, score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    lower-cased.  N is the number of documents with a term, L the number of
    all their terms, n that of one document.  A term weighs
    w = floor(1000 * ln((2N + 2) / (2 * documents with it + 1))), and a
    document's score is the sum over the query's distinct terms of
    w * (10**9 * times // (1000 * times + 20 * (50 + 50 * n * N // L))).
    Documents with score 0 are left out; ties go to the smaller id.

    Null texts have no terms.  Queries that share an id count as one with
    all their terms; queries without an id or terms have no results.
    Repeated documents each take a rank.  Documents without an id count in
    the statistics but aren't returned.  Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    asked = queries.where(F.col(query_id_column).isNotNull()).select(F.col(query_id_column).cast("long").alias("item"), _text(query_text_column))
    asked = asked.mapInArrow(_query_terms, "item long, term long").distinct().checkpoint()
    terms, items = asked.agg(F.count("*"), F.count_distinct("item")).first()
    groups = max(1, -(-terms // group_terms), -(-items // GROUP_QUERIES))
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), _text(text_column))
    found = reduce(DataFrame.union, [_search_group(texts, asked.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == g).toArrow(), k) for g in range(groups)])
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id_column), "rank", F.col("doc").alias(id_column), "score")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def _search_group(texts: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best documents of each task for the queries of one group (item, term)."""
    spark = texts.sparkSession
    plan = Plan.of(asked.column("item").to_numpy(), asked.column("term").to_numpy())
    path = work_dir(spark, "postings")
    terms = spark.sparkContext.broadcast(plan.terms)
    texts.mapInArrow(lambda batches: _count_terms(batches, terms.value), "doc long, n long, terms binary, times binary").write.parquet(path)
    postings = spark.read.parquet(path)
    docs, words = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select("terms").mapInArrow(lambda batches: _holders(batches, len(terms.value)), "term int, docs long")
    held = held.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()  # one row per term of the group at most
    plan.weigh(held.column("term").to_numpy(), held.column("docs").to_numpy(), docs)
    shared = spark.sparkContext.broadcast(plan)
    rows = postings.where("doc is not null and octet_length(terms) > 0")
    return rows.mapInArrow(lambda batches: _score(batches, shared.value, docs, words, k), "item long, doc long, score long")


class Terms:
    """The terms of several texts: the hash of each, and the number of its text."""

    def __init__(self, texts: list[np.ndarray]):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        inside = _IN_TERM[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.hashes = run_hashes(data, edges[::2], _LOWERED).view(np.int64)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, edges[::2], side="right")


def _in_chunks(texts: pa.Array) -> Iterator[tuple[int, int, Terms]]:
    """The terms of some texts at a time, with the numbers of the first of them and of the one after them."""
    held, size, start = [], 0, 0
    for i, text in enumerate(texts):
        held.append(text.as_buffer())
        size += text.as_buffer().size
        if size >= _CHUNK_BYTES or i == len(texts) - 1:
            yield start, i + 1, Terms(held)
            held, size, start = [], 0, i + 1


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, _, terms in _in_chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(start + terms.text)), pa.array(terms.hashes)], ["item", "term"])


@dataclass
class Plan:
    """How a group's queries share their terms.

    ``unit[t]`` is the unit of the t-th of ``terms``.  ``nodes`` holds the
    units and the later nodes that each node adds up; the first nodes are the
    queries ``items``.
    """

    items: np.ndarray
    terms: np.ndarray
    unit: np.ndarray
    nodes: list[tuple[np.ndarray, np.ndarray]]
    units: int
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, item: np.ndarray, term: np.ndarray) -> Plan:
        items, terms = np.unique(item), np.unique(term)
        holders = [0] * len(terms)
        for i, t in zip(np.searchsorted(items, item).tolist(), np.searchsorted(terms, term).tolist()):
            holders[t] |= 1 << i
        units = {held: number for number, held in enumerate(dict.fromkeys(holders))}
        sets = [0] * len(items)
        for held, number in units.items():
            for i in _bits(held):
                sets[i] |= 1 << number
        nodes = [(np.array(_bits(own), np.int64), np.array(others, np.int64)) for own, others in share(sets)]
        return cls(items, terms, np.array([units[held] for held in holders], np.int64), nodes, len(units))

    def weigh(self, term: np.ndarray, holders: np.ndarray, docs: int) -> None:
        every = np.zeros(len(self.terms))
        every[term] = holders
        self.weights = np.floor(1000 * np.log((2 * docs + 2) / (2 * every + 1))).astype(np.int64)


def _bits(number: int) -> list[int]:
    return np.flatnonzero(np.unpackbits(np.frombuffer(number.to_bytes(number.bit_length() // 8 + 1, "little"), np.uint8), bitorder="little")).tolist()


def share(sets: list[int], least: int = LEAST_SHARED) -> list[tuple[int, list[int]]]:
    """Every set as what is left of it and the shared sets that it adds; shared sets follow the given ones.

    Sets are bit masks.  The largest intersection of two sets becomes a set
    of its own as long as it has ``least`` members; every set that holds it
    whole refers to it instead.  Shared sets may themselves share parts, and
    refer to later sets only.
    """
    rest, added = list(sets), [[] for _ in sets]
    heap = [(-size, a, b) for a in range(len(rest)) for b in range(a) if (size := (rest[a] & rest[b]).bit_count()) >= least]
    heapify(heap)
    while heap:
        size, a, b = heappop(heap)
        common = rest[a] & rest[b]
        if common.bit_count() != -size:  # one of them has given up members since
            if common.bit_count() >= least:
                heappush(heap, (-common.bit_count(), a, b))
            continue
        for i, members in enumerate(rest):
            if members & common == common:
                rest[i] ^= common
                added[i].append(len(rest))
            elif (left := (members & common).bit_count()) >= least:
                heappush(heap, (-left, len(rest), i))
        rest.append(common)
        added.append([])
    return list(zip(rest, added))


def _count_terms(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: its number of terms, and which of ``terms`` it has how often."""
    for batch in batches:
        for start, stop, found in _in_chunks(batch.column("text")):
            n = np.bincount(found.text, minlength=stop - start)
            at = np.searchsorted(terms, found.hashes)
            known = at < len(terms)
            known[known] = terms[at[known]] == found.hashes[known]
            pairs, times = np.unique(found.text[known] * max(1, len(terms)) + at[known], return_counts=True)
            text, term = np.divmod(pairs, max(1, len(terms)))
            ends = np.r_[0, np.cumsum(np.bincount(text, minlength=stop - start))].astype(np.int32) * 4
            lists = [pa.BinaryArray.from_buffers(pa.binary(), stop - start, [None, pa.py_buffer(ends), pa.py_buffer(x.astype(np.int32).tobytes())]) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(start, stop - start), pa.array(n), *lists], ["doc", "n", "terms", "times"])


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit integers of a binary column, and how many each row has."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data.view(np.int32), np.diff(ends) // 4


def _holders(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """The number of a task's documents that hold each term."""
    docs = np.zeros(terms, np.int64)
    for batch in batches:
        docs += np.bincount(_numbers(batch.column("terms"))[0], minlength=terms)
    held = np.flatnonzero(docs)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(docs[held])], ["term", "docs"])


def _score(batches: Iterator[pa.RecordBatch], plan: Plan, docs: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` documents of a task for each query."""
    most = max(16, CELLS // (plan.units + len(plan.nodes) + 1))
    enough = np.ones(len(plan.items), np.int64)  # a score that k documents of the task already reach
    best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), most):
            part = batch.slice(at, most)
            scores = _accumulate(part, plan, docs, words)
            if len(part) >= k:
                enough = np.maximum(enough, np.partition(scores, len(part) - k, axis=1)[:, len(part) - k])
            item, doc = np.nonzero(scores >= enough[:, None])
            best.append((item, part.column("doc").to_numpy()[doc], scores[item, doc]))
            size += len(item)
            if size > HELD_RESULTS:
                best = [_first(best, k)]
                size = len(best[0][0])
    if size:
        item, doc, score = _first(best, k)
        yield pa.RecordBatch.from_arrays([pa.array(plan.items[item]), pa.array(doc), pa.array(score)], ["item", "doc", "score"])


def _accumulate(part: pa.RecordBatch, plan: Plan, docs: int, words: int) -> np.ndarray:
    """The score of every document of a block (columns) for every query (rows)."""
    (term, sizes), (times, _) = _numbers(part.column("terms")), _numbers(part.column("times"))
    length = 50 + 50 * part.column("n").to_numpy() * docs // words
    doc, times = np.repeat(np.arange(len(part)), sizes), times.astype(np.int64)
    value = plan.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
    units = np.zeros(plan.units * len(part), np.int64)
    np.add.at(units, plan.unit[term] * len(part) + doc, value)
    units = units.reshape(plan.units, len(part))
    sums = np.empty((len(plan.nodes), len(part)), np.int64)
    for node in range(len(plan.nodes) - 1, -1, -1):
        own, others = plan.nodes[node]
        sums[node] = units[own].sum(axis=0) + sums[others].sum(axis=0)
    return sums[: len(plan.items)]


def _first(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item, doc, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], doc[keep], score[keep]
