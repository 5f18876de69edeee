"""Byte-level byte-pair encoding and decoding by merge ranks, in two tiers.

A text is split into pre-tokens (words with the space before them, numbers,
runs of signs, white space).  Most pre-tokens are tokens themselves: a
minimal perfect hash over the vocabulary finds them, many at a time.  The
others are merged from single bytes, with a heap over a linked list, so
that a pre-token of n bytes takes about n log n steps.

Both directions work row by row, without a shuffle.  Long texts are cut
where a space follows a printable ASCII character: a pre-token always starts
there, so a task holds about ``CHUNK_BYTES`` of text at a time.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.llm.text import mix, run_hashes
from offerlog.session import ship_package

#: The pattern whose matches are encoded separately; ``PreTokens`` finds the same matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1 << 21
#: A task remembers the ids of the last so many distinct pre-tokens that are no tokens themselves, at least.
REMEMBERED = 300_000
OTHER, LETTER, NUMBER, SPACE, BORDER = range(5)


class PerfectHash:
    """A minimal perfect hash: every key has its own slot below the number of keys.

    Keys are dealt into buckets, and each bucket, the fullest first, gets the
    first seed that sends all of its keys to free slots.  A bucket of one key
    stores its slot itself, as a negative number.
    """

    TRIES = np.arange(1, 257, dtype=np.uint64)[:, None]
    STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray):
        self.size = np.uint64(len(keys))
        self.seeds = np.zeros(len(keys) // 4 + 1, np.int64)
        bucket = self._bucket(keys)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(keys[order], np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        free = np.ones(len(keys), bool)
        groups.sort(key=len, reverse=True)
        single = next((i for i, g in enumerate(groups) if len(g) == 1), len(groups))
        for group in groups[:single]:
            seed, slots = self._place(group, free)
            self.seeds[self._bucket(group[:1])] = seed
            free[slots] = False
        if groups[single:]:
            self.seeds[self._bucket(np.concatenate(groups[single:]))] = -1 - np.flatnonzero(free)

    def _place(self, group: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        tries = self.TRIES
        while True:
            slots = self._slot(group, tries)
            fits = free[slots].all(axis=1)
            for at in np.flatnonzero(fits):
                if len(np.unique(slots[at])) == len(group):
                    return int(tries[at, 0]), slots[at]
            tries = tries + np.uint64(len(tries))

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.seeds))).astype(np.int64)

    def _slot(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds * self.STEP) % self.size).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; other values get some slot too."""
        seeds = self.seeds[self._bucket(keys)]
        return np.where(seeds < 0, -1 - seeds, self._slot(keys, seeds.astype(np.uint64)))


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``starts``, one after another."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def equal_runs(a: np.ndarray, a_starts: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_starts: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Whether each run of ``a``, none of them empty, equals its run of ``b``."""
    out = a_sizes == b_sizes
    some = np.flatnonzero(out)
    if len(some):
        sizes = a_sizes[some]
        differ = runs(a, a_starts[some], sizes) != runs(b, b_starts[some], sizes)
        out[some] = np.add.reduceat(differ, np.cumsum(sizes) - sizes, dtype=np.int64) == 0
    return out


class Vocabulary:
    """Tokens by rank, and the two tiers that encode pre-tokens."""

    def __init__(self, ranks_file: str):
        lines = (line.split() for line in Path(ranks_file).read_bytes().splitlines() if line.strip())
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.tokens = [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        missing = {bytes([b]) for b in range(256)} - set(self.tokens)
        if missing:
            raise ValueError(f"{ranks_file} has no token for {len(missing)} single bytes")
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        used = np.flatnonzero(self.sizes)
        keys = run_hashes(self.bytes, self.starts[used])
        self.hash = PerfectHash(keys)
        self.rank_at = np.empty(len(used), np.int64)
        self.rank_at[self.hash.slots(keys)] = used
        self.kinds = _character_kinds()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("ranks", "lengths", "merged")}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens) if token}

    @cached_property
    def lengths(self) -> list[int]:
        return self.sizes.tolist()

    @cached_property
    def merged(self) -> tuple[dict[bytes, bytes], dict[bytes, bytes]]:
        return {}, {}

    def whole(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The rank of every pre-token that is a token, else -1; compared byte by byte."""
        ranks = self.rank_at[self.hash.slots(hashes)]
        return np.where(equal_runs(data, starts, sizes, self.bytes, self.starts[ranks], self.sizes[ranks]), ranks, -1)

    def merge(self, word: bytes) -> bytes:
        """The ids of a pre-token that is no token, as little-endian 32-bit integers."""
        new, old = self.merged
        ids = new.get(word)
        if ids is None:
            ids = old.get(word)
            if ids is None:
                ids = np.array(merge_pairs(word, self.ranks, self.lengths), "<u4").tobytes()
            if len(new) >= REMEMBERED:
                self.merged = new, old = {}, new
            if len(word) < 256:
                new[word] = ids
        return ids


def merge_pairs(word: bytes, ranks: dict[bytes, int], sizes: list[int]) -> list[int]:
    """Token ids of ``word``: of all neighbours that make a token, those of the lowest rank merge first, from the left.

    Pieces are linked by where they end and where the piece before them
    starts.  A heap entry holds a token's rank and start in one number.  It is
    out of date when its piece is gone or the next one ends elsewhere by now.
    """
    n, rank_of = len(word), ranks.get
    end, before = [*range(1, n + 1), 0], [*range(-1, n)]
    heap = [rank * n + i for i in range(n - 1) if (rank := rank_of(word[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), n)
        middle, stop = end[start], start + sizes[rank]
        if not middle or middle == n or end[middle] != stop:
            continue
        end[start], end[middle], before[stop] = stop, 0, start
        first, last = before[start], end[stop]
        if start and (rank := rank_of(word[first:stop])) is not None:
            heappush(heap, rank * n + first)
        if last and (rank := rank_of(word[start:last])) is not None:
            heappush(heap, rank * n + start)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


def _character_kinds() -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every code point, as the pattern engine of tiktoken classes them.

    Unicode gains letters with every version, so the installed engine is
    asked: it drops the characters that a pattern doesn't match.
    """
    from tiktoken import Encoding

    single = {bytes([b]): b for b in range(256)}
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matched = Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(points.tobytes().decode("utf-32-le"))
        kinds[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), "<u4")] = kind
    return kinds


class PreTokens:
    """The matches of ``PATTERN`` in several texts: where each starts, its size in bytes, its hash; and how many a text has."""

    def __init__(self, texts: list[bytes], kinds: np.ndarray):
        self.data = data = np.frombuffer(b"\xff".join([b"", *texts, b""]), np.uint8)  # no UTF-8 text holds that byte
        at = np.flatnonzero((data & 0xC0) != 0x80)
        first = data[at]
        kind = kinds[_code_points(data, at, first)]
        kind[first == 0xFF] = BORDER
        new = np.r_[True, kind[1:] != kind[:-1]]
        start = new.copy()
        after_space = np.flatnonzero(new[1:] & (kind[:-1] == SPACE) & (kind[1:] != BORDER)) + 1
        start[after_space - 1] = True  # the last white space before something else stands alone, or
        start[after_space[first[after_space - 1] == 32]] = False  # goes with it if it is a plain space
        for quote, size in _contractions(first, kind, start):
            start[quote + 1] = False
            start[quote + size] = True
        start[kind == BORDER] = True
        starts = at[start]
        real = first[start] != 0xFF
        self.hashes = run_hashes(data, starts)[real]
        self.starts, self.sizes = starts[real], np.diff(np.r_[starts, len(data)])[real]
        self.per_text = np.diff(np.flatnonzero(~real)) - 1


def _code_points(data: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    points = first.astype(np.int64)
    for low, high, more in ((0xC0, 0xE0, 1), (0xE0, 0xF0, 2), (0xF0, 0xF8, 3)):
        some = np.flatnonzero((first >= low) & (first < high))
        value = first[some].astype(np.int64) & (0x3F >> more)
        for k in range(1, more + 1):
            value = value << 6 | data[at[some] + k] & 0x3F
        points[some] = value
    return points


def _contractions(first: np.ndarray, kind: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Where an apostrophe starts a match and 's, 't, 'm, 'd or 're, 've, 'll follows; and the match's size."""
    quote = np.flatnonzero((first[:-2] == 39) & start[:-2] & (kind[1:-1] == LETTER))
    one, two = first[quote + 1], first[quote + 2]
    short = np.isin(one, list(b"stmd"))
    long = np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    yield quote[short], 2
    yield quote[long], 3


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and ``ids`` for every row of ``docs``.

    ``ids`` is a binary of little-endian unsigned 32-bit token ids: those that
    the tiktoken library gives for the whole text with ``PATTERN`` and the
    ranks of ``ranks_file`` (a token in base64 and its rank per line, read on
    Spark's driver), without special tokens.  Null and empty texts have no
    ids; repeated rows and ids each get their row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(ranks_file))
    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.make_valid_utf8(F.col(text_column).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    return rows.mapInArrow(lambda batches: _encode(batches, shared.value), f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """id and ``content``, the bytes that the ids stand for, for every row of ``encoded``; null has none."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(ranks_file))
    kind = encoded.schema[id_column].dataType.simpleString()

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids = (np.frombuffer(i.as_buffer() or b"", "<u4").astype(np.int64) if i.is_valid else np.empty(0, np.int64) for i in batch.column("ids"))
            yield from given_out(batch.column("id"), (runs(known.bytes, known.starts[i], known.sizes[i]).tobytes() for i in ids), "content")

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(contents, f"id {kind}, content binary").withColumnRenamed("id", id_column)


def given_out(ids: pa.Array, values: Iterator[bytes], name: str) -> Iterator[pa.RecordBatch]:
    """``ids`` with their values, made and given out up to about CHUNK_BYTES at a time."""
    held, size, start = [], 0, 0
    for value in values:
        held.append(value)
        size += len(value)
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_arrays([ids.slice(start, len(held)), pa.array(held, pa.binary())], ["id", name])
            held, size, start = [], 0, start + len(held)
    if held:
        yield pa.RecordBatch.from_arrays([ids.slice(start), pa.array(held, pa.binary())], ["id", name])


def _encode(batches: Iterator[pa.RecordBatch], known: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from given_out(batch.column("id"), _texts_ids(batch.column("text"), known), "ids")


def _texts_ids(texts: pa.Array, known: Vocabulary) -> Iterator[bytes]:
    """The ids of each text; short texts are encoded together, long ones piece by piece."""
    held, size = [], 0
    for text in texts:
        content = text.as_buffer().to_pybytes()
        if len(content) <= CHUNK_BYTES:
            held.append(content)
            size += len(content)
        if size >= CHUNK_BYTES or len(content) > CHUNK_BYTES:
            yield from _ids(held, known)
            held, size = [], 0
        if len(content) > CHUNK_BYTES:
            yield b"".join(ids for piece in cut(content, CHUNK_BYTES) for ids in _ids([piece], known))
    yield from _ids(held, known)


def cut(content: bytes, most: int) -> Iterator[bytes]:
    """Pieces of about ``most`` bytes, each from a space after a printable ASCII character on."""
    data, start = np.frombuffer(content, np.uint8), 0
    while start < len(data):
        stop = start + most
        while stop < len(data):
            near = data[stop - 1 : stop + most]
            safe = np.flatnonzero((near[1:] == 32) & (near[:-1] > 32) & (near[:-1] < 127))
            if len(safe):
                stop += int(safe[0])
                break
            stop += most
        yield content[start:stop]
        start = stop


def _ids(texts: list[bytes], known: Vocabulary) -> Iterator[bytes]:
    if not texts:
        return
    found = PreTokens(texts, known.kinds)
    ranks = known.whole(found.data, found.starts, found.sizes, found.hashes)
    missed = np.flatnonzero(ranks < 0)
    number, some = distinct(found, missed)
    data = found.data.tobytes()
    merged = [known.merge(data[a : a + n]) for a, n in zip(found.starts[some].tolist(), found.sizes[some].tolist())]
    sizes = np.array([len(m) // 4 for m in merged], np.int64)
    counts = np.ones(len(ranks), np.int64)
    counts[missed] = sizes[number]
    places = np.r_[0, np.cumsum(counts)]
    out = np.empty(places[-1], "<u4")
    whole = ranks >= 0
    out[places[:-1][whole]] = ranks[whole]
    out[np.repeat(~whole, counts)] = runs(np.frombuffer(b"".join(merged), "<u4"), (np.cumsum(sizes) - sizes)[number], sizes[number])
    borders = places[np.r_[0, np.cumsum(found.per_text)]]
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        yield out[a:b].tobytes()


def distinct(found: PreTokens, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the pre-tokens ``of``: the number of each one's content, and one pre-token of every content."""
    number, hashes = pd.factorize(found.hashes[of])
    some = np.empty(len(hashes), np.int64)
    some[number] = of
    same = some[number]
    clash = np.flatnonzero(~equal_runs(found.data, found.starts[of], found.sizes[of], found.data, found.starts[same], found.sizes[same]))
    number[clash] = len(some) + np.arange(len(clash))
    return number, np.r_[some, of[clash]]
