"""Byte-pair encoding and decoding through a table of distinct words.

Encoding the same word again and again is wasted work.  Texts are split into
words (each with the white space before it), the most frequent distinct words
of all texts are encoded once, and their ids are joined to the texts through
a broadcast table of bounded size.  The rare rest is encoded where it stands,
each distinct word once for some texts together: sending a rare word to its
equals and its ids back takes more time, and far more disk, than encoding it.
So no text is shuffled.

Splitting there is safe: no token of a byte-level tokenizer holds white
space after another character, or anything else after letters.

Texts are split and looked up as bytes, many words at a time.  Frequent words
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.llm.text import run_hashes
from offerlog.session import ship_package

#: The broadcast table holds at most so many words of at most LONGEST bytes.
FREQUENT = 400_000
LONGEST = 48
#: A task counts so many distinct words before it passes them on, and passes on those
#: that it has met so often.  The others count as rare.
HELD_WORDS = 500_000
MET = 3
#: Texts are split together up to about so many bytes, and hashed and encoded so many words at a time.
CHUNK_BYTES = 1 << 20
HASHED_WORDS = 1 << 14
ENCODED_WORDS = 10_000
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: White space beyond ASCII, as its UTF-8 bytes read as one number.
_WIDE_SPACE = [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class Words:
    """The words of several texts: where each starts and ends in ``data``, and its text's number.

    A word starts before ASCII white space that follows anything else, and
    after Latin letters that were a word's only characters but for white space.
    """

    def __init__(self, texts: list[bytes]):
        self.data = data = np.frombuffer(b"\0".join([b"", *texts, b""]), np.uint8)
        borders = np.cumsum([0, *(len(t) + 1 for t in texts)])
        space, letter = _SPACE[data], _LETTER[data]
        accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # U+00C0 to U+00FF but for the signs of arithmetic
        letter[:-1] |= accented
        letter[1:] |= accented
        cut = np.zeros(len(data), bool)

        gaps = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        before = data[gaps - 1]
        wide = np.flatnonzero(before >= 128)
        last = data[gaps[wide, None] - [3, 2, 1]].astype(np.int64) @ [1 << 16, 1 << 8, 1]
        safe = before >= 32
        safe[wide] = ~(np.isin(last, _WIDE_SPACE) | np.isin(last & 0xFFFF, _WIDE_SPACE))
        cut[gaps[safe]] = True

        first, after = (np.flatnonzero(x) + 1 for x in (letter[1:] & ~letter[:-1], letter[:-1] & ~letter[1:]))
        cut[after[(space[first - 1] | (data[first - 1] == 0)) & (data[after] < 128)]] = True

        cut[borders] = True
        cut[borders[:-1] + 1] = True
        edges = np.flatnonzero(cut)
        border = np.zeros(len(data), bool)
        border[borders] = True
        real = ~border[edges]
        self._edges, self._real = edges, real
        self.starts, self.ends = edges[real], np.r_[edges[1:], len(data)][real]
        first_word = np.searchsorted(self.starts, borders)
        self.sizes = np.diff(first_word)
        self.text = np.repeat(np.arange(len(texts)), self.sizes)

    def hashes(self) -> np.ndarray:
        return _hashes(self.data, self._edges)[self._real]

    def take(self, numbers: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts[numbers].tolist(), self.ends[numbers].tolist())]


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    found = [np.empty(0, np.uint64)]
    for at in range(0, len(starts), HASHED_WORDS):
        some = starts[at : at + HASHED_WORDS]
        end = starts[at + HASHED_WORDS] if at + HASHED_WORDS < len(starts) else len(data)
        found.append(run_hashes(data[some[0] : end], some - some[0]))
    return np.concatenate(found)


def _split(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch's texts, some texts at a time."""
    texts, size = [], 0
    for text in batch.column("text"):
        texts.append(text.as_buffer().to_pybytes())
        size += len(texts[-1])
        if size >= CHUNK_BYTES:
            yield Words(texts)
            texts, size = [], 0
    if texts:
        yield Words(texts)


def _joined(parts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and the size of each."""
    data, sizes = [np.empty(0, np.uint8)], [np.empty(0, np.int64)]
    for chunk in parts.chunks if isinstance(parts, pa.ChunkedArray) else [parts]:
        if len(chunk):
            chunk = chunk.cast(pa.large_binary())
            ends = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            data.append(np.frombuffer(chunk.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]])
            sizes.append(np.diff(ends))
    return np.concatenate(data), np.concatenate(sizes)


class Table:
    """Runs of values by number: the ids of a word, or the bytes of a token."""

    def __init__(self, parts: pa.Array | pa.ChunkedArray, dtype: str):
        data, sizes = _joined(parts)
        self.values, self.sizes = data.view(dtype), sizes // np.dtype(dtype).itemsize
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> np.ndarray:
        """The runs of ``numbers`` one after another."""
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.values[np.repeat(shift, sizes) + np.arange(sizes.sum())]


class Frequent:
    """The most frequent words, by rank: their hashes and their ids.

    It is made from ``hash`` and ``ids`` of ``_encode_words``, as arrays throughout: hundreds of
    thousands of Python objects would take most of the memory that Spark's driver has for Python.
    """

    def __init__(self, top: pa.Table):
        ids = top.column("ids")
        self.hashes = top.column("hash").to_numpy().view(np.uint64)
        self.table = Table(pa.chunked_array([*ids.chunks, pa.array([b""], ids.type)]), "<u4")

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def ranks(self, words: Words) -> np.ndarray:
        """Each word's rank, or -1 if it is rare."""
        return self._index.get_indexer(words.hashes())


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and ``ids`` for every row of ``docs``.

    ``ids`` is a binary of little-endian unsigned 32-bit token ids, the same
    as the tokenizers library gives for the whole text without adding
    special tokens.  ``tokenizer_file`` is a byte-level BPE in that library's
    JSON format, read on Spark's driver.  Null and empty texts have no ids;
    repeated rows and ids each get their row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = _model(tokenizer_file)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.make_valid_utf8(F.col(text_column).cast("string")), F.lit("")).alias("text"))
    counted = texts.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word")
    top = most.mapInArrow(lambda batches: _encode_words(batches, model), "hash long, ids binary").toArrow()
    frequent = spark.sparkContext.broadcast(Frequent(top))
    return texts.mapInArrow(lambda batches: _encode_texts(batches, model, frequent.value), f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """id and ``text`` for every row of ``encoded``, special tokens included.

    Ids are joined to the vocabulary's pieces, whose bytes make up the text;
    bytes that are no valid UTF-8 become U+FFFD.  Null has an empty text.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(Table(pa.array(_pieces(json.loads(_model(tokenizer_file))), pa.binary()), "u1"))
    kind = encoded.schema[id_column].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (shared.value.join(np.frombuffer(ids.as_buffer() or b"", "<u4")).tobytes().decode("utf-8", "replace") if ids.is_valid else ""
                     for ids in batch.column("ids"))
            yield from _in_pieces(batch.column("id"), texts, "text", pa.string())

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(pieces, f"id {kind}, text string").withColumnRenamed("id", id_column)


def _model(tokenizer_file: str) -> str:
    model = Path(tokenizer_file).read_text()
    parts = json.loads(model)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{tokenizer_file} is no byte-level tokenizer that splits before white space")
    for token in parts["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or token["single_word"] or len(Words([token["content"].encode()]).starts) != 1:
            raise ValueError(f"{tokenizer_file} has a token that depends on more than one word: {token['content']}")
    return model


def _pieces(parts: dict) -> list[bytes]:
    """The bytes of each token id.

    Vocabularies write a byte as the character of the same number where that is
    printable, and the other bytes in order as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = parts["model"]["vocab"]
    added = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    pieces = [b""] * (max([*vocabulary.values(), *added]) + 1)
    for token, number in vocabulary.items():
        pieces[number] = added.get(number) or bytes(byte_of[c] for c in token)
    for number, content in added.items():
        pieces[number] = content
    return pieces


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for words in _split(batch):
            codes, distinct = pd.factorize(words.hashes())
            n, some = np.bincount(codes, minlength=len(distinct)), np.empty(len(distinct), np.int64)
            some[codes] = np.arange(len(codes))  # one place of each distinct word
            short = words.ends[some] - words.starts[some] <= LONGEST
            counts.update(dict(zip(words.take(some[short]), n[short].tolist())))
            if len(counts) > HELD_WORDS:
                yield _counted(counts)
                counts = Counter()
    yield _counted(counts)


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    met = {word: n for word, n in counts.items() if n >= MET}
    return pa.RecordBatch.from_arrays([pa.array(list(met), pa.binary()).cast(pa.string()), pa.array(list(met.values()), pa.int64())], ["word", "n"])


def _encoder(model: str) -> Callable[[list[str]], list[bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    some = lambda words, at: tokenizer.encode_batch_fast(words[at : at + ENCODED_WORDS], add_special_tokens=False)
    return lambda words: [np.array(e.ids, "<u4").tobytes() for at in range(0, len(words), ENCODED_WORDS) for e in some(words, at)]


def _encode_words(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    """Each word's hash and ids."""
    encoded = _encoder(model)
    for batch in batches:
        data, sizes = _joined(batch.column("word"))
        hashes = _hashes(data, np.cumsum(sizes) - sizes).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(encoded(batch.column("word").to_pylist()), pa.binary())], ["hash", "ids"])


def _encode_texts(batches: Iterator[pa.RecordBatch], model: str, frequent: Frequent) -> Iterator[pa.RecordBatch]:
    encoded = _encoder(model)
    for batch in batches:
        ids = (own for words in _split(batch) for own in _ids(words, frequent, encoded))
        yield from _in_pieces(batch.column("id"), ids, "ids", pa.binary())


def _ids(words: Words, frequent: Frequent, encoded: Callable[[list[str]], list[bytes]]) -> Iterator[bytes]:
    """The ids of each text: frequent words' from the table, and each distinct rare word encoded once."""
    ranks = frequent.ranks(words)
    rare = np.flatnonzero(ranks < 0)
    number = {}
    numbers = np.array([number.setdefault(word, len(number)) for word in words.take(rare)], np.int64)
    others = Table(pa.array(encoded([word.decode() for word in number]), pa.binary()), "<u4")
    sizes = frequent.table.sizes[ranks]  # -1 stands for the empty run at the table's end
    sizes[rare] = others.sizes[numbers]
    from_others = np.repeat(ranks < 0, sizes)
    ids = np.empty(len(from_others), "<u4")
    ids[from_others] = others.join(numbers)
    ids[~from_others] = frequent.table.join(ranks)
    borders = np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum(words.sizes)]].tolist()
    for start, end in zip(borders[:-1], borders[1:]):
        yield ids[start:end].tobytes()


def _in_pieces(ids: pa.Array, values: Iterator[bytes | str], name: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """``ids`` with their values, made and given out up to about CHUNK_BYTES at a time."""
    held, size, start = [], 0, 0
    for value in values:
        held.append(value)
        size += len(value)
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_arrays([ids.slice(start, len(held)), pa.array(held, kind)], ["id", name])
            held, size, start = [], 0, start + len(held)
    if held:
        yield pa.RecordBatch.from_arrays([ids.slice(start), pa.array(held, kind)], ["id", name])


def _fill(batches: Iterator[pa.RecordBatch], frequent: Frequent, width: str) -> Iterator[pa.RecordBatch]:
    codec, table = pa.Codec("zstd"), frequent.table

    def filled(batch: pa.RecordBatch) -> Iterator[bytes]:
        for packed, n, found in zip(batch.column("ranks"), batch.column("n").to_pylist(), batch.column("found")):
            ranks = np.frombuffer(codec.decompress(packed.as_buffer(), 4 * n, asbytes=True), "u1").reshape(4, n).T if n else np.empty((0, 4), "u1")
            ranks = np.ascontiguousarray(ranks).view("<u4").ravel().astype(np.int64)
            rare = {int.from_bytes(placed[:4], "little"): placed[4:] for placed in found.as_py() or ()}
            gaps = np.flatnonzero(ranks == GAP)
            ranks[gaps] = len(table.sizes) - 1  # the empty run
            ids = table.join(ranks)
            sizes = np.cumsum(table.sizes[ranks])
            pieces, last = [], 0
            for gap, end in zip(gaps.tolist(), sizes[gaps].tolist()):
                pieces += (ids[last:end].tobytes(), np.frombuffer(rare[gap], width).astype("<u4").tobytes())
                last = end
            yield b"".join(pieces) + ids[last:].tobytes()

    for batch in batches:
        yield from _in_pieces(batch.column("id"), filled(batch), "ids", pa.binary())
