"""Language prediction with bit-sliced Bloom filters.

One Bloom filter holds the typical letter trigrams of all languages.  Each
slot is a bitmask with one bit per language, so combining a trigram's slots
with AND returns every language that has it.  A text's trigrams are looked
up, the bits counted per language, each count corrected for the share of
false positives that the filter's load gives, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlog.llm.text import mix
from offerlog.session import ensure_checkpoint_dir, ship_package

GRAM_BITS = 22
SLOT_BITS = 20
HASHES = 3
LEAST_SHARE = 2e-5
LEAST_OF_BEST = 0.1
CHUNK_CHARS = 1 << 18
MOST_HELD = 8  # languages counted at once by a task; others are passed on early
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


@dataclass
class Filter:
    """languages: names by bit; slots: bitmasks, a row per 64 languages; rates: false positives per language."""

    languages: list[str]
    slots: np.ndarray
    rates: np.ndarray


def learn(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Filter:
    """A filter from all rows of ``docs`` with a text and a language.

    A trigram belongs to a language if it makes up at least LEAST_SHARE of
    the language's trigrams and LEAST_OF_BEST of its share in the language
    where it is most frequent, so stray foreign words don't fill the filter as the corpus grows.
    The filter has 2 ** SLOT_BITS slots, whatever the input's size.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
    texts = texts.select(F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang"))
    counts = texts.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    typical = shares.join(most, "gram").where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_OF_BEST * F.col("most")))

    languages = sorted(r["lang"] for r in totals.select("lang").collect())
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
    number = {name: i for i, name in enumerate(languages)}
    for lang, grams in ((r["lang"], r["grams"]) for r in typical.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toLocalIterator()):
        for slot in _slots(np.array(grams, np.uint64)):  # at most 1 / LEAST_SHARE trigrams a language
            slots[number[lang] // 64, slot] |= np.uint64(1 << number[lang] % 64)
    fill = np.array([((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return Filter(languages, slots, fill**HASHES)


def predict(docs: DataFrame, learned: Filter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, lang_pred, score (0 to 1) for every row of ``docs``.

    The score is the corrected share of the text's trigrams that the
    predicted language has.  A text that is null or has no letters is
    ``und`` with score 0, and so is every text if nothing was learned.  Ties go to the
    first language in code point order.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _predict(batches, shared.value), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    if not _LETTERS:
        table = np.zeros(0x110000, np.uint32)
        for c in range(len(table)):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _LETTERS.append(table)
    return _LETTERS[0]


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts, and the number that each text has.

    A trigram is a letter with its two neighbours; anything but a letter
    counts as a word's edge.
    """
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[points].astype(np.uint64)
    middle = np.flatnonzero(codes)
    hashed = mix((codes[middle - 1] << np.uint64(42)) | (codes[middle] << np.uint64(21)) | codes[middle + 1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return (hashed >> np.uint64(64 - GRAM_BITS)).astype(np.int64), np.diff(np.searchsorted(middle, np.r_[0, ends]))


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (mix(grams.astype(np.uint64) + np.uint64((i + 1) << 32)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows with about CHUNK_CHARS characters; null is empty."""
    texts, size, start = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= CHUNK_CHARS:
            yield start, texts
            texts, size, start = [], 0, i + 1
    if texts:
        yield start, texts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}

    def given(lang: str) -> pa.RecordBatch:
        counts = totals.pop(lang)
        grams = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)),
                                           pa.array(counts[grams])], ["lang", "gram", "n"])

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for start, texts in _chunks(batch):
            grams, sizes = _grams(texts)
            here = langs[start : start + len(texts)]
            of = np.repeat(here, sizes)
            for lang in dict.fromkeys(here):
                if lang not in totals and len(totals) == MOST_HELD:
                    yield given(next(iter(totals)))
                found, n = np.unique(grams[of == lang], return_counts=True)
                totals.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))[found] += n
    for lang in list(totals):
        yield given(lang)


def _predict(batches: Iterator[pa.RecordBatch], learned: Filter) -> Iterator[pa.RecordBatch]:
    names = np.array([*learned.languages, UNKNOWN], object)
    for batch in batches:
        picked, scores = [np.empty(0, np.int64)], [np.empty(0)]
        for _, texts in _chunks(batch):
            grams, sizes = _grams(texts)
            starts = np.cumsum(sizes) - sizes
            at = list(_slots(grams))
            estimate = np.zeros((len(learned.languages) + 1, len(texts)))
            for i, rate in enumerate(learned.rates):
                if i % 64 == 0:
                    masks = np.bitwise_and.reduce([learned.slots[i // 64][s] for s in at])
                hits = np.r_[0, np.cumsum((masks >> np.uint64(i % 64)) & np.uint64(1))]
                found = hits[starts + sizes] - hits[starts]
                estimate[i] = np.clip((found / np.maximum(sizes, 1) - rate) / (1 - rate), 0, 1) if rate < 1 else 0
            best = np.where((sizes > 0) & bool(learned.languages), np.argmax(estimate[:-1], axis=0) if learned.languages else 0, len(names) - 1)
            picked.append(best)
            scores.append(estimate[best, np.arange(len(texts))])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[np.concatenate(picked)].tolist(), pa.string()),
                                          pa.array(np.concatenate(scores).astype(np.float64))], ["id", "lang_pred", "score"])
