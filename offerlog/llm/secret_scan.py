"""Credentials in text, with false alarms removed by a random forest.

Any long run of key-like characters that holds a digit is a candidate, and
so is every value assigned to a name such as password or token, whatever its
length and characters.  A random forest, trained from labelled findings of the
corpus and from the made-up ones of ``secret_examples``, tells secrets from serial
numbers, file names and long words by length, character make-up, how usual
the character transitions are in the corpus, how much of the candidate
consists of dictionary words, whether it is part of a path, and the words
next to it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlog.llm.secret_examples import WORDS, labelled_texts
from offerlog.llm.text import BYTES, byte_views, span_hashes, word_bounds, word_hashes
from offerlog.session import ensure_checkpoint_dir, ship_package

SHORTEST = 16
#: The forest learns from at most so many labelled findings, chosen by hash.
MOST_LABELLED = 200_000
#: A word is in the dictionary if it makes up this share of all words of the corpus.
DICTIONARY_SHARE = 2e-5
WORD_BITS = 22
MARK = "[SECRET]"
FEATURES = {"size": "double", "digits": "double", "capitals": "double", "changes": "double", "usual": "double", "covered": "double",
            "slashes": "double", "in_path": "double", "named": "double", "assigned": "double", "quoted": "double",
            "plainly_named": "double", "digest": "double", "hexadecimal": "double", "breaks": "double", "signs": "double", "letters": "double", "uuid": "double", "issued": "double"}
_KEY_LIKE = np.isin(np.arange(256), np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", np.uint8))
_HEXADECIMAL = np.isin(np.arange(256), np.frombuffer(b"0123456789ABCDEFabcdef", np.uint8))
_NAMES = re.compile(r"pass|pwd|secret|token|key|auth|credential", re.I)
_PLAIN_NAMES = re.compile(r"passw|passphrase|pwd|secret|token|(api|access|private|auth)[_-]?key|credential", re.I)
_DIGESTS = re.compile(r"sha-?\d|md5|commit|checksum|digest|hash|revision|merge|tree|fixed in|etag", re.I)
UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: Keys that carry their issuer's prefix.
ISSUED = "(AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|[sr]k_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35}|xox[abprs]-[0-9]+-[A-Za-z0-9-]{20,}|npm_[A-Za-z0-9]{36}"
#: Words and numbers of up to four digits, joined by signs, as in paths, file names and titles.
JOINED_WORDS = "/?([A-Z]?[a-z]+|[0-9]{1,4})([-_/]+([A-Z]?[a-z]+[0-9]?|[0-9]{1,4}))+/?"
_UUID, _ISSUED = re.compile(UUID), re.compile(ISSUED)
_ASSIGNED = re.compile(rb"""(?i)(?:pass|pwd|secret|token|key|auth|credential)[\w.-]{0,40}["'\]]{0,2}[ \t]{0,4}(?::=|=>|==?|:)[ \t]{0,4}"""
                       rb"""(?:"([^"\r\n]+)"|'([^'\r\n]+)'|["']?((?:(?!</)\S)+))""")
_FOUND = "id {kind}, version long, start int, stop int, value string, before string"


def learn_usage(docs: DataFrame, text_column: str = "text") -> Broadcast:
    """How usual each character transition is in ``docs``, and which words are common there or in WORDS."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(_corpus, "kind int, cell int, n long").groupBy("kind", "cell").agg(F.sum("n").alias("n")).checkpoint()
    pairs = np.full((256, 256), 0.1)
    own = np.frombuffer(" ".join(WORDS).encode(), np.uint8)
    np.add.at(pairs, (own[:-1], own[1:]), 1)
    for r in counts.where("kind = 0").toLocalIterator():  # one row per pair of bytes at most
        pairs[r["cell"] >> 8, r["cell"] & 255] += r["n"]
    words = counts.where("kind = 1")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = {r["cell"] for r in words.where(F.col("n") >= max(2.0, DICTIONARY_SHARE * total)).toLocalIterator()}
    known = np.zeros(1 << WORD_BITS, bool)
    known[list(common)] = True
    known[_cells(word_hashes(own, word_bounds(own)[0], lower=True))] = True
    return spark.sparkContext.broadcast((np.log(pairs / pairs.sum(axis=1, keepdims=True)), known))


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", usage: Broadcast | None = None) -> DataFrame:
    """One row per candidate: id, version (hash of the text), start and stop (characters), value, before, and FEATURES.

    ``usage`` comes from ``learn_usage``, by default of ``docs``.
    """
    usage = usage or learn_usage(docs, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    features = ", ".join(f"{name} {t}" for name, t in FEATURES.items())
    return texts.withColumn("version", F.xxhash64("text")).mapInArrow(
        lambda batches: _candidates(batches, *usage.value), f"{_FOUND.format(kind=kind)}, {features}").withColumnRenamed("id", id_column)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets in ``docs`` as ``scan`` gives them, learned from the examples and from findings whose format settles the matter."""
    usage = learn_usage(docs, text_column)
    candidates = find_candidates(docs, id_column, text_column, usage).checkpoint()
    return scan(candidates, candidates.withColumn("is_secret", settled_by_format()), id_column=id_column, examples=examples(docs.sparkSession, usage))


def examples(spark: SparkSession, usage: Broadcast, seed: int = 1) -> DataFrame:
    """The candidates of ``secret_examples``, with kind and is_secret."""
    texts = spark.createDataFrame(labelled_texts(seed), "kind string, is_secret boolean, text string")
    found = find_candidates(texts.withColumn("of", F.struct("kind", "is_secret")), "of", "text", usage)
    return found.select("of.*", *[c for c in found.columns if c != "of"])


def settled_by_format() -> Column:
    """A label for candidates whose format settles the matter, else null.

    Secret: a key with its issuer's prefix, or hexadecimal digits assigned to
    a name such as password or token.  No secret, unless so named: digits
    alone, UUIDs, hexadecimal digits after a word such as commit or sha256,
    and words and short numbers joined as in paths, file names and titles.
    """
    value, named = F.col("value"), F.col("named") > 0
    secret = value.rlike(f"^({ISSUED})$") | (value.rlike("^[0-9a-f]{16,}$") & value.rlike("[a-f]") & named & (F.col("assigned") > 0) & (F.col("digest") == 0))
    clean = value.rlike(f"^({UUID}|{JOINED_WORDS})$") | (value.rlike("^[0-9a-f]{16,}$") & (F.col("digest") > 0))
    return F.when(secret, True).when(value.rlike("^[0-9]+$") | (clean & ~named), False)


def scan(candidates: DataFrame, labelled: DataFrame, least_probability: float = 0.5, id_column: str = "doc_id",
         examples: DataFrame | None = None) -> DataFrame:
    """The candidates that are secrets: id, version, start, stop, shown, probability.

    ``labelled`` holds candidates with a boolean ``is_secret``; rows where it
    is null are ignored.  If no label says that something is a secret, nothing
    is returned; if all say so, every candidate is.  ``examples`` are
    more labelled findings; all others together weigh no more than they do.  ``shown`` is the value's
    first quarter, four characters at most, and its length, never the secret itself.
    """
    sample = labelled.where("is_secret is not null").select(*FEATURES, F.col("is_secret").cast("double").alias("label"), F.xxhash64("value", "version", "start").alias("h"))
    sample = sample.orderBy("h").limit(MOST_LABELLED).drop("h").checkpoint()
    sample = sample.withColumn("weight", F.lit(1.0))
    if examples is not None:
        more = examples.select(*FEATURES, F.col("is_secret").cast("double").alias("label"), F.lit(1.0).alias("weight")).checkpoint()
        sample = sample.withColumn("weight", F.lit(min(1.0, more.count() / max(1, sample.count())))).union(more)
    least, most = sample.agg(F.min("label"), F.max("label")).first()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    if least != most:
        forest = RandomForestClassifier(numTrees=40, maxDepth=10, seed=5, weightCol="weight").fit(assembler.transform(sample))
        judged = forest.transform(assembler.transform(candidates)).withColumn("p", vector_to_array("probability")[1])
    else:
        judged = candidates.withColumn("p", F.lit(most or 0.0))
    shown = F.concat(F.left("value", F.least(F.lit(4), F.floor(F.char_length("value") / 4)).cast("int")), F.lit("... "), F.char_length("value"))
    return judged.where(F.col("p") >= least_probability).select(id_column, "version", "start", "stop", shown.alias("shown"), F.col("p").alias("probability"))


def redact(docs: DataFrame, secrets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in its text replaced by MARK; all rows and columns stay.

    Secrets that overlap are replaced together.
    """
    spans = secrets.groupBy(F.col(id_column).alias("redact_id"), F.col("version").alias("redact_version")).agg(
        _merged(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("redact_spans"))
    text, found = F.col(text_column), F.col("redact_spans")
    start = lambda i: F.coalesce(F.get(found, i)["start"], F.char_length(text))
    stop = lambda i: F.coalesce(F.get(found, i - 1)["stop"], F.lit(0))
    parts = F.transform(F.sequence(F.lit(0), F.size(found)), lambda i: F.substring(text, stop(i) + 1, start(i) - stop(i)))
    rows = docs.join(spans, docs[id_column].eqNullSafe(spans.redact_id) & (F.xxhash64(docs[text_column].cast("string")) == spans.redact_version), "left")
    return rows.withColumn(text_column, F.when(found.isNull(), text).otherwise(F.array_join(parts, MARK))).select(*docs.columns)


def _merged(spans: Column) -> Column:
    """Sorted spans (start, stop), overlapping ones made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when(last["stop"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<start: int, stop: int>>)"), add)


def _spans(data: np.ndarray) -> list[tuple[int, int]]:
    """Start and end bytes of the candidates in a text, in order; they may overlap."""
    edges = np.flatnonzero(np.diff(np.r_[False, _KEY_LIKE[data], False]))
    long = edges[1::2] - edges[::2] >= SHORTEST
    spans = {(a, b) for a, b in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()) if ((data[a:b] >= 48) & (data[a:b] <= 57)).any()}
    for m in _ASSIGNED.finditer(data.tobytes()):
        a, b = m.span(m.lastindex)
        b -= 0 if m.lastindex < 3 else len(m[3]) - len(m[3].rstrip(b"\"',;.)]}"))
        if a < b:
            spans.add((a, b))
    return sorted(spans)


def _corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte pairs within words (kind 0) and of hashed lower-case words (kind 1)."""
    pairs, words = np.zeros(1 << 16, np.int64), np.zeros(1 << WORD_BITS, np.int64)
    for batch in batches:
        for data in byte_views(batch.column("text")):
            if len(data) > 1:
                np.add.at(pairs, *np.unique(data[:-1].astype(np.int64) << 8 | data[1:], return_counts=True))
            np.add.at(words, _cells(word_hashes(data, word_bounds(data)[0], lower=True)), 1)
    for kind, counts in enumerate((pairs, words)):
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), kind, np.int32)), pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["kind", "cell", "n"])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _candidates(batches: Iterator[pa.RecordBatch], transitions: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for i, data in enumerate(byte_views(batch.column("text"))):
            spans = _spans(data)
            characters = np.cumsum((data & 0xC0) != 0x80) if spans else None
            for a, b in spans:
                value = data[a:b]
                start = int(characters[a - 1]) if a else 0
                before = data[max(0, a - 60) : a].tobytes().decode("utf-8", "ignore")
                after = data[b : b + 1].tobytes().decode("utf-8", "ignore")
                rows.append(i)
                found.append({"start": start, "stop": int(characters[b - 1]), "value": value.tobytes().decode("utf-8", "replace"), "before": before}
                             | _features(value, before, after, transitions, common))
        kinds = pa.schema([("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string()), ("before", pa.string()), *((n, pa.float64()) for n in FEATURES)])
        keys = batch.select(["id", "version"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*keys.columns, *pa.RecordBatch.from_pylist(found, kinds).columns], ["id", "version", *kinds.names])


def _features(value: np.ndarray, before: str, after: str, transitions: np.ndarray, common: np.ndarray) -> dict[str, float]:
    digit, upper = (value >= 48) & (value <= 57), (value >= 65) & (value <= 90)
    kind = digit * 1 + upper * 2
    near = before.split()[-3:]
    text, close = value.tobytes().decode("utf-8", "replace"), " ".join(near)
    letter = upper | ((value >= 97) & (value <= 122))
    return {
        "size": math.log(len(value)), "digits": digit.mean(), "capitals": upper.mean(), "changes": (kind[1:] != kind[:-1]).sum() / max(1, len(value) - 1),
        "usual": transitions[value[:-1], value[1:]].sum() / max(1, len(value) - 1), "covered": _covered(value, common),
        "slashes": float((value == 47).sum()), "in_path": float(bool(near) and before[-1:] not in " \n" and "/" in near[-1]),
        "named": float(bool(_NAMES.search(" ".join(near)))), "assigned": float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        "quoted": float(before[-1:] in ("'", '"') and after in ("'", '"')),
        "plainly_named": float(bool(_PLAIN_NAMES.search(close))), "digest": float(bool(_DIGESTS.search(close))),
        "hexadecimal": float(_HEXADECIMAL[value].all()), "breaks": np.isin(value, (45, 47, 95)).mean(), "signs": (~_KEY_LIKE[value]).mean(),
        "letters": letter.sum() / max(1, np.count_nonzero(np.diff(np.r_[False, letter]) & letter)),
        "uuid": float(bool(_UUID.fullmatch(text))), "issued": float(bool(_ISSUED.fullmatch(text))),
    }


def _covered(value: np.ndarray, common: np.ndarray) -> float:
    """The share of a candidate that consists of dictionary words of four letters or more."""
    lowered = BYTES[np.where((value >= 65) & (value <= 90), value + 32, value)]
    longest = np.zeros(len(value), np.int64)
    for at in range(0, len(value), 1 << 16):
        near = lowered[at : at + (1 << 16) + 16]
        for size in range(4, min(16, len(near)) + 1):
            starts = np.arange(min(1 << 16, len(near) - size + 1))
            known = common[_cells(span_hashes(near, starts, starts + size))]
            longest[at + starts[known]] = size
    longest = longest.tolist()
    covered, at = 0, 0
    while at < len(value):
        covered += longest[at]
        at += longest[at] or 1
    return covered / len(value)
