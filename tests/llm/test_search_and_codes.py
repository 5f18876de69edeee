"""Encoding by merge ranks, vector codes and lexical search, each against a plain version of itself.

All texts and vectors here are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from offerlog.llm import lexical_search, rank_bpe, vector_codes

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PARTS = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x00", "\u0085", " ", " ", "　", "​", "é", "ß", "Ω", "é", "²", "٣", "foo", "Bar", "the",
         "'s", "'st", "'re", "'r", "'ll", "'l", "'LL", "'", "''s", "12", "7", ",", "...", "中文", "。", "😀", "\U0001f468‍\U0001f469", "<|endoftext|>", "Ɤ", "\U00016d40"]


def plain_encoder():
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("plain", pat_str=rank_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ranks_encode_like_the_plain_encoder(spark):
    plain, pick = plain_encoder(), random.Random(5)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "a" * 70_000, " " * 5000, "word " * 50_000, "x1 'tis\n\n" * 30_000, "same", "same"]
    frame = spark.createDataFrame([(i % 2500, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, ids int")
    ids = rank_bpe.encode(frame, RANKS)
    want = sorted((i % 2500, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in enumerate(texts))
    assert sorted((r["doc_id"], bytes(r["ids"])) for r in ids.collect()) == want
    back = rank_bpe.decode(ids, RANKS)
    assert sorted((r["doc_id"], bytes(r["content"])) for r in back.collect()) == sorted((i % 2500, (t or "").encode()) for i, t in enumerate(texts))
    assert rank_bpe.encode(frame.limit(0), RANKS).count() == 0


def test_long_texts_are_cut_without_changing_their_tokens(monkeypatch):
    monkeypatch.setattr(rank_bpe, "CHUNK_BYTES", 40)
    plain, pick, known = plain_encoder(), random.Random(6), rank_bpe.Vocabulary(RANKS)
    import pyarrow as pa

    texts = ["".join(pick.choices(PARTS, k=60)) for _ in range(300)]
    got = [np.frombuffer(b, "<u4").tolist() for b in rank_bpe._texts_ids(pa.array(texts), known)]
    assert got == [plain.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("n", [0, 1, 2, 9, 5000])
def test_perfect_hash_gives_every_key_its_own_slot(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64)
    assert sorted(rank_bpe.PerfectHash(keys).slots(keys).tolist() if n else []) == list(range(n))


@pytest.mark.parametrize("n, width", [(400, 20), (3, 8), (0, 8)])
def test_vector_codes(spark, n, width):
    rng = np.random.default_rng(n)
    rows = [(i * 7 % 401, np.round(v, 1).tolist(), "x", 1) for i, v in enumerate(rng.standard_normal((n, width)))]
    rows += [(900, None, "x", 1), (901, [1.0, None], "x", 1), (902, [float("nan")] * width, "x", 1), (903, [float("inf")], "x", 1)]
    rows += [(950, [1.5, -2.25], "x", 1), (5, [0.0] * width, "x", 1), (951, [], "x", 1)] if n == 400 else []
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, error int")
    out, books = vector_codes.compress(frame, parts=4, entries=16, rounds=2)

    usable = [(i, np.floor(256 * np.r_[v, np.zeros(width - len(v))]).astype(int)) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0], r[1].tolist()))
    size, want = width // 4, {}
    for part in range(4):
        own = [v[part * size : (part + 1) * size] for _, v in usable]
        book = [v.tolist() for v in own[:16]]
        nearest = lambda v: min((sum((int(x) - y) ** 2 for x, y in zip(v, e)), k) for k, e in enumerate(book))
        for _ in range(2):
            assigned = [nearest(v)[1] for v in own]
            book = [[sum(int(v[j]) for v, a in zip(own, assigned) if a == k) // assigned.count(k) for j in range(size)] if k in assigned else e for k, e in enumerate(book)]
        want[part] = [nearest(v) for v in own]
        if n:
            assert books.entries[part].tolist() == book
    expected = sorted((i, bytes(want[p][r][1] for p in range(4)), sum(want[p][r][0] for p in range(4))) for r, (i, _) in enumerate(usable))
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in out.collect()) == expected


def plain_search(docs, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: term.findall((text or "").translate(lower))
    counts = [(i, Counter(split(t))) for i, t in docs]
    total, words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = {}
    for i, text in queries:
        if i is not None:
            wanted.setdefault(i, set()).update(split(text))
    for query, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * total // max(1, words)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score and i is not None:
                scores.append((-score, i))
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("group_terms", [lexical_search.GROUP_TERMS, 40])
def test_lexical_search(spark, group_terms):
    pick = random.Random(8)
    known = [f"w{i}" for i in range(60)] + ["É", "é", "the", "The", "naïve", "x_y"]
    text = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choices(known, weights=range(len(known), 0, -1), k=n))
    docs = [(i, text(pick.randint(1, 80))) for i in range(400)] + [(400, None), (401, ""), (402, "?!"), (None, "w1 w2 the"), (7, "w1"), (403, "w3 " * 4000)]
    docs += [(500 + i, docs[3][1]) for i in range(30)]
    queries = [(i, text(25)) for i in range(12)] + [(20, None), (21, "... "), (22, "absent"), (None, "w1"), (3, "w1 w5"), (23, "w1 w2 w3 w4 w5 w6")]
    frames = [spark.createDataFrame([(*r, "x", 1) for r in rows], f"{name} long, text string, item string, score int") for rows, name in ((docs, "doc_id"), (queries, "item_id"))]
    got = lexical_search.search(*frames, k=50, group_terms=group_terms)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_search(docs, queries, 50))
    assert lexical_search.search(frames[0].limit(0), frames[1]).count() == 0 and lexical_search.search(frames[0], frames[1].limit(0)).count() == 0


def test_shared_sets_make_up_every_query():
    pick = random.Random(9)
    sets = [pick.getrandbits(60) & pick.getrandbits(60) for _ in range(40)] + [0, 7, 7]
    nodes = lexical_search.share(sets)

    def members(node):
        own, others = nodes[node]
        assert all(o > node for o in others)
        parts = [own, *map(members, others)]
        assert sum(p.bit_count() for p in parts) == (whole := sum(parts)).bit_count()  # nothing is counted twice
        return whole

    assert [members(i) for i in range(len(sets))] == sets
    assert sum(own.bit_count() + len(others) for own, others in nodes) < sum(s.bit_count() for s in sets)
