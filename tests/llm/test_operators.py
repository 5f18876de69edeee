"""Each operator against a plain version of itself, on small rows that hold odd cases.

All texts, addresses and credentials here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlog.llm import bpe, cross_polytope, exact_topk, language_id, mixing, secret_scan, substring_dedup, url_filter, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, found string, at int"


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def documents(spark, texts, **columns):
    """Rows with columns whose names the operators use inside."""
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), "x", 7) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    base = words(1, 200)
    near = [w if i % 40 else "changed" for i, w in enumerate(base)]
    return [(0, " ".join(base)), (1, " ".join(near)), (2, " ".join(base).upper()), (3, None), (4, ""), (5, " \n\t "), (6, "one two"),
            (7, "One\ttwo"), (8, " ".join(words(2, 120) + base[50:130] + words(3, 60))), (9, "same " * 300), (10, "same " * 90),
            (11, " ".join(words(4, 49))), (12, " ".join(words(4, 49) + ["é", "\u00a0", "漢字"])), (None, " ".join(base)), (0, " ".join(base))]


@pytest.mark.parametrize("largest", [10**6, 100])
def test_repeated_passages(spark, largest):
    texts = odd_texts()
    first, want = {}, []
    for i, text in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        w = WORD.findall(text or "")
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, text in texts:
        w = WORD.findall(text or "")
        gone = set()
        for k in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        want.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    out = substring_dedup.remove_repeats(documents(spark, texts), largest_anchor=largest, shard_words=300)
    got = [(str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept_text"]) for r in out.collect()]
    assert sorted(got) == sorted(want)
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0


def test_encoding_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = [*odd_texts(), (20, "It's we'll  two   spaces\n\n new.\tTab 12ab3 a1<|endoftext|> b <|endoftext|>x "), (21, "é\u0301ñΩabcΩ x²y \u2003wide\x1c\x85\u00a0end"),
             (22, "a" * 70_000), (23, "  "), (24, "'tis o'clock''s 's't \U0001f600\U0001f600 ...!!! (a)_b-c"), (25, "\n\n\nA\r\n \r\nB")]
    ids = bpe.encode(documents(spark, texts), file)
    got = {(r["doc_id"], r["ids"] and bytes(r["ids"])) for r in ids.collect()}
    expected = {(i, np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()) for i, t in texts}
    assert {(i, b or b"") for i, b in got} == expected
    assert sorted((str(r["doc_id"]), r["text"]) for r in bpe.decode(ids, file).collect()) == sorted((str(i), t or "") for i, t in texts)


def test_rare_words_find_their_place(spark, monkeypatch):
    monkeypatch.setattr(bpe, "FREQUENT", 3)
    test_encoding_round_trip(spark)


def test_encoding_shuffles_no_texts(spark, monkeypatch):
    monkeypatch.setattr(bpe, "FREQUENT", 3)
    ids = bpe.encode(documents(spark, odd_texts()), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert "Exchange" not in ids._jdf.queryExecution().executedPlan().toString()


def test_frequent_words_are_no_python_objects():
    n = 100_000
    top = pa.table({"hash": np.arange(n), "ids": pa.array([i.to_bytes(4, "little") for i in range(n)])})
    tracemalloc.start()
    frequent = bpe.Frequent(top)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * n
    assert frequent.table.join(np.array([7, n, n - 1])).tolist() == [7, n - 1]


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = lambda text: plain.encode(text, add_special_tokens=False).ids
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x00", "\u0085", "\u00a0", "\u2003", "\u2028", "\u3000", "\u200b", "é", "É", "×", "œ", "а", "e\u0301",
             "foo", "Bar", "'s", "'ll", "'", "12", ",", "!", "\u201d", "中文", "。", "😀", "<|endoftext|>", "<|", "|>", "endoftext"]
    pick = random.Random(1)
    for _ in range(1500):
        texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3)]
        split = bpe.Words([t.encode() for t in texts])
        found = [w.decode() for w in split.take(np.arange(len(split.starts)))]
        for i, text in enumerate(texts):
            own = [w for w, of in zip(found, split.text) if of == i]
            assert "".join(own) == text and sum(map(ids, own), []) == ids(text)


def vectors(spark, n=300, size=20):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), "x", 1.5) for i, v in enumerate(rng.standard_normal((n, size)))]
    rows += [(n, rows[0][1], "x", 0.0), (n + 1, None, "x", 0.0), (n + 2, [float("nan")] * size, "x", 0.0), (n + 3, [None] * size, "x", 0.0),
             (n + 4, [], "x", 0.0), (n + 5, [1.0, -2.0], "x", 0.0), (None, rows[1][1], "x", 0.0), (5, rows[5][1], "x", 0.0)]
    usable = {i: np.r_[v, np.zeros(size - len(v))] for i, v, *_ in rows if i is not None and v and v[0] is not None and v[0] == v[0]}
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string, score double"), usable


def ranked(usable, query, k):
    scores = sorted((-float(v @ usable[query]), i) for i, v in usable.items() if i != query)
    return [i for _, i in scores[:k]]


def test_exact_search(spark):
    frame, usable = vectors(spark)
    scaled = {i: np.floor(v * 256) for i, v in usable.items()}
    got = {}
    for r in exact_topk.top_k(frame, F.col("vec_id") % 10 == 0, 5, scale=256).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == int(scaled[r["query_id"]] @ scaled[r["vec_id"]])
    assert got == {q: ranked(scaled, q, 5) for q in scaled if q % 10 == 0}
    assert exact_topk.top_k(frame.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_exact_search_never_broadcasts_its_blocks(spark):
    found = exact_topk.top_k(vectors(spark)[0], F.col("vec_id") % 10 == 0, 5)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("bucket_rows", [256, 1])
def test_approximate_search(spark, bucket_rows):
    frame, usable = vectors(spark)
    frame = frame.union(spark.createDataFrame([(1000, [0.0] * 20, "x", 0.0)], frame.schema))  # a zero vector takes no part
    got = {}
    for r in cross_polytope.nearest(frame, F.col("vec_id") % 5 == 0, 10, bucket_rows=bucket_rows).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert r["score"] == pytest.approx(usable[r["query_id"]] @ usable[r["vec_id"]])
    recall = [len(got[q] & set(ranked(usable, q, 10))) / 10 for q in usable if q % 5 == 0]
    assert np.mean(recall) >= 0.9 and 1000 not in got
    assert cross_polytope.nearest(frame.limit(0), F.col("vec_id") % 5 == 0, 10).count() == 0


def test_few_vectors_are_all_found(spark):
    frame, usable = vectors(spark, n=12)
    got = cross_polytope.nearest(frame, F.lit(True), 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(usable, len(usable) - 1)


@pytest.mark.parametrize("rows", [10**5, 10**6, 10**8])
def test_buckets_follow_the_number_of_vectors(rows):
    axes = cross_polytope.bucket_axes(rows, 64, 256)
    assert 128 <= rows / np.prod([2 * n for n in axes]) <= 256 or len(axes) == 2 and axes[1] == 1
    unit = np.random.default_rng(4).standard_normal((30, 64))
    signs = np.random.default_rng(5).choice([-1.0, 1.0], (3, 3, 64))
    turned = [cross_polytope.rotate(unit, flips) for flips in signs[:2]]
    ends = [np.concatenate([t[:, :n], -t[:, :n]], axis=1) for t, n in zip(turned, (64, 4))]
    sums = (ends[0][:, :, None] + ends[1][:, None, :]).reshape(30, -1)
    near = cross_polytope.nearest_buckets(unit, signs, [64, 4], 25)
    assert np.array_equal(np.sort(near, axis=1), np.sort(np.argsort(-sums, axis=1)[:, :25], axis=1))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives(spark, tmp_path, compression):
    pages = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n\r\nx"), (None, "u", "<p>é</p>"), (6, "u", "a" * 100_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("size", F.lit("clash"))
    path = str(tmp_path / "warc")
    warc.write_warc(frame, path, compression=compression)
    records = warc.read_warc(spark, path)
    got = {r["record_id"]: r for r in records.collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        r, payload = got[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        assert r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload_bytes"] == len(payload) and bytes(r["payload"]) == (payload if i in (2, 4, 5, 6) else b"")
        assert r["refers_to"] == {1: "<urn:page:2>", None: "<urn:page:2>", 3: "<urn:page:4>"}.get(i)
    assert records.where("record_type = 'revisit'").count() == 3
    assert warc.read_warc(spark, path, "record_type string, target_uri string").where("record_type = 'response' and target_uri = 'u'").count() == 3


def test_url_filter(spark):
    good = [f"https://x{i}.org/news/{i}" for i in range(100)]
    bad = [f"http://y{i}.com/casino/{i}?a#b" for i in range(100)]
    odd = [None, "", "no scheme", "HTTP://Sub.ORG/x", "x://org", "x://org/", "a://b.net/news/7", "a://b.net/casino/7", "http://h.net/" + "a" * 20_000]
    frame = spark.createDataFrame(list(enumerate([*good, *bad, *odd])), "page_id long, url string").withColumn("text", F.lit("clash"))
    got = [r for r in url_filter.filter_urls(frame, ["org/"], ["com/casino/"]).orderBy("page_id").collect()]
    assert len(got) == 209 and all(r["verdict"] == ("allow" if r["page_id"] < 100 else "block") for r in got[:200])
    rest = got[200:]
    assert [(r["host"], r["path"], r["rule"]) for r in rest[:6]] == [
        ("", "", None), ("", "", None), ("", "", None), ("sub.org", "/x", "org/"), ("org", "", None), ("org", "/", "org/")]
    assert [r["verdict"] for r in rest[6:8]] == ["allow", "block"]


def test_url_filter_reads_whole_urls(spark):
    good = [f"https://x{i}.org/page?topic=news{i}" for i in range(100)]
    bad = [f"https://y{i}.com/page?topic=casino{i}" for i in range(100)]
    rest = ["https://b.net/page?topic=news7", "https://b.net/page?topic=casino7", "b.net/page?topic=news7", "b.net/page#casino7"]
    frame = spark.createDataFrame(list(enumerate([*good, *bad, *rest])), "page_id long, url string")
    got = url_filter.filter_urls(frame, ["org/"], ["com/"]).where("page_id >= 200").orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["allow", "block", "allow", "block"]


def test_url_model_keeps_rare_patterns(spark, monkeypatch):
    usual = spark.range(4000).select(F.lit("a" * 100).alias("text"), (F.col("id") % 2 == 0).alias("good"))
    model = url_filter.train(usual.union(spark.createDataFrame([("~+~+", True)] * 2, usual.schema))).checkpoint()
    ratios = {r["gram"]: r["ratio"] for r in model.collect()}
    assert ratios["~+~+"] > 0
    texts = spark.createDataFrame([(1, "a~+~+"), (2, "aaaa"), (3, "漢+")], "key long, text string")
    for share in (0, 1e-5, 2):
        monkeypatch.setattr(url_filter, "FREQUENT_SHARE", share)
        got = {r["key"]: r["score"] for r in url_filter.score(texts, model).collect()}
        for key, text in ((1, "a~+~+"), (2, "aaaa"), (3, "漢+")):
            full = "^^^" + text
            best = [next((ratios[full[i - n : i]] for n in (4, 3, 2, 1) if full[i - n : i] in ratios), 0.0) for i in range(4, len(full) + 1)]
            assert got[key] == pytest.approx(sum(best) / len(best))


def test_languages(spark):
    pick = random.Random(5)
    parts = {"en": ["the", "ing", "and", "er", "tion"], "fr": ["eau", "que", "ais", "é", "oui"]}
    texts = [(i, " ".join("".join(pick.choice(parts[lang]) for _ in range(3)) for _ in range(40))) for i in range(200) for lang in [("en", "fr")[i % 2]]]
    docs = documents(spark, texts, lang={i: ("en", "fr")[i % 2] for i in range(200)})
    learned = language_id.learn(docs.where("doc_id < 150"))
    got = {r["doc_id"]: r for r in language_id.predict(docs, learned).collect()}
    assert np.mean([got[i]["lang_pred"] == ("en", "fr")[i % 2] for i in range(150, 200)]) >= 0.98
    odd = language_id.predict(documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "THE " * 100_000)]), learned).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd] == ["und", "und", "und", "en"] and all(0 <= r["score"] <= 1 for r in odd)
    nothing = language_id.learn(documents(spark, []))
    assert language_id.predict(docs, nothing).select("lang_pred").distinct().collect()[0][0] == "und"


def test_languages_match_exact_trigram_sets(spark):
    pick = random.Random(8)
    letters = {"a": "abcdefgh", "b": "efghijkl", "c": "ijklmnép"}
    lang = {i: "abc"[i % 3] for i in range(120)}
    texts = [(i, " ".join("".join(pick.choice(letters[lang[i]]) for _ in range(4)) for _ in range(30)) + " 12!") for i in range(120)]

    def trigrams(text):
        low = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
        return [low[i - 1 : i + 2] for i in range(1, len(low) - 1) if low[i] != " "]

    counts = {name: Counter(g for i, t in texts if i < 90 and lang[i] == name for g in trigrams(t)) for name in letters}
    shares = {name: {g: n / sum(c.values()) for g, n in c.items()} for name, c in counts.items()}
    typical = {name: {g for g, x in own.items() if x >= language_id.LEAST_SHARE and x >= language_id.LEAST_OF_BEST * max(s.get(g, 0) for s in shares.values())}
               for name, own in shares.items()}
    docs = documents(spark, texts, lang=lang)
    got = {r["doc_id"]: r for r in language_id.predict(docs, language_id.learn(docs.where("doc_id < 90"))).collect()}
    for i, text in texts:
        found = trigrams(text)
        exact = {name: np.mean([g in typical[name] for g in found]) for name in letters}
        assert got[i]["lang_pred"] == max(exact, key=exact.get) and got[i]["score"] == pytest.approx(max(exact.values()), abs=0.03)


def test_empty_tables(spark, tmp_path):
    import corpus_pipeline

    docs = documents(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "warc"))
    assert warc.read_warc(spark, str(tmp_path / "warc")).count() == 0
    assert url_filter.filter_urls(pages, ["org/"], ["com/"]).count() == 0
    assert secret_scan.find_secrets(docs).count() == 0
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert bpe.decode(bpe.encode(docs, file), file).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_secrets(spark):
    pick = random.Random(6)
    hexes = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n - 1)) + "a"
    texts = [(i, f"é some text password = \"{hexes(32)}\" and order {pick.randrange(10**15, 10**16)} ok") for i in range(60)]
    texts += [(60, None), (61, ""), (62, "no candidates"), (None, f"token={hexes(40)}")]
    docs = documents(spark, texts)
    candidates = secret_scan.find_candidates(docs)
    labelled = candidates.withColumn("is_secret", secret_scan.settled_by_format())
    secrets = secret_scan.scan(candidates, labelled.where("doc_id < 40"))
    clean = secret_scan.redact(docs, secrets)
    assert clean.columns == docs.columns and clean.count() == len(texts)
    for r in clean.collect():
        before = dict(texts)[r["doc_id"]]
        assert r["text"] == (before and re.sub(r"[0-9a-f]*[a-f][0-9a-f]{15,}[0-9a-f]*(?=\"|$)", secret_scan.MARK, before))


def test_assigned_values_are_candidates(spark):
    # Made-up credentials.
    values = ["hunter2secret", "abcdefghijklmnopqrstuvwxyzabcdef", "p@ss!w0rd#é", "x1", "ab!cdefghijklmnopq123456?z"]
    texts = [f'é password = "{values[0]}" ok', f"api_key: '{values[1]}'", f"DB_PASSWORD={values[2]}, next", f'{{"token":"{values[3]}","n":1}}', f'secret="{values[4]}"']
    docs = documents(spark, list(enumerate(texts)))
    found = secret_scan.find_candidates(docs).checkpoint()
    assert {(r["doc_id"], r["value"]) for r in found.collect()} == {*enumerate(values), (4, "cdefghijklmnopq123456")}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, found).collect()}
    assert clean == {i: text.replace(values[i], secret_scan.MARK) for i, text in enumerate(texts)}


def test_no_secret_among_labels(spark):
    docs = documents(spark, [(i, f"order {10**15 + i} is in /srv/data/orders-2024/part-{i}") for i in range(20)])
    found = secret_scan.find_candidates(docs).checkpoint()
    assert found.count() > 20 and secret_scan.scan(found, found.withColumn("is_secret", secret_scan.settled_by_format())).count() == 0


def test_secrets_of_every_kind(spark):
    # Made-up text and credentials; the forest has seen none of them.
    clean = ["installed in /usr/lib/python3/dist-packages today", "fixed by 3f2a9c81d07be4565a1c9e0f7b2d48c6a91e03fd last week", "request 7d1f0c3a-52be-4c19-9a70-e1b6d2f48c35 failed",
             "https://www.example.org/news/2021/03/covid-19-vaccination-programme", "sha256: 9b1c4de7a2f0835b6c1d9e7f40a2b8c35d6e1f907a4b2c8d3e5f60718293a4bc", "the covid-19-vaccination-programme began",
             "order 4929301844720183 shipped"]
    secret = ['password = "hunter2secret"', 'api_key = "abcdefghijklmnopqrstuvwxyzabcdef"', "DB_PASSWORD=Tr7!xq@9Lm#2", 'token = "5be1c09f7a3d2468e0b1f5a79c3d8e6042b7f19a"']
    docs = documents(spark, list(enumerate([*clean, *secret]))).checkpoint()
    found = {r["doc_id"] for r in secret_scan.find_secrets(docs).collect()}
    usage = secret_scan.learn_usage(docs)
    held_out = secret_scan.examples(spark, usage, seed=2).withColumn("doc_id", F.monotonically_increasing_id()).checkpoint()
    judged = secret_scan.scan(held_out, held_out.limit(0), examples=secret_scan.examples(spark, usage)).select("doc_id", F.lit(True).alias("said"))
    right = F.avg((F.coalesce("said", F.lit(False)) == F.col("is_secret")).cast("int"))
    accuracy = {r["kind"]: r["right"] for r in held_out.join(judged, "doc_id", "left").groupBy("kind").agg(right.alias("right")).collect()}
    assert len(accuracy) == 15 and min(accuracy.values()) >= 0.9, accuracy
    assert found == set(range(len(clean), len(docs.collect())))


def test_mix(spark):
    texts = [(i, " ".join(["w"] * (i % 7 * 10))) for i in range(200)] + [(200, None), (200, None), (None, "a b c")]
    sources = {i: ("b", "a", None, "c")[i % 4] for i in range(150)} | {i: "b" for i in range(150, 201)}
    docs = documents(spark, texts, source=sources)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, total = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        total[r["source"]] = (r["source_size"], r["target"])
    assert all(taken[s] == int(target) and target <= 2 * size for s, (size, target) in total.items())
    assert sum(t for _, t in total.values()) == pytest.approx(1.5 * sum(s for s, _ in total.values()))
    sizes = {r["source"]: r["source_size"] for r in rows}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, left, open_sources = {}, 1.5 * sum(sizes.values()), set(order)
    while open_sources:  # sources at their limit leave the rest to the others
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] >= 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if s in full else level * weight[s] for s in full or open_sources}
        left -= sum(want[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert {s: t for s, (_, t) in total.items()} == pytest.approx(want)
    assert mixing.materialise(docs, mixing.mix_sources(docs)).columns == docs.columns
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, str(data_dir / "odd"))
    assert out.count() > 0 and out.where("n_tokens = 0").count() == 0


def test_pipeline_mixes_rows_without_an_id(spark):
    import corpus_pipeline

    texts = [(i if i % 2 else None, f"row {i} of ten words a b c d e") for i in range(400)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, texts), "")
    assert abs(mixed.count() - 600) <= 1 and mixed.distinct().count() == 400


def test_texts_with_equal_checksums_stay_apart(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["plumless", "buckeroo", "-" * 60, "-" * 60 + " a"]  # the first two have the same CRC-32
    ids = bpe.encode(documents(spark, [(None, t) for t in texts]), file)
    assert sorted(r["text"] for r in bpe.decode(ids, file).collect()) == sorted(texts)


def test_letters_of_every_plane():
    assert all(language_id._letters()[ord(c)] for c in "aÉ漢\U00031350") and not language_id._letters()[ord("1")]


def test_pipeline_keeps_one_row_of_each_group(spark):
    import corpus_pipeline

    a, b, c, d = (" ".join(words(seed, 80)) for seed in (11, 12, 13, 14))
    texts = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (4, ""), (None, None), (None, a)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, texts), "")
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(
        map(str, [(1, a), (None, b), (2, c), (3, d), (4, ""), (None, None)]))


def test_empty_archive_files_hold_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "text")], "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "w"))
    (tmp_path / "w" / "a-first.warc").write_bytes(b"")
    assert [r["payload_bytes"] for r in warc.read_warc(spark, str(tmp_path / "w")).collect()] == [4]


def test_archive_stores():
    assert [warc.store_uri(p) for p in ("s3a://b/x", "s3n://b/x", "s3://b/x", "hdfs://h/s3a://", "/a")] == ["s3://b/x", "s3://b/x", "s3://b/x", "hdfs://h/s3a://", "/a"]
