"""URL filter: explicit rules first, then a character model.

Two smoothed variable-order Markov models, one of accepted and one of
rejected URLs, give each character's probability after the longest context
that training saw.  A URL's score is the mean difference of its
log-likelihoods; a threshold calibrated on held-out URLs turns it into a
verdict.  Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlog.session import ensure_checkpoint_dir

CONTEXT = 3
SMOOTHING = 4.0
#: Grams that make up this share of all characters are joined through a broadcast, so that no task gets all rows of one.
FREQUENT_SHARE = 1e-5
BINS_PER_UNIT = 200


def with_host_and_path(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()),
                             "path": F.regexp_extract(url, parts, 2)})


def longest_rule(rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits ``host`` and ``path``, else null.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  Meant for lists of up to some hundred rules.
    """
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def filter_urls(urls: DataFrame, allow: list[str], block: list[str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per URL: id, host, path, rule, score, verdict (allow or block).

    URLs that a rule decides are the labelled examples: four fifths train
    the two models, one fifth (by hash) calibrates the threshold.  Rules look at
    host and path, the models at the whole URL.  ``score`` is null for URLs that
    a rule decides and for null and empty ones, which are blocked.  Without
    examples of both verdicts, all other URLs are allowed.
    """
    ensure_checkpoint_dir(urls.sparkSession)
    ruled = with_host_and_path(urls.select(F.col(id_column).alias("id"), F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url")))
    ruled = ruled.withColumn("rule", longest_rule([*allow, *block]))
    ruled = ruled.withColumn("ruled", F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isNotNull(), "block"))
    ruled = ruled.withColumn("key", F.unhex(F.md5("url")))
    good = (F.col("ruled") == "allow").alias("good")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    labelled = ruled.where("ruled is not null").select("key", F.col("url").alias("text"), good, held_out.alias("held_out"))

    model = train(labelled.where("not held_out")).checkpoint()
    examples = labelled.where("held_out").groupBy("key", "text", "good").agg(F.count("*").alias("n")).checkpoint()
    limit = threshold(examples.join(score(examples, model), "key"))
    open_texts = ruled.where("ruled is null and url <> ''").select("key", F.col("url").alias("text")).distinct().checkpoint()
    scored = score(open_texts, model).withColumnRenamed("key", "scored")
    out = ruled.join(scored, F.col("ruled").isNull() & (F.col("key") == F.col("scored")), "left")
    judged = F.when(F.col("url") == "", "block").when(F.lit(limit is None) | (F.col("score") >= F.lit(limit)), "allow").otherwise("block")
    return out.select(F.col("id").alias(id_column), "host", "path", "rule", "score", F.coalesce("ruled", judged).alias("verdict"))


def _grams(texts: DataFrame, keep: list[str]) -> DataFrame:
    """A row per character: ``gram``, the character with the CONTEXT characters before it."""
    split = texts.where("text <> ''").select(*keep, F.split(F.concat(F.lit("^" * CONTEXT), "text"), "").alias("letters"))
    starts = F.sequence(F.lit(0), F.size("letters") - CONTEXT - 1)
    gram = F.transform(starts, lambda i: F.concat(*[F.get("letters", i + k) for k in range(CONTEXT + 1)]))
    return split.select(*keep, F.explode(gram).alias("gram"))


def train(labelled: DataFrame) -> DataFrame:
    """gram, ratio: the log-likelihood ratio of a gram's last character after the others.

    Counts cover all rows of ``labelled`` (text, good).  Every gram is kept,
    so the model grows with the input; smoothing draws rare ones towards
    their shorter contexts.
    """
    whole = _grams(labelled, ["good"]).groupBy("gram").agg(
        F.count_if("good").alias("a"), F.count_if(~F.col("good")).alias("r")).checkpoint()
    total = whole.agg(F.sum("a"), F.sum("r"), F.count_distinct(F.right("gram", F.lit(1)))).first()
    accepted, rejected, letters = (total[0] or 0, total[1] or 0, (total[2] or 0) + 1)
    levels: list[DataFrame] = []
    for order in range(CONTEXT + 1):
        counts = whole.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        after = Window.partitionBy(F.left("gram", F.lit(order)))
        if order:
            shorter = levels[-1].select(F.col("gram").alias("end"), F.col("pa").alias("qa"), F.col("pr").alias("qr"))
            counts = counts.withColumns({"na": F.sum("a").over(after), "nr": F.sum("r").over(after)})
            counts = counts.join(shorter, F.right("gram", F.lit(order)) == F.col("end"))
        else:
            even = F.lit(1.0 / letters)
            counts = counts.withColumns({"na": F.lit(accepted), "nr": F.lit(rejected), "qa": even, "qr": even})
        smooth = lambda n, of, q: (F.col(n) + SMOOTHING * F.col(q)) / (F.col(of) + SMOOTHING)
        levels.append(counts.select("gram", smooth("a", "na", "qa").alias("pa"), smooth("r", "nr", "qr").alias("pr")).checkpoint())
    ratio = (F.log("pa") - F.log("pr")).alias("ratio")
    return reduce(DataFrame.union, [x.select("gram", ratio) for x in levels])


def score(texts: DataFrame, model: DataFrame) -> DataFrame:
    """key, score: the mean ratio over the characters of each text, for distinct rows of (key, text).

    The model is joined to distinct grams by shuffle, and so are the ratios
    to the characters, except for those of frequent grams.
    """
    seen = _grams(texts, []).groupBy("gram").agg(F.count("*").alias("n"))
    for order in range(CONTEXT + 1):
        known = model.where(F.char_length("gram") == order + 1).select(F.col("gram").alias(f"g{order}"), F.col("ratio").alias(f"r{order}"))
        seen = seen.join(known, F.right("gram", F.lit(order + 1)) == F.col(f"g{order}"), "left")
    longest = F.coalesce(*[f"r{order}" for order in range(CONTEXT, -1, -1)], F.lit(0.0))
    ratios = seen.select("gram", "n", longest.alias("ratio")).checkpoint()
    least = FREQUENT_SHARE * (ratios.agg(F.sum("n")).first()[0] or 0)
    frequent = F.broadcast(ratios.where(F.col("n") >= least).select("gram", "ratio"))
    rare = ratios.where(F.col("n") < least).select("gram", "ratio")
    rows = _grams(texts, ["key"])
    found = rows.join(frequent, "gram").union(rows.join(frequent.select("gram"), "gram", "left_anti").join(rare, "gram"))
    return found.groupBy("key").agg(F.avg("ratio").alias("score"))


def threshold(scored: DataFrame) -> float | None:
    """The score that best separates good from other rows (good, n, score), halfway between them; None without both."""
    bins = scored.groupBy(F.least(F.greatest(F.floor(F.col("score") * BINS_PER_UNIT), F.lit(-20 * BINS_PER_UNIT)), F.lit(20 * BINS_PER_UNIT)).alias("bin")).agg(
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(~F.col("good"), F.col("n")).otherwise(0)).alias("r"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = lambda c: F.coalesce(F.sum(c).over(below), F.lit(0)) / F.nullif(F.sum(c).over(whole), F.lit(0))
    gap = F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))
    best = bins.select("bin", gap.alias("gap"), (share("r") - share("a")).alias("gain")).where("gain is not null").orderBy(F.desc("gain"), "bin").first()
    return None if best is None else (best["gap"] + best["bin"]) / 2 / BINS_PER_UNIT
