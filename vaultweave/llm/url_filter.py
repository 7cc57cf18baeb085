"""URL filter: site rules first, then a ratio of character language models.

URLs that a rule allows or blocks train one smoothed variable-order Markov model each.
Every other URL is judged by the difference of its log-likelihoods under the two models,
divided by its length, against a threshold calibrated on URLs held out of the training.

A character's probability depends on the characters before it, so each URL is cut into
windows of ``CONTEXT`` characters and the one that follows.  All counts of shorter contexts
are sums over the distinct windows, and each distinct window is scored only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.llm.tables import read_table, stored

# (verdict, host with its subdomains, start of the path); the longest fitting rule wins.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
CONTEXT = 5
# Characters that any URL character is one of, for a context never seen.
_ALPHABET = 128
# One in so many ruled URLs calibrates the threshold instead of training.
_HOLD_OUT = 5
_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _SMALL), path


def _fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    ranked = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    return F.coalesce(*[
        F.when(((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(start),
               F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, site, start in ranked])


def _windows(urls: DataFrame) -> DataFrame:
    """One row per character of a URL: ``window``, its ``CONTEXT`` characters before and itself.

    Contexts are padded at the start; the end of a URL counts as a character.
    """
    padded = F.concat(F.lit("\x02" * CONTEXT), F.col("address"), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("address") + 1)
    return urls.withColumn("padded", padded).withColumn("place", F.explode(places)).withColumn(
        "window", F.expr(f"substring(padded, place, {CONTEXT + 1})")).drop("padded", "place")


def _suffixes(windows: DataFrame) -> DataFrame:
    """Each window with its ``context`` of every length from 0 to ``CONTEXT``, and the ``next`` character."""
    return (windows.withColumn("next", F.right("window", F.lit(1)))
            .withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))))
            .withColumn("context", F.expr(f"substring(window, {CONTEXT + 1} - length, length)")))


def score_windows(windows: DataFrame) -> DataFrame:
    """``ratio`` of each distinct ``window``: its log-likelihood if accepted less that if rejected.

    ``windows`` has the counts ``good`` and ``bad`` of each distinct window.  Probabilities
    are interpolated from the shortest context to the longest (Witten and Bell): a context
    seen ``n`` times before ``t`` different characters trusts its own counts with weight
    n / (n + t) and the next shorter context with the rest.  A context never seen adds nothing.
    """
    parts = _suffixes(windows)
    counts = parts.groupBy("context", "next").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    contexts = counts.groupBy("context").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
        F.count_if(F.col("good") > 0).alias("kinds_good"), F.count_if(F.col("bad") > 0).alias("kinds_bad"))
    steps = (parts.select("window", "length", "context", "next").join(counts, ["context", "next"])
             .join(contexts, "context"))

    def likelihood(kind: str) -> Column:
        def longer(chance: Column, step: Column) -> Column:
            seen, kinds = step[f"all_{kind}"], step[f"kinds_{kind}"]
            return F.when(seen > 0, (step[kind] + kinds * chance) / (seen + kinds)).otherwise(chance)

        return F.log(F.aggregate("steps", F.lit(1 / _ALPHABET), longer))

    # A window has CONTEXT + 1 steps, so the list is short.
    return (steps.groupBy("window").agg(F.array_sort(F.collect_list(F.struct(
        "length", "good", "bad", "all_good", "all_bad", "kinds_good", "kinds_bad"))).alias("steps"))
        .select("window", (likelihood("good") - likelihood("bad")).alias("ratio")))


def _threshold(scored: DataFrame) -> float | None:
    """The score that best parts held-out accepted from rejected URLs; null without both kinds.

    Scores are rounded to hundredths, so the table looked at is small at any size.
    """
    steps = (scored.groupBy(F.round("score", 2).alias("score"))
             .agg(F.count_if(F.col("label") == "allow").alias("good"),
                  F.count_if(F.col("label") == "block").alias("bad")).orderBy("score").collect())
    good, bad = sum(s.good for s in steps), sum(s.bad for s in steps)
    if not good or not bad:
        return None
    best, threshold, lost, caught = -1.0, 0.0, 0, 0
    for here, after in zip(steps, [*steps[1:], None], strict=True):
        lost, caught = lost + here.good, caught + here.bad
        gain = caught / bad - lost / good
        if gain > best:
            best, threshold = gain, (here.score + after.score) / 2 if after else here.score + 0.005
    return threshold


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Allow or block every page by its ``url``.

    Adds ``host``, ``path``, the ``rule`` that decided (null if none fits), ``score`` (the
    models' log-likelihood difference per character) and ``verdict``.  Without a fitting
    rule a URL is blocked if its score is below the calibrated threshold.  A null or empty
    URL scores 0 and is allowed, and so is every URL if no rule names both kinds.  Repeated
    URLs are judged alike; every row of ``pages`` stays, with its ``page_id``.
    """
    named = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    ruled = (named.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))
             .withColumn("fit", _fitting_rule(RULES if rules is None else rules))
             .withColumn("address", F.coalesce("url", F.lit(""))))
    # The same address always has the same rule, so it is scored once, weighted by its pages.
    urls = stored(ruled.groupBy("address").agg(F.any_value("fit.verdict").alias("label"),
                                               F.count(F.lit(1)).alias("pages")), "urls")
    held_out = F.pmod(F.xxhash64("address"), F.lit(_HOLD_OUT)) == 0
    trains = F.when(~held_out, F.col("label"))
    counted = _windows(urls.withColumn("trains", trains)).groupBy("window").agg(
        F.sum(F.when(F.col("trains") == "allow", F.col("pages")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("trains") == "block", F.col("pages")).otherwise(0)).alias("bad"))
    model = stored(score_windows(stored(counted, "url_windows")), "url_model")
    scores = stored(_windows(urls.select("address", "label")).join(model, "window")
                    .groupBy("address").agg(F.avg("ratio").alias("score"), F.any_value("label").alias("label")),
                    "url_scores")
    threshold = _threshold(scores.where(held_out & F.col("label").isNotNull()))
    by_model = F.when((F.col("address") != "") & (F.col("score") < F.lit(threshold)), "block").otherwise("allow")
    return ruled.join(scores.drop("label"), "address").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_model).alias("verdict"), "score")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"))
