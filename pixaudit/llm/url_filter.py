"""Allow or block URLs by explicit rules and, elsewhere, by the words in them.

Host names are often several words written together.  A unigram model of the
words on the pages themselves splits each host label into its likeliest words
(Viterbi), and a multinomial naive Bayes classifier scores the words of host
and path.  It learns from the pages themselves: hosts whose name holds one of
a few words that mark unwanted sites are its examples of what to block, all
others of what to allow.  So it also finds the words that go with the marks.

A URL that is NULL or has no ``://`` has an empty host and path, fits no rule
and is allowed, as is every URL when no host holds a marked word.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixaudit.llm.frames import stored

LONGEST_WORD = 63  # letters that a label of a host name can have
# Words in host names that mark sites without text worth keeping.
UNWANTED = ("adult", "ads", "bet", "betting", "bingo", "casino", "cheap", "clickbait", "coupon", "crack", "dating", "escort",
            "gambling", "hack", "jackpot", "keygen", "loan", "loans", "lottery", "nude", "payday", "pharma", "pills", "poker",
            "porn", "proxy", "replica", "sex", "slots", "spam", "torrent", "viagra", "warez", "webcam", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path prefix) that fits a host or one of its parents, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is tested first
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segment(label: str, counts: dict[str, int], total: int, names: frozenset[str] = frozenset(UNWANTED)) -> list[str]:
    """The likeliest words that written together give ``label``.

    An unknown string of n letters has the probability 10 / (total * 10**n);
    ``names`` are words that count as seen ten times where the text lacks them.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = label[start:end]
            seen = counts.get(word, 10 if word in names else 0)
            cost = math.log(seen / total) if seen else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(max(options))
    words, end = [], len(label)
    while end:
        start = best[end][1]
        words.append(label[start:end])
        end = start
    return words[::-1]


def word_counts(text: Column, df: DataFrame) -> DataFrame:
    """How often each word of a-z occurs in ``text``, markup left out."""
    plain = F.lower(F.regexp_replace(text, r"(?s)<(script|style)\b.*?</\1\s*>|<[^>]*>", " "))
    return (df.select(F.explode(F.regexp_extract_all(plain, F.lit("[a-z]+"), F.lit(0))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host`` and ``host_words``: the words of its labels, in order."""
    labels = hosts.select("host", F.posexplode(F.split("host", r"[^a-z0-9]+")).alias("at", "label")).where("label != ''")
    names = labels.select("label").distinct()
    # Only words that occur inside a label can be part of its split.
    starts = names.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("from"))
    longest = F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("from") + 1)
    parts = (starts.select("label", "from", F.explode(F.sequence(F.lit(1), longest)).alias("n"))
             .select("label", F.expr("substring(label, from, n)").alias("word")).distinct())
    known = parts.join(counts, "word").groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1)).alias("total"))

    @F.pandas_udf("array<string>")
    def words(label: pd.Series, known: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([segment(a, dict(b) if b is not None else {}, c) for a, b, c in zip(label, known, total)], dtype=object)

    split = (names.join(known, "label", "left").crossJoin(F.broadcast(total))
             .select("label", words("label", "known", "total").alias("words")))
    ordered = F.array_sort(F.collect_list(F.struct("at", "words")))
    return (labels.join(split, "label").groupBy("host")
            .agg(F.flatten(F.transform(ordered, lambda x: x["words"])).alias("host_words")))


def judge(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
          text_col: str = "html", unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_odds``.

    ``rules`` maps a host and path prefix such as ``example.org/ads/`` to
    ``allow`` or ``block``.  ``block_odds`` is the classifier's log odds of
    block against allow, which decide where no rule fits.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # Numbers are alike as words, so that few different shapes have to be scored.
    urls = (urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shape", F.regexp_replace(F.translate("path", UPPER, LOWER), "[0-9]+", "0")))
    given = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))

    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("pages"))
    words = host_words(shapes.select("host").distinct(), stored(word_counts(F.col(text_col), pages), "words"))
    marked = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    path_words = F.filter(F.split("shape", r"[^\p{L}\p{N}]+"), lambda w: w != "")
    named = lambda prefix: lambda w: F.concat(F.lit(prefix), w)
    examples = shapes.join(words, "host").select(
        "host", "shape", F.when(marked, F.col("pages")).otherwise(0).alias("blocked"),
        F.when(marked, 0).otherwise(F.col("pages")).alias("allowed"),
        F.concat(F.transform("host_words", named("host:")), F.transform(path_words, named("path:"))).alias("tokens"))
    tokens = examples.withColumn("token", F.explode("tokens"))
    per_token = tokens.groupBy("token").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    all_tokens = per_token.agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"), F.count("*").alias("size"))
    share = lambda kind: F.log((F.col(kind) + 1) / (F.col(f"all_{kind}") + F.col("size")))
    weights = per_token.crossJoin(F.broadcast(all_tokens)).select("token", (share("blocked") - share("allowed")).alias("weight"))
    prior = examples.agg(F.log(F.sum("blocked") / F.greatest(F.sum("allowed"), F.lit(1))).alias("prior"))
    scored = tokens.join(weights, "token").groupBy("host", "shape").agg(F.sum("weight").alias("weight"))
    odds = F.col("weight") + F.col("prior")  # NULL where no host is marked or the URL has no words
    return (urls.join(scored, ["host", "shape"], "left").crossJoin(F.broadcast(prior))
            .select(id_col, "host", "path", "rule", F.coalesce(given, F.when(odds > 0, "block").otherwise("allow")).alias("verdict"),
                    odds.alias("block_odds")))
