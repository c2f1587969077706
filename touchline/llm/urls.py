"""URL filter: rules for hosts and paths, and a character model for all other URLs.

The URLs that rules accept or reject teach two variable-order Markov models. The chance of
a character after its context mixes the contexts of every length, longer ones weighing more
the more often and the less variedly they were continued (Witten-Bell smoothing). A URL is
scored by the log-likelihood ratio of the models, divided by its length, and blocked if
that exceeds a threshold calibrated on the URLs with a known verdict.

Counts come from all URLs. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Characters of the longest context.
ORDER = 3
#: Characters assumed possible, for those never met.
ALPHABET = 256
#: Stand before a URL's first character and after its last.
START, END = "\x02", "\x03"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def whole_url(url: str | Column) -> Column:
    """All of a URL, A-Z in lower case up to the end of its host; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    start, rest = (F.regexp_extract(url, r"^((?s:.*?)://[^/?#]*)((?s:.*))", k) for k in (1, 2))
    return F.coalesce(F.concat(F.translate(start, UPPER, LOWER), rest), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host and path, such as ``example.org/en/``) that fits, or null.

    A rule fits its host and all its subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of ``text`` and the context before it."""
    padded = F.concat(F.lit(START * ORDER), "text", F.lit(END))
    places = F.sequence(F.lit(1), F.length("text") + 1)
    return urls.withColumn("gram", F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))))


def _smoothed(counts: DataFrame) -> DataFrame:
    """For each gram the log-likelihood ratio of its last character, rejected against accepted.

    ``counts``: ``gram``, ``good`` and ``bad``. Shorter contexts are sums of longer ones, so all
    orders follow from this table, whose size depends on the characters in use.
    """
    context = F.substring("gram", 1, F.length("gram") - 1)
    scored = None
    for order in range(ORDER + 1):
        own = counts.groupBy(F.substring("gram", ORDER + 1 - order, order + 1).alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        own = own.withColumn("context", context)
        around = own.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_all") for c in ("good", "bad")],
            *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in ("good", "bad")],
        )
        own = own.join(around, "context")
        if scored is None:
            own = own.withColumns({"good_less": F.lit(1 / ALPHABET), "bad_less": F.lit(1 / ALPHABET)})
        else:
            less = scored.select(F.col("gram").alias("less"), F.col("good_p").alias("good_less"), F.col("bad_p").alias("bad_less"))
            own = own.join(less, F.substring("gram", 2, order) == F.col("less"))

        def mixed(c: str) -> Column:
            """An unseen context leaves the shorter one's probability as it is."""
            total = F.col(f"{c}_all") + F.col(f"{c}_kinds")
            return F.when(total > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_less")) / total).otherwise(F.col(f"{c}_less"))

        scored = own.select("gram", mixed("good").alias("good_p"), mixed("bad").alias("bad_p"))
    return scored.select("gram", F.ln(F.col("bad_p") / F.col("good_p")).alias("ratio"))


def judge(pages: DataFrame, allow: list[str], block: list[str], key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for each row: the key, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rule`` is the longest rule that fits, else null. Without one, the models decide from
    ``score``, the length-normalised ratio over the whole URL, its query and fragment included
    (null where a rule decided); the threshold lies where
    as large a share of the accepted URLs is above it as of the rejected ones below. URLs that
    are null or have no ``://`` have an empty host and path and are allowed, as is everything
    while no URL was accepted or none rejected. Repeated rows are judged each.
    """
    host, path = host_of(url), path_of(url)
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"), whole_url(url).alias("text")).withColumn("rule", match_rule(F.col("host"), F.col("path"), allow + block))
    judged = judged.withColumn("known", F.when(F.col("rule").isin(block), BLOCK).when(F.col("rule").isNotNull(), ALLOW))
    texts = judged.groupBy("text", "known").agg(F.count("*").alias("n")).where("text != ''")
    counted = _grams(texts).groupBy("gram").agg(
        F.sum(F.when(F.col("known") == ALLOW, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("known") == BLOCK, F.col("n")).otherwise(0)).alias("bad"),
    )
    ratios = _smoothed(counted.checkpoint()).checkpoint()
    scores = _grams(texts.select("text", "known", "n")).join(ratios, "gram").groupBy("text", "known", "n").agg(F.avg("ratio").alias("score")).checkpoint()
    grid = [i / 100 for i in range(101)]
    good, bad = (
        scores.where(F.col("known") == k).agg(F.percentile_approx("score", grid, 10_000).alias("at")).first()["at"] for k in (ALLOW, BLOCK)
    )
    # the share of accepted URLs above good[100 - i] is i percent, as is that of rejected ones below bad[i]
    threshold = next(((a + b) / 2 for a, b in zip(reversed(good), bad) if a <= b), None) if good and bad else None
    learnt = F.when(F.col("score") > F.lit(threshold), BLOCK).otherwise(ALLOW)
    open_scores = scores.where("known is null").select(F.col("text").alias("scored"), "score")
    text = F.when(F.col("rule").isNull(), F.col("text"))
    out = judged.join(open_scores, text == F.col("scored"), "left")
    return out.select(key, "host", "path", "rule", F.coalesce("known", learnt).alias("verdict"), "score")
