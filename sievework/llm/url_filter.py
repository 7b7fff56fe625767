"""Judge addresses by rules first, then by two character language models.

Addresses that the rules decide train one Markov model of accepted and one of
rejected addresses. Both have variable order: the estimate for a character
after a context of four characters leans on that after three, and so on down
to no context, the more the rarer the context is. An address that no rule fits
is judged by the mean difference of its log-likelihoods per character, against
a threshold calibrated on labelled addresses that were held back.

All joins are merge joins. Spark takes the rows of an address's characters to
be no larger than the file of addresses that they come from, and would send
them all through the driver as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievework.llm.exact_dedup import lower_ascii
from sievework.llm.storage import stored

#: Host and path prefixes with their verdicts.
DEFAULT_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
ORDER = 4
#: Printable ASCII without A-Z, the class of all other characters, start and end.
SYMBOLS = 71
START, END = "\x02", "\x03"
SMOOTHING = 2.0
HOLD_BACK = 5


def after_scheme(url: Column) -> Column:
    """What follows ``://``; empty for null and for text without it."""
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, url.substr(start + 3, F.length(url))), F.lit(""))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null and for text without ``://``."""
    rest = after_scheme(url)
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null. A rule fits its host and all subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``_address``, as the character with ORDER characters before it."""
    padded = F.concat(F.lit(START * ORDER), F.col("_address"), F.lit(END))
    starts = F.sequence(F.lit(1), F.length("_address") + 1)
    return urls.filter("_address != ''").select(*keep, F.explode(F.transform(starts, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram"))


def _levels(df: DataFrame) -> DataFrame:
    """Each gram with its endings of 1 to ORDER + 1 characters."""
    ends = F.array(*[F.substring("gram", ORDER + 1 - k, k + 1) for k in range(ORDER + 1)])
    return df.select("*", F.posexplode(ends).alias("level", "ending"))


def gram_ratios(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log P(character | context) under the accepted less that under the rejected addresses.

    ``training`` has ``_address`` and ``accepted``; ``wanted`` has the grams to be judged.
    """
    seen = _grams(training, "accepted").groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    counts = _levels(seen).groupBy("level", "ending").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    every_context = counts.groupBy("level", F.expr("left(ending, level)").alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    asked = _levels(wanted.select("gram").distinct()).withColumn("context", F.expr("left(ending, level)"))
    facts = asked.join(counts.hint("merge"), ["level", "ending"], "left").join(every_context.hint("merge"), ["level", "context"], "left").na.fill(0)
    steps = facts.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("level", "yes", "all_yes", "no", "all_no"))).alias("steps"))

    def likelihood(hits: str, total: str) -> Column:
        return F.aggregate("steps", F.lit(1.0 / SYMBOLS), lambda p, s: (s[hits] + SMOOTHING * p) / (s[total] + SMOOTHING))

    return steps.select("gram", (F.log(likelihood("yes", "all_yes")) - F.log(likelihood("no", "all_no"))).alias("ratio"))


def address_scores(urls: DataFrame, training: DataFrame) -> DataFrame:
    """``_address, url_score``: the mean ratio of each address's characters, learned from ``training``."""
    grams = _grams(urls, "_address")
    return grams.join(gram_ratios(training, grams).hint("merge"), "gram").groupBy("_address").agg(F.avg("ratio").alias("url_score"))


def _threshold(scored: DataFrame) -> float:
    """The score that best separates held-back accepted from rejected addresses; each kind weighs the same."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-10), F.least(F.lit(10), F.col("score"))), 2).alias("bin")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    below, everything = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    right = F.coalesce(F.sum("no").over(below), F.lit(0)) / F.sum("no").over(everything) - F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.sum("yes").over(everything)
    best = bins.withColumn("right", F.try_add(right, F.lit(0.0))).filter("right is not null").orderBy(F.desc("right"), F.abs("bin")).first()
    return best["bin"] if best else 0.0


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[tuple[str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``url_score`` to every row of ``pages``.

    The rule's verdict holds where a rule fits. Elsewhere an address is allowed if its score reaches the
    threshold. A null address, one without ``://``, and every undecided one where the rules leave only one
    kind of training addresses, are allowed: nothing speaks against them. Columns of ``pages`` that have
    one of the new names are replaced.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict", "url_score"} - {url_col}))
    host, path = split_url(F.col(url_col))
    parts = pages.withColumn("host", host).withColumn("path", path).withColumn("_found", match_rule(F.col("host"), F.col("path"), rules))
    text = F.regexp_replace(lower_ascii(after_scheme(F.col(url_col))), "[^!-~]", " ")
    parts = parts.withColumn("_address", text)
    # One row per distinct text: repeated addresses are judged once.
    urls = stored(
        parts.groupBy("_address").agg(F.count_if(F.col("_found.verdict") == "allow").alias("yes"), F.count_if(F.col("_found.verdict") == "block").alias("no")), "url-texts"
    )
    labelled = urls.filter("yes != no").withColumn("accepted", F.col("yes") > F.col("no"))
    held = F.pmod(F.xxhash64("_address"), F.lit(HOLD_BACK)) == 0
    scores = stored(address_scores(urls, labelled.filter(~held)), "url-scores")
    kinds = labelled.agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).first()
    threshold = _threshold(labelled.filter(held).join(scores.withColumnRenamed("url_score", "score").hint("merge"), "_address"))
    fits = F.lit(True) if 0 in (kinds["yes"], kinds["no"]) else F.coalesce(F.col("url_score") >= threshold, F.lit(True))
    judged = parts.join(scores.hint("merge"), "_address", "left")
    verdict = F.coalesce(F.col("_found.verdict"), F.when(fits, "allow").otherwise("block"))
    return judged.select(*pages.columns, "host", "path", F.col("_found.rule").alias("rule"), verdict.alias("verdict"), "url_score")
