"""Accept or reject web addresses by rules, and by their spelling where no rule fits.

Rules name a host and the beginning of a path, like ``net/es/``; they hold for
the host and its subdomains, and the longest that fits decides.  The addresses
that rules accept and those they reject train two character models.  Both are
variable-order Markov models: the chance of the next character after up to
``ORDER`` characters, smoothed by that after one character less, down to a
uniform chance (Witten-Bell weights).  An address without a rule is judged by
the difference of its log-likelihoods per character.  The limit is calibrated:
it separates the addresses that rules decide with the fewest errors per class.

Everything runs as DataFrame operations.  Character counts are combined before
they are shuffled, and cover every address; the model is a table with a row
per distinct character sequence, joined to the addresses, never broadcast
whole.  A NULL address, or one without ``://``, has an empty host and path and
is judged by the models like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.common import saved, table

ORDER = 4
START, STOP = "\u0002", "\u0003"  # stand before and after every address
CHARACTERS = 1000  # among which the last resort is uniform
CHUNK = 256  # characters cut from an address at a time, so that long ones take linear time
STEPS = 100  # histogram bins per unit of the score, for the calibration
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    accept: bool
    address: str  # host, then the beginning of the path from its first slash

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


RULES = (
    Rule(True, "com/"),
    Rule(False, "example.com/en/"),
    Rule(True, "www.example.com/en/"),
    Rule(False, "net/es/"),
    Rule(False, "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits and whether it accepts, NULL without one; of equally long ones the first given."""
    ordered = sorted(rules, key=lambda r: -len(r.address))
    nothing = F.lit(None)
    return (F.coalesce(*(F.when(r.fits(host, path), F.lit(r.address)) for r in ordered), nothing),
            F.coalesce(*(F.when(r.fits(host, path), F.lit(r.accept)) for r in ordered), nothing))


def _sequences(addresses: DataFrame) -> DataFrame:
    """(key, accept, n, gram): every character of an address with the ORDER characters before it."""
    whole = F.concat(F.lit(START * ORDER), "host", "path", F.lit(STOP))
    chunks = addresses.select("key", "accept", "n", whole.alias("whole")).select(
        "key", "accept", "n", "whole", F.explode(F.sequence(F.lit(1), F.length("whole") - ORDER, F.lit(CHUNK))).alias("at"))
    parts = chunks.select("key", "accept", "n", F.col("whole").substr(F.col("at"), F.lit(CHUNK + ORDER)).alias("part"))
    places = parts.select("key", "accept", "n", "part", F.explode(F.sequence(F.lit(1), F.length("part") - ORDER)).alias("at"))
    return places.select("key", "accept", "n", F.col("part").substr(F.col("at"), F.lit(ORDER + 1)).alias("gram"))


def character_models(sequences: DataFrame) -> DataFrame:
    """(gram, ratio): log of the chance of the last character in accepted addresses over that in rejected ones."""
    counts = saved(
        sequences.groupBy("gram").agg(F.sum(F.when(F.col("accept"), F.col("n")).otherwise(0)).alias("accepted"),
                                      F.sum(F.when(~F.col("accept"), F.col("n")).otherwise(0)).alias("rejected")),
        "url-filter-counts")

    def smoothed(order: int) -> DataFrame:
        """Chances of a character after ``order`` characters, per class."""
        own = counts.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        if order:
            below = smoothed(order - 1).toDF("ending", "a", "r")
            own = own.join(below, F.right("gram", F.lit(order)) == F.col("ending"))
        else:
            own = own.withColumns({"a": F.lit(1 / CHARACTERS), "r": F.lit(1 / CHARACTERS)})
        context = Window.partitionBy(F.left("gram", F.lit(order)))

        def chance(count: str, lower: str) -> Column:
            seen, kinds = F.sum(count).over(context), F.count_if(F.col(count) > 0).over(context)
            return F.when(seen > 0, (F.col(count) + kinds * F.col(lower)) / (seen + kinds)).otherwise(F.col(lower))

        return own.select("gram", chance("accepted", "a").alias("a"), chance("rejected", "r").alias("r"))

    return smoothed(ORDER).select("gram", (F.log("a") - F.log("r")).alias("ratio"))


def calibrated_limit(scored: DataFrame) -> float:
    """The score from which to accept: least sum of both classes' error rates, 0 if a class is missing.

    Reads a histogram of the scores, whose size does not depend on the input.
    """
    bins = (
        scored.where("accept IS NOT NULL")
        .groupBy(F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) * STEPS).cast("int").alias("bin"))
        .agg(F.count_if("accept").alias("accepted"), F.count_if(~F.col("accept")).alias("rejected"))
        .orderBy("bin").collect()
    )
    accepted, rejected = sum(b.accepted for b in bins), sum(b.rejected for b in bins)
    if not accepted or not rejected:
        return 0.0
    # Going up, accepted addresses fall below the limit and rejected ones are caught.
    lost, passed, best = 0, rejected, (1.0, (bins[0].bin - 0.5) / STEPS)
    for b, after in pairwise([*bins, bins[-1]]):
        lost, passed = lost + b.accepted, passed - b.rejected
        best = min(best, (lost / accepted + passed / rejected, (b.bin + max(after.bin, b.bin + 1)) / 2 / STEPS))
    return best[1]


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """(``key``, host, path, rule, score, verdict) of every row of ``pages``; ``rule`` is NULL where none fits.

    Rows with the same key are judged by their own address each.
    """
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    split = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"))
    rule, accept = rule_of(F.col("host"), F.col("path"), rules)
    split = split.select("page", "host", "path", rule.alias("rule"), accept.alias("accept"))
    split = split.withColumn("key", F.xxhash64("host", "path"))
    # An address that many pages share is cut up once.
    sequences = _sequences(split.groupBy("key", "host", "path", "accept").agg(F.count("*").alias("n")))
    ratios = saved(character_models(sequences), "url-filter-models")
    distinct = sequences.join(ratios, "gram").groupBy("key").agg(F.avg("ratio").alias("score"))
    scored = saved(split.join(distinct, "key"), "url-filter-scores")
    limit = calibrated_limit(scored)
    decided = F.coalesce("accept", F.col("score") >= limit)
    return scored.select(F.col("page").alias(key), "host", "path", "rule", "score",
                         F.when(decided, "allow").otherwise("block").alias("verdict"))


def page_addresses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(table(spark, folder, "pages"))
