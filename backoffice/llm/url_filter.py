"""URL filter: allow and block rules, and a character language model for the rest.

URLs that a rule decides are examples for two variable-order Markov models, one of
allowed and one of blocked addresses (host and path).  The probability of a
character after up to ``ORDER`` others is interpolated with that after one fewer,
weighted by how many different characters have followed (Witten-Bell), down to
single characters.  An address without a rule is judged by the difference of its
two log-likelihoods per character.  The threshold is the one that best separates
a fifth of the examples, chosen by a hash, which the models don't learn from: they
would look better on what they have learned.  Only DataFrame functions are used.

URLs that are null or have no ``://`` have an empty host and path, and are judged by
the model like others.  Without examples of both kinds, all the rest is allowed; if only
the fifth for the threshold lacks a kind, the likelier model decides.
Every input row gives a row, repeated ones too; only ``page_id`` and ``url`` are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir

ORDER = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty if there is no ``://``."""
    address = F.when(F.locate("://", F.col(url)) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    return F.translate(F.regexp_extract(address, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(address, "^[^/?#]*(/[^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _model(grams: DataFrame) -> DataFrame:
    """For each string of ``ORDER`` characters and the next one, the log ratio of its two probabilities."""
    model = None
    for order in range(ORDER + 1):
        here = grams.groupBy(F.right("gram", F.lit(order + 1)).alias("gram")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        here = here.withColumn("context", F.expr(f"substring(gram, 1, {order})"))
        seen = here.groupBy("context").agg(
            *(F.sum(c).alias(f"all_{c}") for c in ("allowed", "blocked")),
            *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in ("allowed", "blocked")))
        here = here.join(seen, "context")
        if model is None:  # each of the characters in use is as likely before anything is seen
            here = here.select("*", *(F.lit(1 / 128).alias(f"p_{c}") for c in ("allowed", "blocked")))
        else:
            here = here.withColumn("shorter", F.right("gram", F.lit(order))).join(model.withColumnRenamed("gram", "shorter"), "shorter")
        better = lambda c: F.when(F.col(f"all_{c}") > 0, (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}"))).otherwise(F.col(f"p_{c}"))
        model = here.select("gram", better("allowed").alias("p_allowed"), better("blocked").alias("p_blocked"))
    return model.select("gram", (F.ln("p_allowed") - F.ln("p_blocked")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, ratio``; ``ratio`` is the log-likelihood difference per character."""
    ensure_checkpoint_dir(pages.sparkSession)
    rules = DEFAULT_RULES if rules is None else rules
    host, path = url_parts()
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    decided = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    parts = parts.withColumn("decided", decided)

    # Each address is counted and scored once, however many pages have it.
    addresses = (parts.groupBy("host", "path").agg(F.first("decided").alias("decided"), F.count(F.lit(1)).alias("pages"))
                 .withColumn("address", F.sha2(F.concat("host", "path"), 256))  # short, since it goes with every character
                 .withColumn("padded", F.concat(F.lit("\n" * ORDER), "host", "path", F.lit("\n"))))
    cut = F.transform(F.sequence(F.lit(1), F.length("padded") - ORDER), lambda i: F.substring("padded", i, F.lit(ORDER + 1)))
    grams = addresses.select("address", F.when(~_held_out(), F.col("decided")).alias("learned"), F.explode(cut).alias("gram"))
    counted = grams.groupBy("gram").agg(F.count_if(F.col("learned") == "allow").alias("allowed"), F.count_if(F.col("learned") == "block").alias("blocked")).checkpoint()
    ratios = grams.join(_model(counted), "gram").groupBy("address").agg(F.avg("ratio").alias("ratio"))
    scored = addresses.select("address", "host", "path", "decided", "pages").join(ratios, "address").checkpoint()

    judged = F.when(F.col("ratio") >= _threshold(scored), "allow").otherwise("block")
    return (parts.join(scored.select("host", "path", "ratio"), ["host", "path"])
            .select("page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), "ratio"))


def _held_out() -> Column:
    """A fifth of all addresses, for the threshold."""
    return F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0


def _threshold(scored: DataFrame) -> float:
    """The ratio, in steps of 0.01, that leaves the largest share of held-out examples on their right sides."""
    examples = scored.where("decided IS NOT NULL")
    if examples.agg(F.count_distinct("decided")).first()[0] < 2:
        return float("-inf")
    steps = (examples.where(_held_out()).groupBy(F.floor(F.col("ratio") * 100).alias("step"))
             .agg(F.count_if(F.col("decided") == "allow").alias("allowed"), F.count_if(F.col("decided") == "block").alias("blocked"))
             .orderBy("step").collect())  # a few thousand rows: log ratios per character are small numbers
    allowed, blocked = sum(r["allowed"] for r in steps), sum(r["blocked"] for r in steps)
    if not allowed or not blocked:
        return 0.0
    best, threshold, right = 1.0, float("-inf"), 1.0  # all allowed
    for row, following in zip(steps, [*steps[1:], steps[-1]]):
        right += row["blocked"] / blocked - row["allowed"] / allowed
        if right > best:  # halfway to the next examples
            best, threshold = right, (row["step"] + 1 + max(row["step"] + 1, following["step"])) / 200
    return threshold


def run_judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
