"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule is found through one word that every URL it fits must contain. The words
of a URL fetch its candidate rules, and only those run their regular expression,
so the cost follows the matches and not the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.shared import literal_table, read_table, stored

# Hosts and path prefixes with their verdicts; subdomains are included and the longest rule wins.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# Words in a host name that mark sites unfit for training text.
BLOCKED_HOST_WORDS = ("adult", "casino", "escort", "gambling", "pills", "poker", "porn", "spam", "viagra", "warez",
                      "xxx")


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda token: token != "")


def _quoted(text: Column) -> Column:
    """A regular expression that fits the text alone."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from a table of ``rule, verdict``, where ``example.org/en/`` stands for a host and all paths with a prefix.

    A rule fits the host's subdomains too. Without a slash it fits all paths. Null rules are left out.
    """
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    # The last word of the prefix may go on in the URL, so it is no whole word there.
    whole = F.regexp_replace(F.lower(path), "[a-z0-9]+$", "")
    end = F.when(path == "", "(/|$)").otherwise("")
    return sites.where("rule is not null").select(
        "rule", "verdict", F.length("rule").alias("length"), F.concat(_tokens(host), _tokens(whole)).alias("tokens"),
        F.concat(F.lit(r"^([^/]*\.)?"), _quoted(F.concat(F.lower(host), path)), end).alias("regex"))


def host_word_rules(words: DataFrame) -> DataFrame:
    """Rules from a table of ``word, verdict`` for hosts that contain a word; they yield to any site rule."""
    regex = F.concat(F.lit("^([^/]*[^a-z0-9/])?"), _quoted(F.lower("word")), F.lit("([^a-z0-9]|$)"))
    return words.where("word <> ''").select(F.lit(None).cast("string").alias("rule"), "verdict", F.lit(0).alias("length"),
                                            _tokens(F.col("word")).alias("tokens"), regex.alias("regex"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the distinct values of ``url``: ``url, host, path, rule, verdict``.

    The host is lower-cased and follows the first ``://``; without one, or for a
    null URL, host and path are empty and the default verdict holds. Of the rules
    that fit, the longest decides; of equally long ones, the first in text order.
    ``rules`` come from ``site_rules`` and ``host_word_rules`` and may be millions.
    An empty table gives no rows.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sites = stored(urls.select("url").distinct().select(
        "url", F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", parts, 2), F.lit("")).alias("path")))
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.split(F.lower(address), "[^a-z0-9]+"), F.array(F.lit(""))))
    posted = sites.select("url", address.alias("address"), F.explode(tokens).alias("token"))

    # Once stored, the rules keep the ids that they were given.
    table = stored(rules.distinct().withColumn("id", F.monotonically_increasing_id()))
    literals = table.select("id", F.explode("tokens").alias("token"))
    frequency = posted.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = literals.join(frequency, "token", "left").groupBy("id").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    # A rule without a whole word is posted under the empty token, which every URL has.
    index = stored(table.drop("tokens").join(rarest, "id", "left").fillna("", ["token"]))

    fitting = posted.join(index, "token").where(F.rlike("address", F.col("regex")))
    best = fitting.groupBy(F.col("url").alias("_url")).agg(
        F.min_by(F.struct("rule", "verdict"), F.struct(-F.col("length"), "rule", "verdict")).alias("_best"))
    return sites.join(best, F.col("url") == F.col("_url"), "left").select(
        "url", "host", "path", "_best.rule", F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url")
    sites = literal_table(spark, [{"rule": r, "verdict": v} for r, v in SITE_RULES], "rule string, verdict string")
    words = literal_table(spark, [{"word": w, "verdict": "block"} for w in BLOCKED_HOST_WORDS], "word string, verdict string")
    rules = site_rules(sites).union(host_word_rules(words))
    judged = judge_urls(pages, rules).withColumnRenamed("url", "_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("_url"))).select(
        "page_id", "host", "path", "rule", "verdict")
