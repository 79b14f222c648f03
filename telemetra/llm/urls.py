r"""URL filters: pattern rules found by their rarest literal token.

A rule names a host and the start of a path, in which ``*`` stands for any
text. It fits the host and all its subdomains. Rather than to try every rule
on every URL, each rule is filed under the one of its literal tokens that the
URLs hold least often; a URL looks up its own tokens and runs only the regular
expressions that it finds there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rules_frame(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path) as a table for :func:`judge_urls`."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
            for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _tokens(rules: DataFrame) -> DataFrame:
    """Each rule with each token that any URL it fits must hold as a whole."""
    text = F.concat(F.lit("."), "host", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    whole = F.regexp_extract_all(
        text, F.lit(r"(?<=[^0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])"), F.lit(0))
    return rules.withColumn("token", F.explode(
        F.when(F.size(whole) > 0, F.array_distinct(whole)).otherwise(F.array(F.lit("")))))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each rule once, with its token that occurs in the fewest URLs."""
    tokens = _tokens(rules)
    seen = (url_tokens.join(tokens.select("token").distinct(), "token")
            .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    return (tokens.join(seen, "token", "left").groupBy("verdict", "host", "path")
            .agg(rarest.alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``; the longest fitting rule wins.

    Of equally long rules the one later in code point order wins. A URL that
    no rule fits gets a null rule and the ``default`` verdict; one that is
    null or has no ``://`` has an empty host and path and fits no rule.
    Columns of ``pages`` with these four names are replaced; repeated rows
    stay. Each distinct URL is judged once, so a frequent one costs no more.
    """
    pages = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url))
    urls = pages.select(F.col(url).alias("judged")).where("judged is not null").distinct()
    subject = F.concat(host_of(F.col("judged")), path_of(F.col("judged")))
    tokens = urls.select("judged", subject.alias("subject"), F.explode(F.array_distinct(
        F.split(F.concat(subject, F.lit("/")), "[^0-9A-Za-z]+"))).alias("token"))

    def literal(column: str) -> Column:
        escaped = F.regexp_replace(column, r"([^0-9A-Za-z*/])", r"\\$1")
        return F.replace(escaped, F.lit("*"), F.lit(".*"))

    index = index_rules(rules, tokens.select("token")).select(
        "token", F.col("verdict").alias("rule_verdict"),
        F.concat("host", "path").alias("rule"),
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), literal("host"), F.lit("(?=/|$)"),
                 literal("path")).alias("pattern"))
    fitting = (tokens.join(index, "token").where("subject rlike pattern").groupBy("judged")
               .agg(F.max(F.struct(F.char_length("rule").alias("chars"), "rule", "rule_verdict"))
                    .alias("best"))
               .select("judged", "best.rule", "best.rule_verdict"))
    return (pages.join(fitting, pages[url] == fitting["judged"], "left")
            .withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)),
                          "verdict": F.coalesce("rule_verdict", F.lit(default))})
            .select(*pages.columns, "host", "path", "rule", "verdict"))
