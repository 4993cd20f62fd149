"""Allow and block rules for URLs, matched through hashed URL expressions.

A URL is expanded into the expressions that a rule for it could have: each suffix of its
host joined to each prefix of its path.  Expressions meet the rules on the first eight
digits of their SHA-256, which leaves few; those are confirmed on the full digest, and
the longest confirmed rule decides.  Every step is a DataFrame expression or an equi-join.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(host, path, verdict) rows; a rule holds for its host, all its subdomains and every path that starts with its own."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def url_parts(pages: DataFrame) -> DataFrame:
    """page_id with the host (A-Z lower-cased) and path of its url, both empty without a ``://``."""
    rest = F.expr("case when instr(url, '://') > 0 then substring(url, instr(url, '://') + 3) else '' end")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule (host and path of the deciding rule, or null) and verdict.

    The longest rule wins; among equally long ones the longer host, then ``block``.  URLs
    that are null or hold no ``://`` have an empty host and path and, like all URLs under
    no rule, get ``otherwise``.  Every page row is kept, repeated rows too; equal URLs are
    judged once.
    """
    parts = url_parts(pages)
    known = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict"
    ).withColumn("digest", F.sha2("rule", 256))
    # Path prefixes are only needed at the lengths that rules have: a short list, however many rules there are.
    lengths = known.agg(F.sort_array(F.collect_set("path_length"))).first()[0]
    expressions = F.expr(
        f"""flatten(transform(sequence(1, size(split(host, '[.]'))), i ->
            transform(filter(array({", ".join(map(str, lengths)) or "-1"}), n -> n between 0 and length(path)), n ->
                concat(array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'), left(path, n)))))"""
    )
    digests = (
        parts.select("host", "path").distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .select("host", "path", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    )
    prefixes = known.select(F.left("digest", F.lit(PREFIX_DIGITS)).alias("prefix")).distinct()
    decided = (
        digests.join(prefixes, "prefix", "left_semi")
        .join(known, "digest")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
