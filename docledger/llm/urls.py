"""Allow and block rules for web addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0,
                  F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def _short(digest: Column) -> Column:
    """The first 32 bits of a digest: small to shuffle, confirmed by the whole digest later."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"^(?s:.*)/", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               url_col: str = "url") -> DataFrame:
    """Find the rule that decides on each address.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains, where the address's
    path starts with the rule's. The rule with the longest host and path
    together wins; among equally long ones the longer host, then ``block``.
    Addresses that no rule fits get ``default``; so do null ones and ones
    without ``://``, whose host and path are empty.

    Every distinct address is expanded into its host suffixes and the folders
    of its path, as far as the longest rules reach. These meet the folders that hold rules, which tell how much
    further the rules there reach; the address cut at that length then meets
    the rules themselves. Both are equi-joins on 32-bit hash prefixes, each
    confirmed by the whole digest, so a folder with many rules isn't searched
    rule by rule. Returns a row for each input row: ``page`` (the row as it
    was), ``host``, ``path``, ``rule`` and ``verdict``.
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .withColumn("rule", F.concat("host", "path"))
             .withColumn("digest", F.sha2("rule", 256)))
    folders = (rules
               .select(F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("folder_digest"),
                       (F.length("path") - F.length(_folder(F.col("path")))).alias("further"))
               .distinct().withColumn("short", _short(F.col("folder_digest"))))
    ranked = (rules.groupBy("digest")
              .agg(F.max(F.struct(F.length("rule").alias("reach"), F.length("host").alias("host_length"),
                                  (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best"))
              .withColumn("short", _short(F.col("digest"))))

    located = pages.select(F.struct("*").alias("page"), host_of(F.col(url_col)).alias("host"),
                           path_of(F.col(url_col)).alias("path"))
    deepest, longest = (n or 1 for n in rules.agg(F.max(F.size(F.split("host", "[.]", -1))),
                                                  F.max(F.length(_folder(F.col("path"))))).first())
    labels = F.split("host", "[.]", -1)
    slashes = F.filter(F.sequence(F.lit(0), F.least(F.length("path"), F.lit(longest))),
                       lambda i: (i == 0) | (F.substring(F.col("path"), i, F.lit(1)) == "/"))
    expanded = (located.select("host", "path").where("host != ''").distinct()
                .select("host", "path", F.explode(F.transform(
                    F.sequence(F.greatest(F.lit(1), F.size(labels) - (deepest - 1)), F.size(labels)),
                    lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("suffix"))
                .select("host", "path", "suffix", F.explode(slashes).alias("depth"))
                .withColumn("expression", F.sha2(F.concat("suffix", F.expr("left(path, depth)")), 256))
                .withColumn("short", _short(F.col("expression"))))
    reached = (expanded.join(folders, "short").where("expression = folder_digest")
               .where("depth + further <= length(path)")
               .select("host", "path",
                       F.sha2(F.concat("suffix", F.expr("left(path, depth + further)")), 256).alias("expression"))
               .withColumn("short", _short(F.col("expression"))))
    decided = (reached.join(ranked, "short").where("expression = digest")
               .groupBy("host", "path").agg(F.max("best").alias("best")))
    return (located.join(decided, ["host", "path"], "left")
            .select("page", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
