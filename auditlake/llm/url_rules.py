"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the short hash on which URLs and rules are joined.
SHORT = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    rest = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's.  The longest
    fitting rule (host and path together) decides; of two as long, the one
    with the longer host, then the first verdict in alphabetical order.  Without a rule
    ``rule`` is null and ``verdict`` is the default.

    Each distinct host and path is written out as expressions: every suffix of
    the host at a dot, with every start of the path as long as some rule's
    path.  These meet the rules in an equi-join on a short hash; the full
    digest then confirms the match.  A null URL, or one without ``://``, has an
    empty host and path, which no rule fits.  Rules with a null are ignored.
    Columns of ``pages`` that share a name with an added one are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    rules = rules.select("host", "path", "verdict").dropna().where("host != ''")
    lengths = F.array(*[F.lit(r[0]) for r in rules.select(F.length("path")).distinct().orderBy(F.length("path")).collect()])
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    known = rules.withColumn("digest", digest(F.col("host"), F.col("path"))).groupBy("digest").agg(
        F.first(F.concat("host", "path")).alias("rule"), F.first(F.length("host")).alias("host_length"), F.min("verdict").alias("verdict")
    ).withColumn("short", F.substring("digest", 1, SHORT))

    kept = [pages[c].alias(f"kept{k}") for k, c in enumerate(pages.columns)]
    rows = pages.select(*kept, url_host(pages[url_col]).alias("host"), url_path(pages[url_col]).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths.cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    written = (
        rows.where("host != ''").select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(starts))
        .withColumn("digest", digest(F.col("suffix"), F.col("start"))).withColumn("short", F.substring("digest", 1, SHORT))
    )
    fits = written.alias("u").join(known.alias("r"), (F.col("u.short") == F.col("r.short")) & (F.col("u.digest") == F.col("r.digest")))
    best = F.struct((-F.length("rule")).alias("a"), (-F.col("host_length")).alias("b"), F.col("r.verdict").alias("verdict"), F.col("rule").alias("rule"))
    judged = fits.groupBy("host", "path").agg(F.min(best).alias("best"))
    return rows.join(judged, ["host", "path"], "left").select(
        *[F.col(f"kept{k}").alias(c) for k, c in enumerate(pages.columns) if c not in added],
        "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
