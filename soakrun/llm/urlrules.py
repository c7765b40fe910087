"""Allow and block urls by rules on hosts and paths.

A rule names a host and the start of a path; it fits that host and all its
subdomains. Every url is expanded into its host suffixes and path folders, the
expressions that a rule for it could be filed under. These meet the rules in an
equi-join on a short prefix of their digest; the full digest and the rule's
whole path then confirm the match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.sources.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DIGEST_PREFIX = 8
DEFAULT_VERDICT = "allow"

#: Rules on the hosts and language folders of crawled pages: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower
    case (ASCII letters only); empty without ``://`` and for a null url."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_suffixes(host: Column, most: int) -> Column:
    """``a.b.c``, ``b.c`` and ``c``, those of up to ``most`` labels."""
    labels = F.split(host, r"\.", -1)
    count = F.size(labels)
    return F.transform(
        F.sequence(F.greatest(F.lit(1), count - most + 1), count),
        lambda i: F.array_join(F.slice(labels, i, count - i + 1), "."),
    )


def path_folders(path: Column, deepest: int) -> Column:
    """The path up to each of its first ``deepest`` slashes, and the empty path."""
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(deepest))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")),
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    page_id: str = "page_id",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """Each page's host, path, deciding rule and verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). The rule
    with the longest host and path together wins; of two as long, the one that
    comes last in text order. Where none fits, ``rule`` is null and the verdict
    is ``default``. Repeated pages keep a row each; null urls have neither host
    nor path. Spark broadcasts the rules only while their measured size allows.
    """
    folder = F.regexp_extract("path", "(?s)^(.*/)?", 1)
    # Longer expressions than those of the rules can't match any.
    labels, slashes = (F.max(F.size(F.split(part, sign, -1))) for part, sign in (("host", r"\."), (folder, "/")))
    most, deepest = rules.agg(F.coalesce(labels, F.lit(1)), F.coalesce(slashes - 1, F.lit(0))).first()
    filed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("rule_path"),
        "verdict",
        F.sha2(F.concat_ws("\n", "host", folder), 256).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(page_id).alias("page_id"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    expressions = F.flatten(
        F.transform(
            host_suffixes(F.col("host"), max(most, 1)),
            lambda h: F.transform(path_folders(F.col("path"), max(deepest, 0)), lambda p: F.concat_ws("\n", h, p)),
        )
    )
    matches = (
        urls.withColumn("expression", F.explode(F.array_distinct(expressions)))
        .withColumn("url_digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("url_digest", 1, DIGEST_PREFIX))
        .join(filed, "short", "left")
    )
    fits = (F.col("url_digest") == F.col("digest")) & F.startswith("path", "rule_path")
    candidate = F.when(
        fits, F.struct(F.length("rule").alias("length"), F.col("rule"), F.col("verdict"))
    )
    best = matches.groupBy("row").agg(
        F.first("page_id").alias("page_id"),
        F.first("host").alias("host"),
        F.first("path").alias("path"),
        F.max(candidate).alias("best"),
    )
    return best.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page in the ``pages`` table."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


#: The same verdicts for the ``pages`` table, rule by rule.
JUDGED_PAGES_SQL = r"""
WITH rules(rule_host, rule_path, rule, verdict) AS (
    VALUES ('net', '/', 'net/', 'block'), ('example.net', '/en/', 'example.net/en/', 'allow'),
           ('example.com', '/de/', 'example.com/de/', 'block'), ('org', '/fr/', 'org/fr/', 'allow')
), urls AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '^[\s\S]*?://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^[\s\S]*?://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), fitting AS (
    SELECT n, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM urls JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY n
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN fitting USING (n)
"""
