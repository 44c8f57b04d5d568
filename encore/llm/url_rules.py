"""Allow and block pages by rules on host and path.

A rule names a host and a path prefix and fits that host and all its subdomains.
Hosts are compared label by label from the right, so a rule becomes the key
``org.example`` + path, and all URLs it fits are the keys that begin with it:
one interval in sorted order.  Rules and URL keys are sorted together.  At each
rule the sweep puts down the stack of rules that enclose it, and the URL keys
that follow find the innermost rule that is still open in the last stack seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = "\u0001"

CRAWL_RULES = """
    SELECT * FROM VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                         ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)"""


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.concat_ws(".", labels), F.lit(SEPARATOR), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules that enclose it, outermost first, itself last.

    The enclosing rules are those whose key is a prefix of this one, found by an
    equality join on the prefixes of the rule texts.
    """
    keyed = (rules.where("host is not null and path is not null")
             .select(_key(F.reverse(F.split(F.translate("host", UPPER, LOWER), r"\.")), F.col("path")).alias("key"),
                     F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), "verdict")
             .groupBy("key").agg(F.min_by(F.struct("rule", "verdict"), "verdict").alias("r")).select("key", "r.*"))
    prefixes = keyed.select(F.col("key").alias("inner_key"),
                            F.explode(F.expr("transform(sequence(1, length(key)), n -> left(key, n))")).alias("key"))
    return (prefixes.join(keyed, "key").groupBy(F.col("inner_key").alias("key"))
            .agg(F.array_sort(F.collect_list(F.struct("key", "rule", "verdict"))).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest rule that fits
    decides; of equally long ones, that with the longer host.  Without one,
    ``rule`` is null and ``verdict`` is ``otherwise``.  Null URLs and URLs without
    ``://`` have an empty host and path and fit no rule.  Rules with a null host or
    path are ignored; of repeated rules the alphabetically first verdict holds.
    Input columns with one of the four names are replaced.

    The sweep runs in many slices.  URLs are dealt to them by hash, so a host
    with most of the URLs is spread over all slices; each slice gets all rules.
    """
    slices = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    located = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    stacks = nested_rules(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", F.lit(0).alias("is_url"),
        F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), "stack")
    labels = F.reverse(F.split("host", r"\."))
    levels = (located.select("host", "path").distinct()
              .select("host", "path", labels.alias("labels"),
                      F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))).alias("n")))
    urls = levels.select(F.pmod(F.xxhash64("host", "path"), F.lit(slices)).cast("int").alias("slice"),
                         _key(F.slice("labels", F.lit(1), F.col("n")), F.col("path")).alias("key"),
                         F.lit(1).alias("is_url"), "host", "path",
                         F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
    sweep = Window.partitionBy("slice").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = stacks.unionByName(urls).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    innermost = F.try_element_at(F.filter("stack", lambda r: F.col("key").startswith(r["key"])), F.lit(-1))
    fitting = swept.where("is_url = 1").select("host", "path", innermost.alias("r")).where("r is not null")
    decided = fitting.groupBy("host", "path").agg(
        F.max_by("r", F.struct(F.length("r.rule"), F.length("r.key"), "r.key")).alias("r"))
    verdicts = decided.select("host", "path", "r.rule", "r.verdict")
    return (located.drop("rule", "verdict").join(verdicts, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))


def judge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page under the crawl's rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(CRAWL_RULES)).drop("url")
