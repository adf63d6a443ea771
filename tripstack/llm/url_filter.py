"""Allow and block rules for URLs: a blocked Bloom filter in front of an exact hash join.

A rule is a canonical URL prefix, such as ``example.org/es/``. Every URL is cut
into the prefixes that a listed rule could have; the filter drops nearly all
that are not listed, and a join on the prefix itself settles the rest, so the
filter's false positives never show.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored

WORD_BITS = 64
BLOCK_WORDS = 8
MAX_BLOCKS = 1 << 17
"""The filter stops at 8 MB. Beyond some 5 million rules more prefixes reach the join; results stay the same."""


def url_host(url: str) -> Column:
    """Host of a URL, A-Z lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: str) -> Column:
    """Path of a URL: what follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(1), key), F.lit(blocks))


def _masks(key: str) -> list[Column]:
    """The bits of ``key`` within its block: one in each of the block's words."""
    bits, one = F.xxhash64(F.lit(2), key), F.lit(1).cast("long")
    places = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(WORD_BITS - 1).cast("int") for i in range(BLOCK_WORDS)]
    return [F.call_function("shiftleft", one, place) for place in places]


def bloom_blocks(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter of all values of ``key``: a row (block, w0, w1, ...) for each block that has bits set."""
    marked = keys.select(_block(key, blocks).alias("block"), *(m.alias(f"w{i}") for i, m in enumerate(_masks(key))))
    return marked.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(BLOCK_WORDS)))


def possible_members(df: DataFrame, key: str, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter; rows with a listed key always are among them."""
    words = [f"w{i}" for i in range(BLOCK_WORDS)]
    hits = df.withColumn("block", _block(key, blocks)).join(F.broadcast(filter_blocks), "block")
    for word, mask in zip(words, _masks(key)):
        hits = hits.where(F.col(word).bitwiseAND(mask) != 0)
    return hits.drop("block", *words)


def judge_urls(pages: DataFrame, rules: DataFrame, folder: str, unlisted: str = "allow") -> DataFrame:
    """One row per row of ``pages``: page_id, url, host, path, rule and verdict.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains, where the URL's path starts with the rule's path. The longest
    fitting rule (host and path together) decides; of equal rules ``block``
    wins. URLs that no rule fits have a null rule and the verdict ``unlisted``.

    Null URLs and those without ``://`` have an empty host and path. Repeated
    pages are each returned; every different URL is judged once. Rules with a
    null host, path or verdict are ignored, as are further columns.
    """
    listed = rules.select("verdict", F.concat("host", "path").alias("rule"), F.length("path").alias("cut"))
    listed = stored(listed.where("rule is not null and verdict is not null"), folder, "rules")
    # Rules have few different path lengths, at most as many as a URL has characters.
    cuts = [r[0] for r in listed.select("cut").distinct().collect()]
    blocks = max(1, min(MAX_BLOCKS, listed.count() * 12 // (WORD_BITS * BLOCK_WORDS) + 1))

    pages = pages.select("page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = urls.withColumn("domain", F.explode(domains))
    prefixes = prefixes.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)).cast("array<int>")))
    prefixes = prefixes.where(F.col("cut") <= F.length("path"))
    prefixes = prefixes.select("host", "path", F.concat("domain", F.expr("left(path, cut)")).alias("rule"))

    hits = possible_members(prefixes, "rule", bloom_blocks(listed, "rule", blocks), blocks)
    best = F.max(F.struct(F.length("rule").alias("length"), F.col("verdict"), F.col("rule"))).alias("best")
    fitting = hits.join(listed.drop("cut"), "rule").groupBy("host", "path").agg(best)
    fitting = stored(fitting, folder, "fitting")
    judged = pages.join(fitting, ["host", "path"], "left")
    verdict = F.coalesce("best.verdict", F.lit(unlisted))
    return judged.select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))


CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
"""The crawl's rules: verdict, host (with its subdomains) and start of the path."""


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules, new_run(spark, "url_filter"))
