"""URL filter: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the start of a path.  It fits the host with all its
subdomains, and every path that starts with the rule's.  Each url is tested
under every (host suffix, path prefix) that a rule could have.  Most of these
keys are in no list; the Bloom filter drops nearly all of them before the
exact join, which removes its false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One block is a 64-bit word with BITS_SET bits per key.  65,536 blocks are
# about 1 MB, the most that is ever broadcast; a longer list only lets more
# false positives through to the exact join.
MAX_BLOCKS = 65_536
KEYS_PER_BLOCK = 4
BITS_SET = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``.

    Only A-Z are lower-cased.  The path ends at ``?`` or ``#``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _bits(host: Column, path: Column) -> Column:
    """The key's bits within its block."""
    code = F.xxhash64(host, path, F.lit("bits"))
    one = F.lit(1).cast("long")
    picks = [F.call_function("shiftleft", one, F.shiftrightunsigned(code, 6 * i).bitwiseAND(63).cast("int"))
             for i in range(BITS_SET)]
    return reduce(lambda a, b: a.bitwiseOR(b), picks)


def _block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls``.

    ``rules`` has host, path and verdict.  The longest fitting rule decides
    (host and path counted together; between equals the one that is first by
    text, blocks before allows).  Urls that no rule fits, null and malformed
    ones included, get ``default`` and a null rule.  Columns of ``urls`` with
    the names of new columns are replaced.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"))
    shape = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = min(MAX_BLOCKS, 1 << max(4, (shape["n"] // KEYS_PER_BLOCK).bit_length()))
    bloom = rules.groupBy(_block(F.col("host"), F.col("path"), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col("host"), F.col("path"))).alias("word"))

    host, path = url_parts(F.col("url"))
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    parts = urls.select(*kept, host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, sorted(shape["lengths"]))).cast("array<int>"),
                       lambda n: n <= F.length("path"))
    keys = (parts.select("host", "path").distinct()
            .select("host", "path", F.explode(suffixes).alias("of_host"), lengths.alias("lengths"))
            .select("host", "path", "of_host", F.explode("lengths").alias("n"))
            .select("host", "path", "of_host", F.col("path").substr(F.lit(1), F.col("n")).alias("of_path")))
    bits = _bits(F.col("of_host"), F.col("of_path"))
    possible = (keys.withColumn("block", _block(F.col("of_host"), F.col("of_path"), blocks))
                .join(F.broadcast(bloom), "block")
                .where(F.col("word").bitwiseAND(bits) == bits))
    listed = rules.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "verdict")
    rule = F.concat("of_host", "of_path")
    best = possible.join(listed, ["of_host", "of_path"]).groupBy("host", "path").agg(
        F.min(F.struct((-F.length(rule)).alias("longest"), F.when(F.col("verdict") == "block", 0).otherwise(1)
                       .alias("softer"), rule.alias("rule"), "verdict")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
