"""Allow and block rules for URLs, matched by a sorted sweep instead of a join per rule.

With its labels reversed, a host is a text that begins with each of its parent
domains: `com.example.www.` lies in the interval of `com.example.`. Hosts and
rules are sorted together, and every rule carries the stack of rules that
enclose it. A host takes the stack of the last rule before it and pops those
that it does not begin with. The paths of the rules that are left are matched
by a second sweep of the same kind, since a rule's path holds for all subdomains.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.slices import range_slices

#: The place of a rule among rows with an equal key; rows to judge have 0 and up.
_RULE = -1


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or number sign, A-Z in lower case; empty without it."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or number sign; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacks(prefixes: DataFrame) -> DataFrame:
    """(key, stack): each prefix with all prefixes that it begins with, itself last, as (key, what)."""
    # Distinct lengths: no more numbers than the longest rule has characters.
    lengths = prefixes.agg(F.collect_set(F.length("key"))).first()[0]
    shorter = F.filter(F.lit(lengths or [0]), lambda n: n <= F.length("key"))
    parts = prefixes.select("key", F.explode(shorter).alias("n")).select("key", F.expr("left(key, n)").alias("part"))
    enclosing = prefixes.select(F.col("key").alias("part"), F.struct("key", "what").alias("rule"))
    return parts.join(enclosing, "part").groupBy("key").agg(F.array_sort(F.collect_list("rule")).alias("stack"))


def _sweep(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """`rows` (key, place, ...) with `stack`, those of `prefixes` (key, what) that the key begins with, shortest first.

    Rows are dealt to slices by key and place, so those of a frequent key spread
    over many tasks. A slice takes over the last stack of the slices before it.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = _stacks(prefixes).withColumn("place", F.lit(_RULE).cast("long"))
    slices = range_slices(rows.unionByName(events, allowMissingColumns=True), "key", "place", n)
    ends = slices.where(F.col("place") == _RULE).groupBy("_part").agg(F.max_by("stack", "key").alias("end"))
    # One row per slice, so small enough for one task and to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = spark.range(n, numPartitions=1).select(F.col("id").cast("int").alias("_part")).join(F.broadcast(ends), "_part", "left")
    carried = carried.select("_part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("_part").orderBy("key", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), F.col("carried"))
    # Each slice gets a task of its own, which a hash of its number would not ensure.
    return (
        slices.repartitionById(n, "_part")
        .join(F.broadcast(carried), "_part", "left")
        .withColumn("stack", last)
        .where(F.col("place") != _RULE)
        .withColumn("stack", F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"])))
        .drop("_part", "carried")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of `pages`.

    `rules` has the columns host, path and verdict. A rule fits its host and all
    subdomains if the URL's path begins with the rule's. The rule with the most
    characters decides; of equally long ones, the one with the longer host.
    Rules are named by host and path. Where one is given twice, the verdict that
    comes last in the alphabet holds, so `block` wins over `allow`. Without a
    fitting rule, `rule` is null and the verdict is `default`.

    A null URL and one without `://` have an empty host and path. Repeated rows
    are judged each for themselves. Null hosts or verdicts make a rule void, a null path is empty.
    """
    known = rules.where("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    known = known.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    site = reversed_host(F.col("host"))
    what = F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host"), F.concat("host", "path").alias("rule"), "verdict")
    domains = known.select(site.alias("key"), F.lit(None).alias("what")).distinct()
    known = known.select(F.concat(site, "path").alias("key"), what.alias("what"))
    url = F.col(url_column).cast("string")
    rows = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.monotonically_increasing_id().alias("place"))
    found = _sweep(rows.withColumn("key", reversed_host(F.col("host"))), domains)
    # A page goes on once for each of its domains that has rules, and once if none has.
    found = found.select("id", "host", "path", "place", F.explode_outer("stack.key").alias("domain"))
    found = _sweep(found.withColumn("key", F.concat("domain", "path")), known)
    best = found.groupBy("place").agg(
        *(F.any_value(name).alias(name) for name in ("id", "host", "path")), F.max(F.try_element_at("stack", F.lit(-1))["what"]).alias("best")
    )
    return best.select(F.col("id").alias(id_column), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
