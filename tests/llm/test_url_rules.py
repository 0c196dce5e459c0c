"""URL rules against a check of every rule for every page."""

import random
import re

from pyspark.sql import functions as F

from staylens.llm import url_rules

RULES = "host string, path string, verdict string"


def judge(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fitting)[2:]) if fitting else (host, path, None, "allow")


def test_nested_rules_match_brute_force(spark):
    pick = random.Random(8)
    labels, parts = ["com", "net", "a", "b", "ab", "www"], ["x", "y", "xy", "x/y", ""]
    host = lambda: ".".join(pick.choice(labels) for _ in range(pick.randint(1, 4)))
    path = lambda: "/" + "/".join(pick.choice(parts) for _ in range(pick.randint(0, 3)))
    rules = list({(h, p): (h, p, pick.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(150))}.values())
    urls = [f"http://{host()}{path()}{pick.choice(['', '?q=/x', '#/y'])}" for _ in range(800)]
    urls += [None, "", "no scheme/x", "HTTP://A.Com/x", "http://", "http://a.com", "x://com/://net/x", "http://Ä.com/x\n/y", *urls[:5]]
    # One host holds a third of all rows.
    urls += ["http://www.a.com/x/y"] * 400
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert sorted(map(tuple, found)) == [(k, *judge(url, rules)) for k, url in enumerate(urls)]


def test_void_and_repeated_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (1, "http://a.com/x"), (None, "http://b.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("com", "/", "allow"), ("com", "/", "block"), (None, "/", "block"), ("org", None, "block"), ("org", "/", None)], RULES)
    found = {tuple(row) for row in url_rules.judge_urls(pages, rules).collect()}
    assert found == {(1, "a.com", "/x", "com/", "block"), (None, "b.org", "/", "org", "block")}
    assert url_rules.judge_urls(pages, rules).count() == 3
    assert {row.verdict for row in url_rules.judge_urls(pages, rules.limit(0), default="unknown").collect()} == {"unknown"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_no_python_on_the_way(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    plan = url_rules.judge_urls(pages, spark.createDataFrame([("com", "/", "allow")], RULES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
