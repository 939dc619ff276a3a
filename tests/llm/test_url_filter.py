"""The URL model on addresses made up for the test: new ones without a rule, and odd rows."""

import random

from backoffice.llm.url_filter import judge_urls

RULES = {"good.org/": "allow", "bad.org/": "block"}


def test_new_addresses_are_told_apart(spark):
    rng = random.Random(4)
    good = lambda: "/".join(rng.choice(["news", "science", "history", "travel", "review"]) for _ in range(3)) + f"/{rng.randrange(1000)}"
    bad = lambda: "-".join(rng.choice(["win", "cash", "free", "bonus", "xxx"]) for _ in range(4)) + f"?id={rng.randrange(1000)}"
    urls = [f"http://good.org/{good()}" for _ in range(400)] + [f"http://bad.org/{bad()}" for _ in range(400)]
    new = [f"http://new.org/{make()}" for make in (good, bad) for _ in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls + new)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, RULES).collect()}
    right = [got[i] == ("allow" if i < 900 else "block") for i in range(800, 1000)]
    assert sum(right) >= 190


def test_repeated_rows_long_urls_and_clashing_columns(spark):
    rows = [(1, "http://good.org/a", "x", 1.0), (1, "http://good.org/a", "x", 1.0), (2, None, "x", 1.0), (3, "http://new.org/" + "a" * 100_000, "x", 1.0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, ratio double")
    got = judge_urls(pages, RULES)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "ratio"]
    assert sorted((r.page_id, r.host, r.verdict) for r in got.collect()) == [
        (1, "good.org", "allow"), (1, "good.org", "allow"), (2, "", "allow"), (3, "new.org", "allow")]
