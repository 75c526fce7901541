"""Url rules against a plain version, and host reputations on made-up hosts."""

from __future__ import annotations

import pytest

from nextbrand.llm.url_reputation import host_reputations, judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
URLS = [
    "http://example.com/en/1", "https://WWW.Example.com/en/?q=/es/", "http://a.www.example.com/en/x#y", "http://notexample.com/en/1", "http://example.com",
    "http://example.com/EN/1", "http://x.net/es/1", "http://x.net/es", "http://x.net?/es/", "ftp://É.NET/es/\nb", "mailto:a@b.com", "", None,
    "://com/", "http://a://b/c", "http:///es/", "http://" + "a." * 5000 + "net/es/" + "p" * 10_000,
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [h + p for h, p, _ in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_rules_equal_plain_version(spark, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == 2 * len(URLS)
    verdicts = {h + p: v for h, p, v in RULES if h}
    for i, url in enumerate(URLS * 2):
        host, path, rule = plain(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        if rule:
            assert got[i]["verdict"] == verdicts[rule]
        else:
            assert got[i]["verdict"] in ("allow", "block")


def test_host_follows_its_record(spark, rules):
    # Made up for the test: one host with bad pages only, one with few pages, many clean ones.
    outcomes = [("http://bad.org/1", True)] * 60 + [("http://small.org/1", True)] * 2 + [("http://mixed.org/1", i % 3 == 0) for i in range(90)]
    outcomes += [(f"http://clean{i % 40}.org/", False) for i in range(400)] + [("http://clean1.org/", None), (None, False)]
    labelled = spark.createDataFrame(outcomes, "url string, bad boolean")
    hosts = ["bad.org", "small.org", "mixed.org", "clean1.org", "never-seen.org"]
    pages = spark.createDataFrame([(h, f"https://{h}/new") for h in hosts], "page_id string, url string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules, labelled).collect()}
    assert got == {"bad.org": "block", "small.org": "allow", "mixed.org": "allow", "clean1.org": "allow", "never-seen.org": "allow"}


def test_small_hosts_lean_on_their_domain(spark):
    counts = [(f"h{i}.bad.co.uk", 20, 19) for i in range(20)] + [(f"h{i}.good{i}.co.uk", 20, 0) for i in range(40)] + [("new.bad.co.uk", 1, 0), ("new.good1.co.uk", 1, 0)]
    got = {r["host"]: r for r in host_reputations(spark.createDataFrame(counts, "host string, pages long, bad long"), ("co.uk",)).collect()}
    assert len(got) == len(counts)
    assert got["new.bad.co.uk"]["expected"] > 0.5 > got["new.good1.co.uk"]["expected"]
    assert all(r["lowest"] <= r["expected"] for r in got.values())
    # One good page says less than twenty bad ones.
    assert got["new.bad.co.uk"]["lowest"] < got["h1.bad.co.uk"]["lowest"]


def test_empty_tables(spark, rules):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
