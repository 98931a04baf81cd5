"""URL rules against a plain reading of them, and reputations of made-up hosts."""

from __future__ import annotations

import re
from urllib.parse import urlunsplit

from pyspark.sql import functions as F

from orderlake.llm.host_reputation import URL_RULES, host_levels, judge_urls, page_outcome, page_verdicts
from orderlake.sources.lake import read_table

SCHEMA = "page_id long, url string, good boolean, host int, suffix string"


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    return lower, re.match(r"[^?#]*", rest[len(host) :])[0]


def rule(host: str, path: str) -> tuple[str | None, str | None]:
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, None)


URLS = [
    None, "", "no scheme", "http://", "HTTP://EXAMPLE.net/en/a?b#c", "https://a.example.net/en", "https://example.net", "https://net/x", "https://anet/x",
    "https://example.com/de/1", "https://shop.example.com/de/?x", "https://example.com/fr/", "https://x.org/fr/ü", "https://x.org/FR/", "a://b://c/d",
    "https://x.org?/fr/", "https://x.org#/fr/", "https://ÄB.NET/\n/x", urlunsplit(("https", "x.org", "/fr/" + "y" * 5_000, "", "")),
]


def test_hosts_paths_and_rules(spark):
    df = spark.createDataFrame([(i, u, None, 1, "s") for i, u in enumerate(URLS * 2)], SCHEMA)
    found = judge_urls(df).collect()
    assert len(found) == 2 * len(URLS)
    for row in found:
        host, path = parts(URLS[row["page_id"] % len(URLS)])
        text, verdict = rule(host, path)
        assert (row["host"], row["path"], row["rule"]) == (host, path, text)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")
    assert judge_urls(df.limit(0)).isEmpty()


def test_reputation_shrinks_few_outcomes_and_blocks_bad_hosts(spark):
    pages = []
    for host, good, bad in (("bad.example.io", 2, 198), ("good.example.io", 190, 10), ("new.example.io", 0, 1), ("fine.site.io", 95, 5), ("sour.other.io", 1, 99)):
        pages += [(f"https://{host}/{i}", i < good) for i in range(good + bad)]
    pages.append(("https://unseen.site.io/", None))
    df = spark.createDataFrame([(i, u, g, 0, "") for i, (u, g) in enumerate(pages)], SCHEMA)
    found = {r["host"]: r for r in judge_urls(df).collect()}
    assert {h for h, r in found.items() if r["verdict"] == "block"} == {"bad.example.io", "sour.other.io"}
    assert found["new.example.io"]["reputation"] > 0.1  # one bad page says little
    assert abs(found["unseen.site.io"]["reputation"] - found["fine.site.io"]["reputation"]) < 0.2


def test_pages(spark, mid_dir):
    found = {r["page_id"]: r for r in page_verdicts(spark, mid_dir).collect()}
    pages = read_table(spark, f"{mid_dir}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        host, path = parts(page["url"])
        row = found[page["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule(host, path)[0])


def test_blocks_hosts_whose_pages_are_unwanted(spark, large_dir):
    judged = [r for r in page_verdicts(spark, large_dir).collect() if r["rule"] is None]
    blocked = {r["host"] for r in judged if r["verdict"] == "block"}
    assert any("casino" in host for host in blocked)
    assert len(blocked) < 0.2 * len({r["host"] for r in judged})


def test_outcomes_and_registered_domains(spark):
    sources = {"<p>Fine words</p>": True, "<p>Best CASINO</p>": False, "<p>Occasional</p>": True, "%$#" * 9: False, "": None, None: None}
    pages = spark.createDataFrame([(html,) for html in sources], "html string")
    assert [r[0] for r in pages.select(page_outcome(F.col("html"))).collect()] == list(sources.values())
    hosts = {"a.b.co.uk": "b.co.uk", "b.com.br": "b.com.br", "x.y.io": "y.io", "co.uk": "co.uk", "localhost": "localhost", "": ""}
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(host_levels(F.col("host"))["domain"]).collect()
    assert [r[0] for r in found] == list(hosts.values())
