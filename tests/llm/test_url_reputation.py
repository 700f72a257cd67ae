import re

from tiercast.llm.url_reputation import RULES, host_reputation, judge_urls, judged_page_urls


def by_hand(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1:] if fits else (None, None)


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.ORG/es/1?x=://y", "http://example.org/en/12#t", "http://example.org", "http://x.com/de/#a",
            "x://a.com/fr/?q", "http://notexample.org/es/", "http://É.net/é\n1?", "http://org/", "a://b://c/d", "http://a.com/de/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + urls[-1:])], "page_id long, url string, host string")
    out = judge_urls(pages, spark.createDataFrame([], "host string, bad int"), RULES).collect()
    assert len(out) == len(urls) + 1
    for r in out:
        host, path, (rule, verdict) = by_hand((urls + urls[-1:])[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow")


def test_reputation_shrinks_small_hosts(spark):
    rows = [("big.bad.net", 1)] * 90 + [("big.bad.net", 0)] * 10 + [("new.fine.net", 1)] * 2
    rows += [(f"h{i}.fine.net", int(j == 0)) for i in range(20) for j in range(20)] + [("x.bad.net", None)]
    out = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert out["big.bad.net"].bad_share_bound > 0.6
    assert out["new.fine.net"].bad_share_bound < 0.3 and out["new.fine.net"].bad_share > out["h1.fine.net"].bad_share
    assert out["x.bad.net"].labelled_pages == 0 and out["x.bad.net"].bad_share > 0.3


def test_every_page_is_judged(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    out = judged_page_urls(spark, odd)
    assert out.count() == pages.count() and out.where("verdict is null or host is null or path is null").count() == 0
