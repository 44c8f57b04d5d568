"""URL rules against a plain loop over all rules."""

from encore.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"),
         ("blog.example.org", "/", "block"), ("org", "/es/o", "block"), ("Com", "/a", "block"), (None, "/", "block")]
URLS = [None, "", "no scheme/x", "http://", "http://org", "http://org/", "https://Example.ORG/es/1?x=/es/ok",
        "https://example.org/es/ok/2#top", "http://www.blog.example.org/es/okay", "http://notexample.org/es/1",
        "http://example.orgs/es/1", "http://a.com/A", "http://a.com/a://b", "ftp://x.com/abc", "http://x.com/b",
        "http://x.com?/a", "http://.com/a", "http://org./x", "http://" + "a." * 500 + "org/" + "y" * 5000]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host, path = rest[:ends[0]].lower(), rest[ends[0]:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in RULES
            if h and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_every_url_gets_the_longest_fitting_rule(spark):
    rows = [(i, u, "kept") for i, u in enumerate(URLS + URLS[5:8])]
    pages = spark.createDataFrame(rows, "id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules)
    assert got.columns == ["id", "url", "host", "path", "rule", "verdict"]
    assert {r.id: tuple(r)[2:] for r in got.collect()} == {i: expected(u) for i, u, _ in rows}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.org/x",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, rules, otherwise="block").collect()] == [
        ("http://a.org/x", "a.org", "/x", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0
