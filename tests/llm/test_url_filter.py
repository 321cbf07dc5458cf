"""Url rules and the Bloom filter of listed urls, against plain Python."""

from shelfspark.llm import url_filter as U

RULES = [U.Rule("block", "net", "/"), U.Rule("allow", "example.net", "/en/"), U.Rule("block", "a.org", "/x")]

# made up for the test
PAGES = [
    (1, "http://Example.NET/en/1", "example.net", "/en/1", "example.net/en/", "allow"),
    (2, "http://www.example.net/de/1?x", "www.example.net", "/de/1", "net/", "block"),
    (3, "http://internet/de", "internet", "/de", None, "allow"),
    (4, "http://example.net", "example.net", "", None, "allow"),
    (5, None, "", "", None, "allow"),
    (6, "no scheme a.org/x", "", "", None, "allow"),
    (7, "https://bad.com:443/p?utm_source=a&b=1#top", "bad.com:443", "/p", None, "block"),
    (8, "https://bad.com/p?b=2", "bad.com", "/p", None, "allow"),
    (9, "x://y://z/?q", "y:", "//z/", None, "allow"),
    (10, "HTTP://BAD.com/", "bad.com", "/", None, "block"),
    (11, "ftp://b.a.org/xyz", "b.a.org", "/xyz", "a.org/x", "block"),
    (None, "http://É.com/", "É.com", "/", None, "allow"),
]
LISTED = [("http://bad.com/p?b=1",), ("bad.com",), ("http://bad.com",), ("http://bad.com",), (None,), ("http://www.example.net/en/",)]


def test_rules_list_and_odd_urls(spark):
    pages = spark.createDataFrame([(p[0], p[1], "x") for p in PAGES] * 2, "page_id long, url string, canonical string")
    found = U.judge_urls(pages, spark.createDataFrame(LISTED, "url string"), RULES).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, *rest) for i, _, *rest in PAGES] * 2, key=str)


def test_empty_tables(spark):
    pages, none = spark.createDataFrame([(1, "http://a/")], "page_id long, url string"), spark.createDataFrame([], "page_id long, url string")
    assert [r.verdict for r in U.judge_urls(pages, none).collect()] == ["allow"]
    assert U.judge_urls(none, pages, RULES).collect() == []


def test_a_crowded_filter_changes_no_verdict(spark, monkeypatch):
    """With a single block nearly every url is a possible hit; the exact join decides, for frequent urls too."""
    monkeypatch.setattr(U, "MAX_BLOCKS", 1)
    monkeypatch.setattr(U, "HOT_SHARE", 10)
    pages = spark.range(3000).selectExpr("id as page_id", "concat('http://h/', if(id % 3 = 0, 0, if(id % 3 = 1, 1, id))) as url")
    listed = spark.range(0, 3000, 2).selectExpr("concat('http://h/', id) as url")
    found = {r.page_id: r.verdict for r in U.judge_urls(pages, listed).collect()}
    assert found == {i: "block" if (0, 1, i)[i % 3] % 2 == 0 else "allow" for i in range(3000)}


def test_filter_finds_every_listed_url_and_few_others(spark):
    urls = spark.range(20000).selectExpr("concat('h/', id) as canonical")
    listed, blocks = urls.limit(10000), 10000 * U.BITS_PER_URL // (64 * U.WORDS)
    hit = " and ".join(f"(word_{i} & bit_{i}) <> 0" for i in range(U.WORDS))
    asked = urls.select("canonical", U._block(urls.canonical, blocks).alias("block"), *[U._bit(urls.canonical, i).alias(f"bit_{i}") for i in range(U.WORDS)])
    passed = asked.join(U.bloom_filter(listed, blocks), "block").where(hit)
    assert passed.join(listed, "canonical").count() == 10000
    assert passed.count() < 10500
