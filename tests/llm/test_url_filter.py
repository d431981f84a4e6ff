from docketflow.llm.url_filter import judge_urls, split_url, unwanted_hosts

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("b.org", "block")]
URLS = [
    "http://a.example.com/en/1", "http://www.example.com/en/1", "http://x.www.example.com/en/", "https://EXAMPLE.com/fr/?q",
    "http://example.com", "http://notexample.com/en/", "http://net/es/1", "http://a.net/ES/1", "http://a.b.org", "http://casino-x.org/y#z",
    "no scheme", "", None, "x://?", "http://a.b.org/p/q?r=://c.com/", "http://é.com/en/", "http://" + "a." * 300 + "com/",
]


def brute_force(url):
    host, path = split_url(url)
    fitting = []
    for rule, verdict in RULES:
        own, slash, rest = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fitting.append((len(rule), rule, verdict))
    _, rule, verdict = max(fitting, default=(0, None, "block" if "casino" in host else "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_brute_force(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    rules = spark.createDataFrame(RULES + [(None, "block")], "rule string, verdict string")
    found = {r.page_id: r for r in judge_urls(pages, rules, unwanted_hosts(pages)).collect()}
    for i, url in enumerate(URLS):
        assert tuple(found[i])[1:] == brute_force(url), url


def test_long_list_and_empty_tables(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.org') as rule", "'block' as verdict")
    none = listed.where("false")
    pages = spark.range(0, 40_000, 7).selectExpr("id as page_id", "concat('http://www.h', id, '.org/') as url")
    found = judge_urls(pages, none, listed).groupBy("verdict").count().collect()
    assert {r.verdict: r["count"] for r in found} == {"block": 2858, "allow": 2857}
    assert judge_urls(pages.where("false"), none, none).count() == 0
