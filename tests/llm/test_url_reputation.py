import re

from adpulse.llm.url_reputation import RULES, judge_pages, with_domain


def fits(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0])
    path = re.split("[?#]", rest[len(host) :])[0]
    rules = [r for r in RULES for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(rules, key=len, default=None)


def test_rules_hosts_and_reputation(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/a?x=/y#z", "https://m.example.com/en/1", "https://example.com?/en/", "http://a.net/es/1", "http://a.net/de/://x", "://É.org/#", "http://badexample.com/en/", "x://com/"]
    urls += [f"http://bad{i % 3}.spam.org/{i}" for i in range(60)] + [f"http://h{i % 7}.fine.org/{i}" for i in range(200)] + ["http://new.spam.org/", "http://new.fine.org/"]
    pages = spark.createDataFrame([(i, u, "x", "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    outcomes = spark.createDataFrame([(i, int("spam" in (u or ""))) for i, u in enumerate(urls[:-2])] + [(0, None), (None, 1)], "page_id long, bad int")
    got = {r.page_id: r for r in judge_pages(pages, outcomes).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = fits(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (RULES[rule] if rule else "block" if "spam" in (url or "") else "allow"), url
    assert got[len(urls) - 2].n == 0  # a new host is judged by its domain


def test_without_pages_or_labels(spark):
    none = spark.createDataFrame([], "page_id long, bad int")
    pages = "page_id long, url string"
    assert judge_pages(spark.createDataFrame([], pages), none).collect() == []
    assert judge_pages(spark.createDataFrame([(1, "http://a.org/")], pages), none).first().bad_rate == 0.5


def test_registered_domains(spark):
    want = {
        "a.foo.com.cn": ("com.cn", "foo.com.cn"),
        "b.foo.co.in:8080": ("co.in", "foo.co.in"),
        "foo.co.za": ("co.za", "foo.co.za"),
        "www.example.com": ("com", "example.com"),
        "a.b.c.ck": ("c.ck", "b.c.ck"),
        "x.www.ck": ("ck", "www.ck"),
        "a.b.city.kawasaki.jp": ("kawasaki.jp", "city.kawasaki.jp"),
        "a.xn--55qx5d.cn": ("xn--55qx5d.cn", "a.xn--55qx5d.cn"),
        "a.b.unlisted": ("unlisted", "b.unlisted"),
        "com.cn": ("com.cn", "com.cn"),
        "": ("", ""),
    }
    got = with_domain(spark.createDataFrame([(h,) for h in want], "host string")).collect()
    assert {r.host: (r.suffix, r.domain) for r in got} == want
