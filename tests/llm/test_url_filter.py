from playlog.llm import url_filter


def test_hosts_paths_and_rules(spark):
    cases = [("HTTP://Www.Example.ORG/es/1?q#f", "www.example.org", "/es/1", "example.org/es/", "block"),
             ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
             ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
             ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
             ("https://a.com/fr/x", "a.com", "/fr/x", "com/fr/", "allow"), ("https://com/de/", "com", "/de/", "com/de/", "block"),
             ("https://a.com/fr", "a.com", "/fr", None, "allow"), ("x://h?a/b", "h", "", None, "allow"),
             ("https://a.com:80#/fr/", "a.com:80", "", None, "allow"), (None, "", "", None, "allow"), ("no scheme/fr/", "", "", None, "allow"),
             ("http://b.net/" + "deep/" * 5000, "b.net", "/" + "deep/" * 5000, None, "allow"), ("http://É.net/\n", "É.net", "/\n", None, "allow")]
    cases.append(cases[0])
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(got) == len(cases)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), i


def test_templates_learn_the_bad_branch(spark):
    """Half of the shop's pages are labelled; the unlabelled ones follow their template."""
    urls = [(f"http://shop.net/{part}/{i}/item{i}", part == "spam") for part in ("spam", "news", "blog") for i in range(60)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([("shop.net", u.removeprefix("http://shop.net"), bad) for u, bad in urls[::2]],
                                   "host string, path string, bad boolean")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules=(), labels=labels).collect()}
    assert all((got[i].verdict == "block") == bad for i, (_, bad) in enumerate(urls))
    assert {got[i].template for i, (_, bad) in enumerate(urls) if bad} == {"/spam/*/*"}


def test_no_pages(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
