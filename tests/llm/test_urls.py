from urllib.parse import urlsplit

from atelier.llm.urls import judge_urls

RULES = {"bad.net/": "block", "good.bad.net/en/": "allow", "org/": "allow"}


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Bad.Net/x?q#f": ("a.bad.net", "/x", "bad.net/"),
        "http://bad.net": ("bad.net", "", None),
        "http://notbad.net/": ("notbad.net", "/", None),
        "https://x.good.bad.net/en/1": ("x.good.bad.net", "/en/1", "good.bad.net/en/"),
        "https://x.good.bad.net/EN/1": ("x.good.bad.net", "/EN/1", "bad.net/"),
        "//a.org/": ("", "", None),
        "ftp://É.org/a://b?c": ("É.org", "/a://b", "org/"),
        "": ("", "", None),
        None: ("", "", None),
        "http://a.org/" + "x" * 5000: ("a.org", "/" + "x" * 5000, "org/"),
    }
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(cases)] * 2, "page_id long, url string, score int")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        host, path, rule = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == RULES[rule] if rule else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_model_judges_what_no_rule_fits(spark):
    known = [f"http://casino-{i}.bad.net/win/{i}" for i in range(60)] + [f"http://library-{i}.org/read/{i}" for i in range(60)]
    new = [f"http://casino-{i}.com/win/{i}" for i in range(100, 130)] + [f"http://library-{i}.com/read/{i}" for i in range(100, 130)]
    pages = spark.createDataFrame(list(enumerate(known + new)), "page_id long, url string")
    for r in judge_urls(pages, RULES).collect():
        assert r.host == urlsplit((known + new)[r.page_id]).hostname
        assert r.verdict == ("allow" if "library" in r.host else "block")
