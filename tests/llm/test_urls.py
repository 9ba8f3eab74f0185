"""URL rules against a plain version, and the classifier on hosts made up for these tests."""

from foldscope.llm import urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def test_segments_run_together_words():
    split = urls.Segmenter({"cheap": 5, "pills": 5, "the": 500, "rapist": 1, "therapist": 20, "a": 300}).split
    assert split("cheappills") == ("cheap", "pills")
    assert split("therapist") == ("therapist",)
    assert split("thexqzj") == ("the", "xqzj")
    assert split("") == ()


def test_rules_and_classifier(spark):
    cases = {
        "http://WWW.Example.NET/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.net/en/1": ("a.net", "/en/1", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/x#/": ("example.com", "/de/x", "example.com/de/", "block"),
        "https://casinowin.org/fr/2": ("casinowin.org", "/fr/2", "org/fr/", "allow"),
        "https://casinowin.org/en/2": ("casinowin.org", "/en/2", None, "block"),
        "https://bigcasino.com/a": ("bigcasino.com", "/a", None, "block"),
        "gopher": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://y://z/É": ("y:", "//z/É", None, "allow"),
    }
    plain = [(100 + i, f"https://news.garden{i}.com/a/{i}") for i in range(60)]
    unwanted = [(200 + i, f"https://casino{i}.com/a/{i}") for i in range(10)]
    pages = [(i, u, None, "x") for i, u in enumerate(cases)] + [(i, u, "the big garden news", "x") for i, u in plain]
    pages += [(i, u, "a win in the <b>Casino</b>", "x") for i, u in unwanted]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, rule string")
    got = {r.id: r for r in urls.filter_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()}
    assert len(got) == len(cases) + 70
    assert all(got[i].verdict == "block" for i, _ in unwanted)
    for i, (url, expected) in enumerate(cases.items()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == expected, url
    assert all(got[i].verdict == "allow" for i, _ in plain)


def test_unwanted_hosts_without_seed_words_are_blocked(spark):
    """Hosts are known by the words they share with pages that say what they are; one mention elsewhere does no harm."""
    # Addresses and texts made up for this test.
    lucky = [(i, f"https://lucky{place}.com/{i}", "play poker here, lucky winner, royal palace, golden crown") for i, place in enumerate(["winner", "palace", "crown"] * 8)]
    plain = [(100 + i, f"https://{place}garden.com/{i}", "golden royal flowers in the garden") for i, place in enumerate(["royal", "golden", "flower"] * 20)]
    cases = [(500, "https://luckyroyal.com/x", None), (501, "https://luckywinner.com", ""), (502, "https://royalgarden.com/x", "a poker table for the garden"), (503, "https://garden.com/", None)]
    pages = spark.createDataFrame(lucky + plain + cases, "page_id long, url string, html string")
    got = {r.id: r.verdict for r in urls.filter_urls(pages, spark.createDataFrame([], "rule string, verdict string")).collect()}
    assert [got[i] for i in (500, 501, 502, 503)] == ["block", "block", "allow", "allow"]
    assert all(got[i] == "block" for i, *_ in lucky) and all(got[i] == "allow" for i, *_ in plain)


def test_empty_tables_and_repeated_ids(spark):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/", None), (1, "http://a.net/", ""), (None, None, None)], "page_id long, url string, html string")
    assert sorted(r.verdict for r in urls.filter_urls(pages, rules).collect()) == ["allow", "block", "block"]
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_rare_words_are_known(spark):
    """A word rarer than tens of thousands of others still keeps its name from being split."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    others = ["q" + a + b + c + "q" for a in letters for b in letters for c in letters] + ["x" + a + b + c + "j" for a in letters for b in letters for c in letters[:10]]
    # Addresses made up for this test.
    pages = [(1, "https://middlesex.com/a", " ".join(others)), (2, "https://middlecasino.com/a", " ".join(others)), (3, None, "middlesex " + "middle " * 50)]
    pages += [(10 + i, f"https://middle.com/{i}", "") for i in range(20)] + [(200 + i, f"https://garden.com/{i}", "") for i in range(300)]
    unwanted = [(40 + i, f"https://{name}{i}.com", name) for i, name in enumerate(["casino", "sex"] * 50)]
    pages = spark.createDataFrame(pages + unwanted, "page_id long, url string, html string")
    got = {r.id: r.verdict for r in urls.filter_urls(pages, spark.createDataFrame([], "rule string, verdict string")).collect()}
    assert all(got.pop(i) == "block" for i, *_ in unwanted)
    assert got.pop(2) == "block" and set(got.values()) == {"allow"}
