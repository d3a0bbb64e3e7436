from pyspark.sql import functions as F

from tessera.llm.url_lists import judge_urls, with_listed

RULES = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/en/1", "block")]


def test_the_longest_rule_decides_and_the_list_does_for_the_rest(spark):
    urls = {"http://A.org/es/x?y": ("a.org", "/es/x", "a.org/es/", "block"), "https://www.a.org/en/12#z": ("www.a.org", "/en/12", "a.org/en/1", "block"),
            "http://a.org/en/2": ("a.org", "/en/2", "org/", "allow"), "http://ba.org/es/": ("ba.org", "/es/", "org/", "allow"),
            "http://a.org": ("a.org", "", None, "allow"), "x://É.NET/p://q": ("É.net", "/p://q", None, "block"),
            "ftp://b.net/ok": ("b.net", "/ok", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, listed string")
    listed = spark.createDataFrame([("É.net/p://q",), ("É.net/p://q",), ("unseen.net/",), (None,)], "key string")
    rows = sorted(judge_urls(pages, RULES, listed).collect(), key=lambda r: r.page_id)
    assert [tuple(r)[1:] for r in rows] == list(urls.values())
    assert judge_urls(pages.limit(0), RULES, listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, [("org", "/", "allow")], listed.limit(0)).collect()} == {"allow"}


def test_answers_are_exact_for_every_key_of_the_corpus(spark):
    pages = spark.range(60_000).select((F.col("id") % 50_000).cast("string").alias("k"))
    listed = spark.range(0, 50_000, 7).select(F.col("id").cast("string").alias("key"))
    for size in (10**6, 3000):
        out = with_listed(pages, listed, F.col("k"), cascade_keys=size)
        assert out.count() == 60_000
        assert out.filter(F.col("listed") != (F.col("k").cast("long") % 7 == 0)).count() == 0
