import random

from pyspark.sql import functions as F

from tidewire.llm.urls import RULES, judge_urls, train_filter, url_features


def parts(url):
    rest = (url or "").partition("://")[2]
    host = min((rest.partition(c)[0] for c in "/?#"), key=len)
    return host.lower(), min((rest[len(host):].partition(c)[0] for c in "?#"), key=len)


def rule(host, path):
    fits = [r for r in RULES for domain, slash, start in [r.pattern.partition("/")]
            if f".{host}".endswith(f".{domain}") and path.startswith(slash + start)]
    return max(fits, key=lambda r: len(r.pattern), default=None)


def test_rules_match_plain_python(spark, sf):
    pages = spark.read.parquet(f"{sf}/pages.parquet").select("page_id", "url").collect()
    # Addresses made up for the test.
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/x?y#z", "x://example.net?u=http://b.org/fr/", "a://example.netx/",
           "a://notexample.com/de/1", "a://example.com/de/1", "a://b.org/fr/://c", "a://net", "a://x.net#/en/", "a://example.net/en/"]
    rows = [tuple(r) for r in pages] + [(-i, u) for i, u in enumerate(odd, 1)] + [(None, None)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame([], "url string, bad int")).collect()
    assert len(found) == len(rows)
    urls = dict(rows)
    for r in found:
        host, path = parts(urls[r.page_id])
        best = rule(host, path)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.pattern, best.verdict if best else "allow")


def test_held_out_accuracy(spark):
    rng, rows = random.Random(4), []
    for i in range(1500):
        # Made up: bad addresses carry long numbers and many parameters, more often than not.
        bad = i % 2
        tail = f"{rng.randint(10**9, 10**12)}?a=1&b={rng.random()}" if rng.random() < (0.95 if bad else 0.05) else "about/us"
        rows.append((i, f"http://site{i % 40}.example/{tail}/{i}", bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, label int")
    found = judge_urls(pages, pages.where("page_id < 1000").select("url", F.col("label").alias("bad")))
    right = found.join(pages, "page_id").where("page_id >= 1000 and (verdict = 'block') = (label = 1)").count()
    assert right >= 0.9 * 500


def test_one_kind_of_label_trains_nothing(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert train_filter(url_features(pages).withColumn("bad", F.lit(1))) is None
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "url string, bad int")).count() == 0
