"""Page verdicts: addresses, rules, and ranks against a dense computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.host_trust import judge, spread

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://a.EXAMPLE.org/es/1?x=/", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://x.com/fr/#/de/", "x.com", "/fr/", "com/fr/", "allow"),
    ("http://x.com/fr", "x.com", "/fr", None, None),
    ("http://org?u=://b.com/de/", "org", "", None, None),
    ("nothing", "", "", None, None),
    (None, "", "", None, None),
    ("", "", "", None, None),
])
def test_addresses_and_rules(spark, url, host, path, rule, verdict):
    got = judge(spark.createDataFrame([(1, url, None)], SCHEMA)).first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == (verdict or "allow") or (rule is None and host)


def test_ranks_equal_dense_iteration(spark):
    rng = np.random.default_rng(4)
    weights = rng.random((8, 8)) * (rng.random((8, 8)) < 0.4)
    edges = spark.createDataFrame([("t", str(i), str(j), float(w)) for (i, j), w in np.ndenumerate(weights) if w],
                                  "kind string, src string, dst string, weight double")
    seeds = spark.createDataFrame([("t", "0", 3.0), ("t", "5", 1.0)], "kind string, host string, score double")
    start = np.array([0.75, 0, 0, 0, 0, 0.25, 0, 0])
    moves = weights / np.where(weights.sum(axis=1, keepdims=True) > 0, weights.sum(axis=1, keepdims=True), 1)
    want = start
    for _ in range(12):
        want = 0.7 * want @ moves + 0.3 * start
    got = {int(r.host): r.score for r in spread(edges, seeds).collect()}
    assert np.allclose([got.get(i, 0) for i in range(8)], want)


def test_links_to_blocked_hosts_spoil_a_host(spark):
    link = '<a href="{}">x</a>'.format
    rows = [(1, "http://bad.com/de/1", None), (2, "http://bad.com/de/1", None), (3, "http://friend.net/", link("http://BAD.com/x")),
            (4, "http://good.org/", link("//cited.net/a")), (5, "http://cited.net/", ""), (None, "http://alone.net", None)]
    got = {r.page_id: r.verdict for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", None: "allow"}
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
    assert judge(spark.createDataFrame(rows, SCHEMA).withColumn("host", F.lit(1))).count() == len(rows)
