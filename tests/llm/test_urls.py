from __future__ import annotations

import random
import re

import pyarrow as pa

from vigil.llm.queries import SITES, page_verdicts
from vigil.llm.urls import Automaton, Rule, judge_urls


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in SITES for h, p in [r.name.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    globs = ["".join(rng.choices("ab/*+?", k=rng.randrange(1, 9))) for _ in range(60)]
    automaton = Automaton([Rule(g, "block", (g,)) for g in globs])
    texts = ["".join(rng.choices("ab/é", k=rng.randrange(9))) for _ in range(400)]
    shown = {"*": ".*", "+": "[^/]*", "?": "."}
    patterns = [re.compile("".join(shown.get(c, c) for c in g).encode("latin1"), re.S) for g in globs]
    want = [next((i for i, p in enumerate(patterns) if p.fullmatch(t.encode())), -1) for t in texts]
    assert automaton.best(pa.array(texts)).tolist() == want


def test_verdicts(spark, sf001, tmp_path):
    urls = [None, "", "no scheme.com/", "http://COM/x", "http://a.com", "http://Example.COM/en/1?u=http://b.net/es/",
            "https://www.example.com/en/", "http://www.example.com/EN/", "ftp://x.net/fr/#a", "http://notexample.com/en/",
            "http://x/y.example.com/en/", "http://net/es/", "a://b://c.com/", "http://x.net/es", "http://é.net/es/\n", "http://casino.xyz", "http://casino.xyz/", "http://my-casino.xyz?a", "http://spills.org/", "http://a.pills-now.org/x/y",
            "http://x.org/casino.xyz", "http://warez"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    for folder in (str(tmp_path), sf001):
        rows = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        out = page_verdicts(spark, folder).collect()
        assert len(out) == len(rows)
        for r in out:
            host, path, rule, verdict = expected(rows[r.page_id])
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == (verdict or ("block" if re.search("(^|[.-])(spam|pills|casino|porn|warez)[.-]", host) else "allow"))


def test_clashing_columns_and_empty_table(spark):
    df = spark.createDataFrame([], "url string, host int, verdict int")
    out = judge_urls(df, SITES)
    assert out.columns == ["url", "host", "path", "rule", "verdict"] and out.collect() == []
