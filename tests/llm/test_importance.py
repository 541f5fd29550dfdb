from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm.importance import BITS, MISSED, TYPICAL, good_documents, kth_largest, select_by_importance


def test_keeps_good_and_drops_bad_documents_that_it_was_not_fitted_on(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    some, rest = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    kept = select_by_importance(docs, some).select("doc_id", F.lit(1).alias("kept"))
    share = {r.quality: r.share for r in rest.where("toxic = 0").join(kept, "doc_id", "left").groupBy("quality")
             .agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.97 and share[0] < 0.1


def test_weights_and_draw_equal_their_definition(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(("tea milk sugar cup spoon" if i % 2 else "cup spoon nail, bolt screw").split(), k=draw.randint(3, 30)))
             for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 400, 4)], "doc_id long, quality int, toxic int")
    fit = {r.good_id: r.fit for r in good_documents(labels).collect()}

    grams = []
    for text in texts:
        words = re.findall(r"[a-z]+|,", text)
        grams.append([*words, *zip(words, words[1:], strict=False)])
    every = Counter(g for found in grams for g in found)
    good = Counter(g for i, found in enumerate(grams) if fit.get(i) for g in found)

    def log_share(counts, gram):
        return math.log((counts[gram] + 1) / (counts.total() + (1 << BITS)))

    weights = [TYPICAL * sum(log_share(good, g) - log_share(every, g) for g in found) / len(found) for found in grams]
    hashes = [r.h for r in docs.orderBy("doc_id").select(F.xxhash64("doc_id", F.lit("draw")).alias("h")).collect()]
    noise = [-math.log(-math.log(((h % (1 << 64) >> 12) + 0.5) / (1 << 52))) for h in hashes]
    held = sorted(weights[i] for i, fitted in fit.items() if not fitted)
    k = sum(w >= held[int(MISSED * (len(held) - 1))] for w in weights)
    drawn = sorted(range(400), key=lambda i: weights[i] + noise[i], reverse=True)[:k]

    got = {r.doc_id: r.log_weight for r in select_by_importance(docs, labels).collect()}
    assert got == pytest.approx({i: weights[i] for i in drawn})
    assert set(drawn) != set(sorted(range(400), key=weights.__getitem__, reverse=True)[:k])


def test_only_the_fit_is_limited(spark):
    labels = spark.range(300).selectExpr("id as doc_id", "1 as quality", "0 as toxic")
    rows = good_documents(labels, sample=20).collect()
    assert sorted(r.good_id for r in rows) == list(range(300)) and sum(r.fit for r in rows) == 20


def test_odd_rows(spark):
    rows = [(1, "a b c", 1), (2, None, 2), (3, "", 3), (None, "a b", 4), (1, "a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert select_by_importance(docs, none).count() == 5
    out = select_by_importance(docs, some)
    assert out.columns == ["doc_id", "text", "good", "log_weight"] and out.where("doc_id = 1").count() == 2
    assert select_by_importance(docs.where("false"), some).collect() == []


def test_kth_largest_is_exact(spark):
    values = spark.range(5000).select((F.pow(F.col("id") % 700, 3.0)).alias("v"))
    ordered = sorted((r.v for r in values.collect()), reverse=True)
    for k in (1, 7, 8, 2500, 5000):
        assert kth_largest(values, "v", k, few=5) == ordered[k - 1]
