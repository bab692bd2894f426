"""Lexical ranking by matrix products against scores computed term by term."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from unirec.llm import dense_ranking


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in found]


def plain(items, docs):
    held = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 10 + 90 * sum(counts.values()) * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                    for t in set(terms(text)) if counts[t])
            scores.append((-s, doc))
        out |= {(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10]) if s < 0}
    return out


def test_ranking_equals_plain_scores(spark, monkeypatch):
    for name, size in (("ITEMS", 7), ("TERMS", 16), ("DOCUMENTS", 20)):  # many tiles of every kind
        monkeypatch.setattr(dense_ranking, name, size)
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Straße", "X1", "x1", "中文"]

    def text(most):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n", "_"]) for _ in range(rng.randrange(most)))

    docs = [(i, text(40)) for i in range(300)] + [(1000 + i, "w1 w2 É") for i in range(30)] + [(2000, None), (2001, " .,"), (2002, "w3 " * 20_000)]
    items = [(i, text(25)) for i in range(40)] + [(50, None), (51, "?"), (52, "nowhere"), (53, "w1 w1 W1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = dense_ranking.rank_documents(asked, frame)
    assert sorted(map(tuple, got.collect())) == sorted(plain(items, docs))
    monkeypatch.setattr(dense_ranking, "ITEM_BYTES", 1000)  # several passes over the documents
    assert sorted(map(tuple, dense_ranking.rank_documents(asked, frame).collect())) == sorted(plain(items, docs))


def test_ranking_of_odd_and_empty_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "one text"), (None, "id"), (1, "word5x5")], "item_id long, text string")
    got = dense_ranking.rank_documents(items, odd_documents)
    assert [(r.item_id, r.rank, r.doc_id) for r in got.collect() if r.item_id is None] == [(None, 1, 8), (None, 2, 8)]
    assert dense_ranking.rank_documents(items.limit(0), odd_documents).count() == 0
    assert dense_ranking.rank_documents(items, odd_documents.limit(0)).count() == 0
