"""Vector compression against a plain k-means in Python's own whole numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from unirec.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=4, entries=256, rounds=4):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in cut.values():
                groups[nearest(v[p], books[p])[1]].append(v[p])
            for n, group in groups.items():
                books[p][n] = tuple(sum(x) // len(group) for x in zip(*group))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += sum(d for d, _ in found[i])
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{n:02x}" for _, n in found[i]), sum(d for d, _ in found[i]), by_label[label], digest) for i, _, label in kept}


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 16))
    rows = [(i * 3, (centres[i % 12] + rng.normal(scale=0.3, size=16)).tolist(), None if i % 5 == 0 else i % 3) for i in range(400)]
    rows += [(2000 + i, rows[i][1], 7) for i in range(30)]  # repeated vectors
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("x")).repartition(5)
    assert {tuple(r) for r in vector_codes.compress(frame).collect()} == plain(rows)


def test_few_odd_and_no_vectors(spark):
    rows = [(5, [0.1] * 8, 1), (2, [0.5] * 8, 1), (9, [0.1] * 8, None)]
    odd = [(1, None, 1), (3, [None] * 8, 1), (4, [float("nan")] * 8, 1), (6, [float("-inf")] * 8, None)]
    assert {tuple(r) for r in vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA)).collect()} == plain(rows)
    uneven = spark.createDataFrame([(None, [1.0, 2.0, 3.0], 1), (1, [], 1), (1, [1.0] * 5, 2), (1, [1.0] * 5, 2)], SCHEMA)
    assert {r.error for r in vector_codes.compress(uneven).collect()} == {0}
    assert vector_codes.compress(spark.createDataFrame(odd, SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
