"""Operators with exactly defined results, against plain versions over small tables."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from unirec.llm import mixing, near_duplicates, repeated_passages, segmentation, topk_search
from unirec.llm.suffix_sort import deep_shallow_sort
from unirec.llm.text import repeated_window_words


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(120)]
    rows += [(120, rows[7][1]), (121, rows[7][1]), (122, [0.0] * 6), (123, []), (124, None), (125, [1.0, None]), (126, [float("nan")]), (None, [1.0])]
    got = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 7 == 0)
    usable = {i: np.floor(256 * np.pad(np.float32(v), (0, 6 - len(v))).astype(float)).astype(int) for i, v in rows[:124]}
    want = set()
    for q in (i for i in usable if i % 7 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert topk_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_deep_shallow_sort():
    rng = np.random.default_rng(2)
    rows = (97 + (rng.random((400, 50)) < 0.04)).astype(np.uint8)
    order, shared = deep_shallow_sort(rows)
    found = [rows[i].tobytes() for i in order]
    assert found == sorted(found)
    assert shared[0] == 0
    assert all(a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] or n == 50 for a, b, n in zip(found, found[1:], shared[1:]))


def removed(texts):
    """Plain version: the kept bytes of (doc_id, bytes) rows in order of id."""
    seen, out = {}, []
    for doc, text in sorted(texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if seen.setdefault(text[i : i + 50], doc) < doc:
                gone[i : i + 50] = True
        out.append((doc, len(text), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                    hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (49, 50, 51, 120, 400)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("xyz ü\n", k=70)) for _ in range(6)), "en", "a") for i in range(80)]
    rows += [(100, "a" * 300, "en", "a"), (101, "a" * 120, "en", "a"), (102, None, "en", "a"), (103, "\0" * 60 + "b", "en", "a"), (104, "\0" * 60, "en", "a")]
    got = repeated_passages.find_repeats(documents(rows).repartition(5))
    assert sorted(map(tuple, got.collect())) == removed([(i, (t or "").encode()) for i, t, *_ in rows])


def test_passages_repeated_inside_documents_of_many_chunks(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK", 500)
    monkeypatch.setattr(repeated_passages, "SHARD", 5000)
    rng = random.Random(7)
    passages = ["".join(rng.choices("abcdef ", k=n)) for n in (60, 130, 264)] + ["-" * 200, "=+" * 90]
    rows = [(i, "".join(rng.choice(passages) + "".join(rng.choices("uvwxyz\n", k=rng.randrange(40))) for _ in range(5)), "en", "a") for i in range(40)]
    got = repeated_passages.find_repeats(documents(rows))
    assert sorted(map(tuple, got.collect())) == removed([(i, t.encode()) for i, t, *_ in rows])


def test_passages_of_odd_documents(odd_documents):
    assert repeated_passages.find_repeats(odd_documents).count() == odd_documents.count()
    left = repeated_passages.without_repeats(odd_documents)
    assert left.columns == odd_documents.columns
    assert [r.doc_id for r in odd_documents.join(left, "doc_id", "left_anti").where("doc_id is not null").collect()] == [6]
    assert repeated_passages.without_repeats(odd_documents.limit(0)).count() == 0


def shingles(text):
    words = text.encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def probability_jaccard(x, y):
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in x.keys() | y.keys()) for d in x.keys() & y.keys())


def test_near_duplicate_classes_equal_brute_force(documents):
    rng = random.Random(4)
    rows = []
    for family in range(8):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(40, 160))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy), "en", "a"))
    parent = {r[0]: r[0] for r in rows}

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for (a, x, *_), (b, y, *_) in combinations(rows, 2):
        if a // 8 == b // 8 and probability_jaccard(shingles(x), shingles(y)) >= 0.8:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    got = near_duplicates.near_duplicate_classes(documents(rows))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: find(i) for i in parent}


def test_near_duplicates_that_differ_from_the_original_of_their_family(documents):
    rows = []
    for family in range(16):
        words = [f"f{family}w{i}" for i in range(1000)]
        copies = [words[:990] + [f"n{n}"] + words[991:] for n in range(6)]
        # The last is similar to the one before it (0.81) but not to the original (0.785).
        rows += [(family * 10 + i, " ".join(t), "en", "a") for i, t in enumerate([words, *copies, words[:970], words[:785]])]
    got = near_duplicates.near_duplicate_classes(documents(rows))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i // 10 * 10 for i, *_ in rows}


def test_near_duplicates_are_found_whatever_their_digest(documents):
    words = " ".join(f"w{i}" for i in range(100))
    digests = {text: hashlib.md5(text.encode()).digest() for text in (f"{words} n{i}" for i in range(3000))}
    low = min(digests, key=digests.get)
    tildes = [text for text, digest in digests.items() if digest[:1] == b"~"]
    assert tildes
    got = near_duplicates.near_duplicate_classes(documents([(i, t, "en", "a") for i, t in enumerate([low, *tildes])]))
    assert {r.class_id for r in got.collect()} == {0}


def numbered_shingles(texts):
    """(numbers, counts) of each text's shingles, as the operator's own similarity takes them."""
    numbers, out = {}, []
    for text in texts:
        counts = {numbers.setdefault(run, len(numbers)): n for run, n in shingles(text).items()}
        out.append((np.array(sorted(counts)), np.array([counts[k] for k in sorted(counts)], float)))
    return out


def test_large_family_gives_fewer_links_than_texts(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 60)
    rng = random.Random(16)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):  # most copies differ too much from one another, yet all are connected through others
        copy = list(words)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(150)] = f"n{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy), "en", "a"))
    docs = documents(rows)
    sketches = near_duplicates.stored(near_duplicates.sketch(docs), "sketches")
    links = near_duplicates.similar_texts(sketches)
    assert links.count() < 10 * len(rows)
    weights = numbered_shingles([t for _, t, *_ in rows])
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if group[a] != group[b] and near_duplicates.similarity(weights[a], weights[b]) >= 0.8:
            group = [group[a] if g == group[b] else g for g in group]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2) if group[a] == group[b]]
    assert sum(found[a] == found[b] for a, b in pairs) > 0.99 * len(pairs)
    assert all(group[a] == group[b] for a, b in combinations(range(len(rows)), 2) if found[a] == found[b])


def test_recall_against_all_similar_pairs_of_a_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {" ".join((r.text or "").split()): r.doc_id for r in docs.collect()}
    weights, holders = dict(zip(texts.values(), numbered_shingles(texts))), defaultdict(list)
    for doc, (runs, _) in weights.items():
        for run in runs.tolist():
            holders[run].append(doc)
    pairs = {pair for docs_ in holders.values() for pair in combinations(sorted(docs_), 2)}
    alike = [(a, b) for a, b in pairs if near_duplicates.similarity(weights[a], weights[b]) >= 0.8]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert alike and all(found[a] == found[b] for a, b in alike)


def test_similarity_of_weighted_shingles():
    rng = np.random.default_rng(5)
    for _ in range(50):
        x, y = (Counter(rng.integers(0, 12, 20).tolist()) for _ in range(2))
        packed = [near_duplicates.unpack(near_duplicates.pack(np.array(sorted(c), np.uint64), np.array([c[k] for k in sorted(c)]))) for c in (x, y)]
        assert abs(near_duplicates.similarity(*packed) - probability_jaccard(x, y)) < 1e-9


def test_classes_of_odd_documents(odd_documents):
    got = near_duplicates.near_duplicate_classes(odd_documents)
    assert got.count() == odd_documents.count()
    classes = defaultdict(set)
    for row in got.where("doc_id is not null").collect():
        classes[row.doc_id].add(row.class_id)
    assert classes[6] == {5} and classes[7] == {4} and classes[1] == {1} and classes[2] == {2} and classes[3] == {3}
    kept = near_duplicates.keep_one_each(odd_documents.withColumn("_kept", F.lit(1)))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 2, 3, 4, 5, 8, 8, 9]
    assert near_duplicates.keep_one_each(odd_documents.limit(0)).count() == 0


def test_mix_reaches_targets(documents, odd_documents):
    rng = random.Random(6)
    sizes = {"a": 30, "b": 4000, "c": 500, None: 2000}
    rows = [(i, " ".join("w" * 3 for _ in range(rng.randrange(1, 9))), "en", s) for s, n in sizes.items() for i in range(n)]
    got = mixing.mix_report(documents(rows)).toPandas()
    words = {s: sum(len(t.split()) for _, t, _, x in rows if x == s) for s in sizes}
    weights, targets, left = {"a": 1, "b": 2, "c": 3, None: 1}, {}, float(sum(words.values()))
    while over := [s for s in weights if s not in targets and left * weights[s] / sum(w for x, w in weights.items() if x not in targets) > 3 * words[s]]:
        for s in over:
            targets[s] = 3 * words[s]
        left = sum(words.values()) - sum(targets.values())
    rest = sum(w for x, w in weights.items() if x not in targets)
    targets |= {s: left * w / rest for s, w in weights.items() if s not in targets}
    for source, group in got.assign(source=got.source.fillna("-")).groupby("source"):
        target = targets[None if source == "-" else source]
        assert abs(group.target.iloc[0] - target) < 1e-6 * target
        assert abs(group.taken.sum() - target) <= 8
    assert (got.taken <= 3 * got["size"]).all()
    assert mixing.mix_report(odd_documents).count() == odd_documents.count()
    assert mixing.mix(odd_documents.withColumn("size", F.lit("x"))).columns == [*odd_documents.columns, "size"]
    assert mixing.mix_report(odd_documents.limit(0)).count() == 0


def test_repeated_window_words():
    assert repeated_window_words(b"a b c x a b c y".split()) == 6
    assert repeated_window_words(b"a a a a".split()) == 4
    assert repeated_window_words(b"a b".split()) == 0


def test_best_segmentations_equal_all_segmentations():
    vocabulary = segmentation.load_vocabulary()

    def every(word, at=0):
        if at == len(word):
            yield 0.0, ()
        for end in range(at + 1, len(word) + 1):
            node = vocabulary.trie
            for char in word[at:end]:
                node = node.get(char, {})
            known = node.get("")
            if known or end == at + 1:
                data = word[at:end].encode()
                score, ids = (known[1], (known[0],)) if known else (vocabulary.byte_score * len(data), tuple(vocabulary.byte_ids[b] for b in data))
                yield from ((score + s, ids + rest) for s, rest in every(word, end))

    for word in (" there", " thing", "中文 ", " é\0▁", " in", "x"):
        want = sorted(every(word), key=lambda x: -x[0])
        got = segmentation.n_best(word, 5, vocabulary)
        assert np.allclose([s for s, _ in got], [s for s, _ in want[:5]])
        ids, score, gap = segmentation.best_and_gap(word, vocabulary)
        assert abs(score - want[0][0]) < 1e-9
        assert b"".join(vocabulary.raw[i] for i in ids).decode() == word
        assert len(want) == 1 or abs(gap - (want[0][0] - want[1][0])) < 1e-9


def test_decoding_gives_every_text_back(spark, odd_documents, data_root):
    vocabulary = segmentation.load_vocabulary()
    checked = segmentation.encode_and_check(odd_documents, vocabulary)
    assert [r.unchanged for r in checked.collect()] == [True] * odd_documents.count()
    assert segmentation.encode_and_check(odd_documents.limit(0), vocabulary).count() == 0
    whole = segmentation.encode_and_check(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), vocabulary)
    assert whole.where("not unchanged").count() == 0 < whole.count()


def test_segmentation_round_trip(odd_documents):
    vocabulary = segmentation.load_vocabulary()
    tokens = segmentation.encode(odd_documents, vocabulary)
    texts = sorted((r.text for r in segmentation.decode(tokens, vocabulary).collect()))
    assert texts == sorted(r.text or "" for r in odd_documents.collect())
    for row in tokens.collect():
        for other in row.others:  # every other segmentation stands for the same text
            ids = list(row.ids)
            for change in sorted(other.changes, key=lambda c: -c.start):
                ids[change.start : change.start + change.length] = change.ids
            assert [vocabulary.raw[i] for i in ids] != [vocabulary.raw[i] for i in row.ids]
            assert b"".join(vocabulary.raw[i] for i in ids) == b"".join(vocabulary.raw[i] for i in row.ids)
            assert other.score <= row.score + 1e-9
