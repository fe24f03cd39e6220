"""Near-duplicates against brute force, components, and source mixing."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm import mixing, near_text, near_vectors
from shelfline.llm.connected import components


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (101, 100)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_texts_share_a_class(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(300)]
    edited = base.copy()
    edited[150] = "changed"
    shared = [word() for _ in range(60)]  # a passage in otherwise different texts
    rows = [(7, " ".join(base)), (3, " ".join(base)), (9, " ".join(edited)), (20, None), (21, ""), (22, None), (30, "two words"), (31, "two words")]
    rows += [(100 + i, " ".join([word() for _ in range(300)] + shared)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("band", F.lit(1))
    classes = {r.id: r.class_id for r in near_text.near_classes(docs).collect()}
    assert classes == {i: i for i, _ in rows} | {7: 3, 9: 3, 31: 30}
    kept = near_text.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert near_text.near_classes(docs.where("false")).count() == 0


def shingle_counts(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_classes_match_brute_force_on_a_group_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 40)
    rng = random.Random(12)
    base = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]

    def edited(times):
        words = base.copy()
        for i in rng.sample(range(0, 200, 8), times):
            words[i] = f"new{rng.randint(0, 10**9)}"
        return " ".join(words)

    # Copies of a text that is not there itself; pairs of them lie on both sides of the threshold.
    texts = [edited(rng.choice((1, 2, 2, 3, 6))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.id: r.class_id for r in near_text.near_classes(docs).collect()}
    shingles, close, far = [shingle_counts(t) for t in texts], 0, []
    for i in range(150):
        for j in range(i):
            alike = (shingles[i] & shingles[j]).total() / (shingles[i] | shingles[j]).total()
            if alike >= 0.82:  # shingles of all texts weigh a little less than the others
                close += 1
                far += [(i, j)] if classes[i] != classes[j] else []
    assert close > 500 and len(far) <= 0.01 * close
    expected = near_text.components(spark.createDataFrame(
        [(i, j) for i in range(150) for j in range(i) if (shingles[i] & shingles[j]).total() / (shingles[i] | shingles[j]).total() >= 0.77],
        "a long, b long",
    ))
    loosest = {r.id: r.component for r in expected.collect()}
    assert all(loosest.get(i) == loosest.get(c) for i, c in classes.items() if i != c)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.12, size=(n, 16)) for n, c in zip(range(1, 21), centres, strict=True)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, vectors[5].tolist())]
    odd = [(901, None), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, []), (905, [None] * 16), (906, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.id: r for r in near_vectors.vector_links(table).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = ((x @ x.T) >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i, _ in rows] == expected.tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd)
    assert found[900].component_id == found[5].component_id


def test_vectors_of_extreme_size_link_by_direction(spark):
    rows = [(1, [1e200, 1.0]), (2, [1e200, 2.0]), (3, [1e-200, 0.0]), (4, [0.0, 1e-320]), (5, [1e200, float("inf")]), (6, [0.0, 3e300])]
    found = near_vectors.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.id: (r.n_links, r.component_id) for r in found.collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (0, 5), 6: (1, 4)}
    assert near_vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("=a", 100), ("=b", 10), ("=c", 100), ("~", 0)], "key string, source_size long")
    targets = {r.key: r.target for r in mixing.water_fill(sizes, (1, 2, 3), 3.0).collect()}
    assert targets == {"=a": 45.0, "=b": 30.0, "=c": 135.0, "~": 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (1 + i % 50), None if i % 10 == 0 else "big" if i % 3 else "small", i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long")
    once = mixing.mix(docs).select("row.doc_id", "row.source", "size", "target", "copies").toPandas()
    taken = (once["size"] * once["copies"]).groupby(once["source"].fillna("")).sum()
    target = once["target"].groupby(once["source"].fillna("")).first()
    assert (abs(taken - target) <= 50).all() and once["copies"].max() <= 3
    again = mixing.mix(docs).select("row.doc_id", "copies").toPandas()
    assert dict(zip(once["doc_id"], once["copies"], strict=True)) == dict(zip(again["doc_id"], again["copies"], strict=True))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == once["copies"].sum()
    assert mixing.mix(docs.where("false")).count() == 0
