"""The manifest, spelling variants and packing against plain Python versions."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.llm import manifest, packing, spelling


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            beside[i] += run[: place % 8] + run[place % 8 + 1 :]
            at[i] = place // 8
        nodes = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0] if nodes else None, beside


@pytest.mark.parametrize("sizes", [{"en": 700, None: 9, "": 1, "é": 64}, {"en": 1}, {"de": 8, "en": 65}, {}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1009, f"Text {i}" if i % 5 else None, lang, i) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tree int")
    docs = docs.withColumn("arrived", F.when(F.col("tree") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.audit(docs, fields=["doc_id", "lang", "text"], received={"text": "arrived"}).collect()
    expected, subroots = {}, {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((d, leaf((d, x, t)), t, i) for d, t, x, i in rows if x == lang)
        subroots[lang], beside = climb([r[1] for r in own])
        expected |= {r[1]: (b, subroots[lang], t is None or i % 2 == 1) for r, b, (_, _, t, i) in zip(own, beside, own, strict=True)}
    root, above = climb(list(subroots.values()))
    above = dict(zip(subroots.values(), above, strict=True))
    assert len(found) == len(rows)
    for r in found:
        beside, subroot, unchanged = expected[r.leaf]
        assert (r.subroot, r.root, r.verified) == (subroot, root, unchanged)
        assert "".join(p.left + p.right for p in r.path) == "".join(beside + above[subroot])
        assert (r.folded_root == root) == unchanged


def test_manifest_of_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(1, "a")] * 20 + [(None, "b"), (None, None)], "doc_id long, text string").withColumn("lang", F.lit("x"))
    found = manifest.audit(docs, fields=["doc_id", "text"]).collect()
    assert len(found) == 22 and all(r.verified for r in found) and len({r.root for r in found}) == 1


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return out - {word}


def plain_variants(texts, least_chars, least_count, ratio=10):
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate({c: c + 32 for c in range(65, 91)})))
    seen = {w: n for w, n in seen.items() if len(w) >= least_chars and n >= least_count}
    letters, out = sorted(set("".join(seen))), {}
    for w, n in seen.items():
        near = edits(w, letters) & seen.keys()
        best = min(near, key=lambda x: (-seen[x], x), default=None)
        form = best if best and seen[best] >= ratio * n else None
        out[w] = (form, n, len(near), seen.get(form))
    return out


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aabcé", k=rng.randint(1, 7))) for _ in range(400)]
    long = ["ab" * 30, "ab" * 30 + "b", "a" + "ab" * 29 + "b", "ab" * 29 + "ba", "a" * 40, "a" * 41, "a" * 42, "a" * 39 + "b", "b" * 300, "b" * 299]
    texts = [None, "", "x" * 20_000, "Straße STRASSE 7 a-b"] + [" ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(400)], k=60)) for _ in range(150)]
    texts += [" ".join(long)] * 2 + [long[0]] * 40 + [long[4]] * 40
    found = spelling.variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"), least_chars=3, least_count=2).collect()
    expected = plain_variants(texts, 3, 2)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    for r in found:
        root = r.word
        while expected[root][0]:
            root = expected[root][0]
        assert r.root == root
    assert len({r.root for r in found} - {r.word for r in found if r.form is None}) == 0


def test_no_spelling_variants_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1 2 3",)], "text string")
    assert spelling.variants(docs).collect() == []


def test_sequences_restore_documents_in_powers_of_two(spark):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(packing.default_vocabulary() + ".json")
    rng = random.Random(8)
    texts = [None, "", "a", "é 漢字 😀 <|endoftext|>", " " * 1_500_000 + "x", "word " * 5000, "word " * 1023]
    texts += [" ".join("".join(rng.choices("abcde", k=5)) for _ in range(rng.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, task string").repartition(5)
    rows = packing.packed(docs).orderBy("doc_id", "start").collect()
    for doc, pieces in itertools.groupby(rows, lambda r: r.doc_id):
        pieces = list(pieces)
        ids = [i for p in pieces for i in p.ids]
        assert ids == exact.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in pieces] == list(itertools.accumulate([0] + [p.length for p in pieces]))[:-1]
        assert {p.document_tokens for p in pieces} == {len(ids)}
        short = [p.length for p in pieces if p.length < 1024]
        assert len(set(short)) == len(short) and all(p.length & (p.length - 1) == 0 for p in pieces)
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    # No number is used twice, and the longest sequences come first.
    by_number = dict(sorted((r.sequence_id, r.length) for r in rows))
    assert len(by_number) == len(rows) and list(by_number.values()) == sorted((r.length for r in rows), reverse=True)
    assert packing.packed(docs.where("false")).count() == 0
