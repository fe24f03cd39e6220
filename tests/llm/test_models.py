"""Learned operators: language model, toxicity, quality rules, pieces."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm import language_model, pieces, quality, toxicity, words


def test_probabilities_add_up_after_every_history(spark):
    seen = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 1), (1, 1)] + [(7, 2)] * 9
    model = language_model.Model(spark.createDataFrame(seen, "h long, w long"))
    asked = [(h * 1000 + w, h, w) for h in (1, 2, 7, 99) for w in (1, 2, 3, 555)]
    scores = model.score(spark.createDataFrame(asked, "id long, h long, w long")).collect()
    for h in (1, 2, 7, 99):
        assert sum(10**r.score for r in scores if r.id // 1000 == h) == pytest.approx(1.0)


def test_longer_histories_count_and_probabilities_still_add_up(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b", "c b a", "d"]
    asked = [f"{before} b {w}" for before in ("a", "x", "q") for w in ("a", "b", "c", "d", "x", "new", "")]
    rows = [(i, t) for i, t in enumerate(texts + asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = language_model.neighbours(docs, "text", "doc_id", F.col("doc_id") < len(texts))
    model = language_model.Model(grams.where("training").drop("id", "training"))
    # The third token of every asked text, after its two words.
    start = spark.createDataFrame([(i, t) for i, t in rows if i >= len(texts)], "doc_id long, text string")
    third = start.select(F.col("doc_id").alias("id"), language_model.tokens("text").alias("t")).select(
        "id", F.get("t", F.lit(1)).alias("h"), F.xxhash64(F.get("t", F.lit(1)), F.get("t", F.lit(0))).alias("h2"), F.get("t", F.lit(2)).alias("w")
    )
    p = {rows[r.id][1]: 10**r.score for r in model.score(third).collect()}
    for before in ("a", "x", "q"):
        assert sum(v for t, v in p.items() if t.startswith(before)) == pytest.approx(1.0)
    assert p["a b c"] > p["x b c"] and p["x b d"] > p["a b d"]


def plain_katz(training, texts):
    """Base and model score of each text by recursion over plain dictionaries, three tokens at a time."""
    split = lambda text: [*(text or "").lower().split(), "<end>"]
    padded = lambda text: ["<start>", "<start>", *split(text)]
    single = Counter(w for t in training for w in split(t))
    total = sum(single.values())
    unknown = min(0.5, max(sum(n == 1 for n in single.values()), 1) / total)
    grams = {k: Counter(tuple(p[i - k : i + 1]) for p in map(padded, training) for i in range(2, len(p))) for k in (1, 2)}
    discount = {k: dict(enumerate(language_model.good_turing(Counter(g.values())), 1)) for k, g in grams.items()}

    def after(history):
        return {g[-1]: n for g, n in grams[len(history)].items() if g[:-1] == history}

    def probability(word, history):
        if not history:
            return single[word] / total * (1 - unknown) if word in single else unknown
        seen = after(history)
        if not seen:
            return probability(word, history[1:])
        mass = {w: n * discount[len(history)].get(n, 1.0) / (sum(seen.values()) + 1) for w, n in seen.items()}
        if word in mass:
            return mass[word]
        left = max(1 - sum(probability(w, history[1:]) for w in seen), 1 / (total + 1))
        return (1 - sum(mass.values())) / left * probability(word, history[1:])

    out = []
    for text in texts:
        p = padded(text)
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in split(text))
        out.append((base, sum(math.log10(probability(p[i], tuple(p[i - 2 : i]))) for i in range(2, len(p)))))
    return out


def test_scores_match_a_plain_backoff_model(spark):
    rng = random.Random(6)
    texts = [None, "", "A new b"] + [" ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=rng.randint(1, 25))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = language_model.neighbours(docs, "text", "doc_id", F.col("doc_id") >= 20)
    model = language_model.Model(grams.where("training").drop("id", "training"))
    found = {r.id: (r.base_score, r.score) for r in model.score(grams.drop("training")).collect()}
    expected = plain_katz(texts[20:], texts)
    assert len(found) == len(texts)
    assert all(found[i] == pytest.approx(e) for i, e in enumerate(expected))


@pytest.mark.parametrize("part_tokens", [1_000_000, 40])
def test_texts_in_many_groups_score_like_a_plain_backoff_model(spark, monkeypatch, part_tokens):
    # With small parts, followers of common words are counted in several of them.
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    rng = random.Random(8)
    texts = [None, "", " \tÀ a\n", "new A"] + [" ".join(rng.choices("abcdefgé", [9, 6, 4, 3, 2, 1, 1, 1], k=rng.randint(1, 25))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = {r.id: r for r in language_model.text_scores(docs, "text", "doc_id", F.col("doc_id") >= 20).collect()}
    expected = plain_katz(texts[20:], texts)
    assert len(found) == len(texts)
    assert all((found[i].base_score, found[i].score) == pytest.approx(e) for i, e in enumerate(expected))


def test_language_model_stores_less_than_its_tokens_take_as_numbers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(words, "run_folder", lambda _, name: f"{tmp_path}/{name}-{len(os.listdir(tmp_path))}")
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 20000}" for _ in range(1000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(2)
    assert language_model.text_scores(docs, "text", "doc_id", F.col("doc_id") >= 30).count() == 300
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 8 * 300_000


def test_language_model_on_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "A b\tB"), (4, "a b b")], "doc_id int, text string")
    pairs = language_model.neighbours(docs, "text", "doc_id", F.col("doc_id") == 4)
    model = language_model.Model(pairs.where("training").select("h", "w"))
    rows = {r.id: r for r in model.score(pairs.select("id", "h", "w")).collect()}
    assert [rows[i].n_tokens for i in (1, 2, 3, 4)] == [1, 1, 4, 4]
    assert rows[3].score == rows[4].score and rows[3].n_known == 4
    untrained = language_model.Model(pairs.where("false").select("h", "w"))
    assert {r.score for r in untrained.score(pairs.select("id", "h", "w")).collect()} == {0.0}


def test_toxicity_tolerates_gaps_and_insertions():
    # Invented insults in invented sentences.
    rng = random.Random(5)
    syllables = ["ba", "ne", "tor", "li", "sum", "ke", "ran", "do", "vi", "mes"]
    insults = ["grumblok", "snirfel", "dwazzap"]

    def sentence(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        return " ".join(words + rng.choices(insults, k=2) if toxic else words)

    labels = np.array([i % 3 == 0 for i in range(600)])
    model = toxicity.train([sentence(t) for t in labels], labels)
    probe = ["ba " * 10 + x for x in ("grumblok", "g r u m b l o k", "grum-blok", "snir.fel", "torlisum", "")]
    assert (model.probability(toxicity.summaries(probe, model)) >= 0.5).tolist() == [True] * 4 + [False] * 2
    assert toxicity.train(["a"], np.array([True])).probability(np.zeros((1, 3)) + 1)[0] < 0.01


def test_toxicity_holds_on_unseen_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    rank, toxic = rows["score"].rank().to_numpy(), (rows["toxic"] == 1).to_numpy()
    area = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.95 and rows["predicted"][~toxic].mean() < 0.02


def test_measures_match_a_plain_version(spark):
    line = "one two three four five six seven eight"
    texts = [None, "", " \t\n", f"{line}\n{line}\nx", "a a a a a a a a a", f"#{line} é {line} nine", f"{line} " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "m int, text string")
    for r in quality.measured(docs, "text", ["m", "text"]).collect():
        text = r.row.text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 99 else set(windows)
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered),
        )


def test_rules_reject_what_labels_call_bad(spark):
    good = "the quick brown fox number {:03d} jumps over a lazy dog and then it sleeps near some very old quiet river bank"
    rows = [(i, (good if i % 2 else good.replace(" ", "# ")).format(i), "x") for i in range(120)]
    rows += [(900, None, "x"), (901, "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(900, None)], "doc_id int, quality int")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 120, 2))
    unlabelled = quality.good_documents(docs, labels.where("false"))
    assert unlabelled.count() == 120


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.default_vocabulary())


def best_score(text, vocabulary):
    """Viterbi over characters, one at a time."""
    score = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True)}
    low = vocabulary.first_byte
    for p in vocabulary.pieces[low : low + 256]:
        score.pop(p, None)
    score |= {p: s for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores, strict=True)) if p and not low <= i < low + 256}
    unknown, best = min(score.values()) - 10, [0.0]
    for end in range(1, len(text) + 1):
        options = [best[end - 1] + unknown]
        options += [best[i] + score[p] for i in range(max(0, end - 16), end) if (p := text[i:end].encode()) in score]
        best.append(max(options))
    return best[-1]


def test_segmentation_is_the_best_one(vocabulary):
    encoder = pieces.Encoder(vocabulary)
    low = vocabulary.first_byte
    for text in ["hello wonderful world", "aaaaaaa", "naïve  café ", "$$$ ###"]:
        ids, _ = encoder.encode([text])
        assert not any(low <= i < low + 256 for i in ids)
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best_score(" " + text, vocabulary))


def test_decoding_restores_every_text(spark):
    texts = [None, "", " ", "a  b ", "tab\tand\nline", "日本語 😀 ▁ marker", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = pieces.encoded(docs).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == texts
    assert rows[0].pieces is None and rows[1].pieces == []


def test_results_of_long_batches_leave_in_small_groups(spark, vocabulary):
    texts = [None, "", *[f"{i} words of a text " * 200 for i in range(100)]]
    groups = pieces.coded_groups(pieces.Encoder(vocabulary), pieces.Decoder(vocabulary), iter([pa.array(texts)]))
    sizes = [len(g) for g in groups]
    assert sum(sizes) == len(texts) and max(sizes) < 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    assert {r.doc_id: r.decoded for r in pieces.encoded(docs).collect()} == dict(enumerate(texts))
