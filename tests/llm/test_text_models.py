"""Classifiers and the language model on small invented texts."""

import math
import random
from collections import Counter

import numpy as np

from dimkit.llm import language, mixing, quality, toxicity


def test_automaton_accepts_exactly_the_substrings():
    text = b"abcabxabcd"
    steps = language.suffix_automaton(text)

    def known(word):
        state = 0
        for byte in word:
            if byte not in steps[state]:
                return False
            state = steps[state][byte]
        return True

    draw = random.Random(1)
    for _ in range(500):
        word = bytes(draw.choices(b"abcdx", k=draw.randint(1, 6)))
        assert known(word) == (word in text)


def test_phrases_are_longest_matches_across_words():
    def phrases(text, sample):
        count = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        return count

    draw = random.Random(3)
    samples = [bytes(draw.choices(letters, k=400)) for letters in (b"abc ", b"abde ", b"x")]
    texts = [bytes(draw.choices(b"abcde ", k=k)) for k in (0, 1, 7, 50, language.STRETCH, 3 * language.STRETCH + 5)]
    found = language.CrossParser(samples)(texts)
    for text, row in zip(texts, found.tolist(), strict=True):
        stretches = [text[i : i + language.STRETCH] for i in range(0, len(text), language.STRETCH)]
        assert row == [sum(phrases(s, sample) for s in stretches) for sample in samples]


def test_languages_of_odd_texts(spark, corpus):
    labelled = spark.createDataFrame([("aa", "tala mika lota " * 9), ("bb", "grosch brunz stork " * 9), (None, "x"), ("cc", None)], "lang string, text string")
    samples = language.language_samples(labelled)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(corpus("mika tala", "STORK brunz", None, "12 !", ""), samples).collect()}
    assert [found[i][0] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in found.values())
    assert language.identify_languages(corpus("mika"), ()).first().lang_pred == "und"


def test_quality_keeps_sentences_and_rejects_junk(corpus):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9)))
    good = [" ".join(f"{word().capitalize()} {' '.join(word() for _ in range(9))}." for _ in range(12)) for _ in range(80)]
    bad = [" ".join(w for _ in range(12) for w in [word()] * 9) for _ in range(10)] + [t.upper().replace(" ", "!! ") for t in good[:10]]
    found = {r.doc_id: r.keep for r in quality.score_quality(corpus(*good, *bad, None, "")).collect()}
    assert all(found[i] for i in range(80)) and not any(found[i] for i in range(80, 102))
    assert quality.score_quality(corpus("a").limit(0)).count() == 0


def test_toxic_words_are_learned_from_labels(spark, corpus):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=6))
    # "zorgy" is an invented insult.
    texts = [" ".join([*(word() for _ in range(30)), *(["zorgy"] if i % 4 == 0 else [])]) for i in range(200)]
    docs = corpus(*texts, None, "")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(1, None), (999, 1)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and scores[200] < 0.5 and scores[201] < 0.5
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).count() == 202


def test_scores_follow_the_token_counts(corpus):
    texts = ["The cat sat", None, "the the cat\x0bran", "", "a dog " * 40]
    rows = {r.doc_id: r for r in mixing.score_texts(corpus(*texts), "doc_id != 2").collect()}
    words = {i: (t or "").lower().split() + ["\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i != 2 for w in ws)
    total, distinct = counts.total(), len(counts)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0


def test_byte_probabilities_add_up():
    counts = np.random.default_rng(1).integers(0, 4, 256) ** 3
    counts[60:200] = 0
    odds = mixing.log_odds(np.arange(256, dtype=np.uint64), counts) / mixing.SCALE
    for weight in (0.3, 1.0):
        assert math.isclose((1 / (1 + np.exp(-weight * odds))).prod(axis=1).sum(), 1)


def test_one_occurrence_is_left_out_while_learning():
    counts = np.random.default_rng(5).integers(0, 3, 256)
    found = mixing.without_own(mixing.log_odds(np.arange(256, dtype=np.uint64), counts), counts)
    for byte in np.flatnonzero(counts):
        left = counts - (np.arange(256) == byte)
        assert np.abs(found[byte] - mixing.log_odds(np.arange(256, dtype=np.uint64), left)[byte]).max() <= 1


def test_equal_texts_score_alike_whether_learned_or_not(corpus):
    text = "The cat sat on the mat and the dog on the log."
    rows = mixing.score_texts(corpus(text, text, "Other words.", text), "doc_id < 3").collect()
    assert len({round(r.bits, 3) for r in rows if r.doc_id != 2}) == 1


def test_word_order_counts(corpus):
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(40)]
    prose = " ".join(words)
    shuffled = " ".join(draw.sample(words, len(words)))
    rows = {r.doc_id: r for r in mixing.score_texts(corpus(*[prose] * 20, shuffled, prose), "doc_id < 20").collect()}
    assert rows[21].bits < 0.8 * rows[20].bits
    assert math.isclose(rows[21].bits_per_byte, rows[21].bits / (len(prose) + 1))
    assert math.isclose(rows[21].score, -rows[21].bits * math.log10(2))


def test_contexts_keep_their_counts_in_a_large_corpus():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 1_500_000, dtype=np.uint64) << np.uint64(1))
    counts = np.arange(len(keys)) % 50 + 1
    odds = mixing.log_odds(keys, counts)
    assert (mixing.Answers(keys, odds)(keys[::-1]) == odds[::-1]).all()
    alone = [mixing.log_odds(keys[i : i + 1], counts[i : i + 1])[0] for i in range(0, len(keys), 10_000)]
    assert (odds[::10_000] == alone).all()


def test_every_language_is_foretold_alike(spark):
    draw = random.Random(8)
    rows = []
    for language_number in range(7):
        words = ["".join(draw.choices("aeioulmnrst", k=5)) for _ in range(30)]
        rows += [(len(rows) + i, " ".join(draw.choices(words, k=60)), f"l{language_number}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = mixing.score_texts(docs, "doc_id % 12 > 1").collect()
    means = [np.mean([r.bits_per_byte for r in found if r.doc_id // 12 == n and r.doc_id % 12 < 2]) for n in range(7)]
    assert max(means) < 1.3 * min(means)


def test_every_part_of_a_long_word_counts_for_its_quality():
    start = "x1-" * 30
    one, other = (quality.describe(f"{start}{end}")[1] for end in ("abc", "abc-+-7"))
    assert (one != other).any()
