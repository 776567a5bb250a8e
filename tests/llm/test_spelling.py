import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkit.llm import spelling


def edits(word, letters):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    removed = {a + b[1:] for a, b in splits if b}
    changed = {a + c + b[1:] for a, b in splits if b for c in letters}
    added = {a + c + b for a, b in splits for c in letters}
    return (removed | changed | added) - {word}


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, out, form = set("".join(words)), {}, {}
    for w, n in words.items():
        near = sorted((-words[o], o) for o in edits(w, letters) if o in words)
        out[w] = [n, len(near), None]
        if near and -near[0][0] >= 5 * n:
            form[w], out[w][2] = near[0][1], -near[0][0]
    root = lambda w: root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), *rest) for w, rest in out.items()}


def random_texts(seed=3):
    rng = np.random.default_rng(seed)
    stems = ["".join(rng.choice(list("abcdé"), rng.integers(6, 9))) for _ in range(60)]
    texts = []
    for stem in stems:
        for variant in [stem, *rng.choice(sorted(edits(stem, "abcdé")), 4)]:
            texts.append(f"{variant}, " * int(5 ** rng.uniform(0.5, 4)))
    return texts


def test_variants_equal_brute_force(corpus):
    texts = [*random_texts(), None, "", "Größe GRÖßE größe Größe größe grösse", "short " * 9, "ABCDEFG abcdefg " * 3]
    found = spelling.spelling_variants(corpus(*texts)).collect()
    assert {tuple(r) for r in found} == expected(texts) and len(found) == len(expected(texts))


@pytest.mark.parametrize("leaf_words", [1, 3, 50])
def test_leaves_of_any_size_find_the_same_words(spark, leaf_words):
    # Words of the same letters, which only several leaves can hold.
    words = sorted({"".join(np.random.default_rng(i).permutation(list("abcabc"))) for i in range(40)} | {"abcabcx", "bcabc" + "ab", "xbcabc"})
    table = spark.createDataFrame([(w, 10 + i % 7) for i, w in enumerate(words)], "word string, n long")
    found = {r["word"]: (r["n_near"], r["near"], r["near_n"]) for r in spelling.near_words(table, leaf_words).collect()}
    counts = {w: 10 + i % 7 for i, w in enumerate(words)}
    wanted = {}
    for w in words:
        if near := sorted((-counts[o], o) for o in edits(w, "abcx") if o in counts):
            wanted[w] = (len(near), near[0][1], -near[0][0])
    assert found == wanted and wanted


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "one twothree " * 50 + "x" * 99 + " end\n"
    monkeypatch.setattr(spelling, "SLICE", 10)
    parts = list(spelling.slices(text))
    assert "".join(parts) == text and len(parts) > 20
    assert [w for p in parts for w in re.findall("[a-z]+", p)] == re.findall("[a-z]+", text)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=6), st.text("abc", max_size=6))
def test_one_edit_equals_its_definition(a, b):
    assert spelling.one_edit(a, b) == (b in edits(a, "abc"))


def test_a_table_without_words_gives_no_rows(corpus):
    assert spelling.spelling_variants(corpus(None, "", "a b c")).collect() == []
    assert spelling.spelling_variants(corpus("x").limit(0)).collect() == []
