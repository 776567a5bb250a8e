"""Exact, near and line duplicates against brute force, with odd rows."""

import random
import re

import numpy as np

from dimkit.llm import exact_dedup, line_dedup, simhash


def test_equal_texts_get_one_name(corpus):
    long = "word " * 3000
    docs = corpus(None, "", " ", "\t\n", "a  b", "a b", "a\x0bb", long, long + "x", long, "a b", (4, "a  b"), (4, "other"))
    rows = exact_dedup.exact_duplicates(docs, block_chars=64).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_empty_table_has_no_duplicates(corpus):
    none = corpus("a").limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0


def test_every_pair_within_three_bits_shares_a_key():
    draw = random.Random(5)
    for _ in range(2000):
        one = draw.getrandbits(64)
        other = one
        for bit in draw.sample(range(64), draw.randint(0, 3)):
            other ^= 1 << bit
        keys = [set(simhash.join_keys(np.array([x], dtype=np.uint64))[1].tolist()) for x in (one, other)]
        assert keys[0] & keys[1]


def test_near_copies_form_components(corpus):
    draw = random.Random(3)
    base = [str(draw.randint(0, 999)) for _ in range(400)]
    texts = [None, "", "one", "two words"]
    for _ in range(30):
        words = list(base)
        words[draw.randrange(400)] = "changed"
        texts.append(" ".join(words))
    docs = corpus(*texts, (40, texts[5]), (2, "one"))
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in docs.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = min(component[a], component[b])
    # Blocks of four fingerprints also take the path for very frequent keys.
    for key_rows in (4, simhash.KEY_ROWS):
        rows = simhash.near_duplicates(docs, key_rows=key_rows).collect()
        assert {r.doc_id: r.component_id for r in rows} == component
        assert len(rows) == docs.count()


def test_lines_similar_to_an_earlier_line_go(corpus):
    docs = corpus(
        "a b c d e f g h i j\nkeep me here\n\nkeep me here",
        None,
        "j i h g f e d c b z\na b c d e f g h i Z!\n...",
        "a b c d e f g h i\nquite another line",
        "",
    )
    rows = {r.doc_id: (r.n_lines, r.removed_lines, r.text) for r in line_dedup.repeated_lines(docs).collect()}
    assert rows[0] == (4, [3], "a b c d e f g h i j\nkeep me here\n")
    assert rows[1] == (0, [], None)
    assert rows[2] == (3, [0, 1], "...")
    assert rows[3] == (2, [0], "quite another line")
    assert rows[4] == (1, [], "")


def test_long_lines_are_compared_only_where_they_are_alike(corpus, monkeypatch):
    # Made-up words; every tenth line repeats the line before it with some words changed.
    draw = random.Random(4)
    lines = []
    for i in range(300):
        words = draw.sample(range(700), draw.randint(100, 160))
        if i % 10 == 9:
            words = [w if draw.random() > share else w + 1000 for share in [draw.choice((0.05, 0.1, 0.15))] for w in lines[-1]]
        lines.append(words)
    docs = corpus(*(" ".join(f"w{w}" for w in words) for words in lines))
    sets = [set(words) for words in lines]
    repeated = {i for i, a in enumerate(sets) if any(len(a & b) >= 0.8 * len(a | b) for b in sets[:i])}
    assert 5 < len(repeated) < 30
    pairs, stored = [], line_dedup.stored

    def seen(df, purpose):
        df = stored(df, purpose)
        if purpose == "line-pairs":
            pairs.append(df.count())
        return df

    monkeypatch.setattr(line_dedup, "stored", seen)
    found = {r.doc_id for r in line_dedup.repeated_lines(docs).collect() if r.removed_lines}
    assert found == repeated
    assert sum(pairs) < 100


def test_lines_of_common_words_are_compared_in_blocks(spark, corpus):
    draw = random.Random(7)
    lines = [" ".join(draw.sample("abcdefghijkl", 9)) for _ in range(60)]
    kept = []
    for i, line in enumerate(lines):
        words = set(line.split())
        if not any(len(words & set(o.split())) >= 0.8 * len(words | set(o.split())) for o in lines[:i]):
            kept.append(i)
    for word_lines in (4, line_dedup.WORD_LINES):
        row = line_dedup.repeated_lines(corpus("\n".join(lines)), word_lines=word_lines).first()
        assert sorted({*range(60)} - {*row.removed_lines}) == kept
    rows = spark.createDataFrame([(i, 5) for i in range(1000)], "id long, word int")
    groups = line_dedup._in_blocks(rows, 100, True)[0].groupBy("word").count()
    assert groups.agg({"count": "max"}).first()[0] < 400
