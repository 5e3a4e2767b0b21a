"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from shiprisk.llm.spelling import near_words, rare_pairs, spelling_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed: int = 3) -> list[str]:
    """Words of few letters, with many repeated letter pairs, and their neighbours."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 9))) for _ in range(120)}
    for word in sorted(words)[:80]:
        at = draw.randrange(len(word))
        words |= {word[:at] + "ü" + word[at:], word[:at] + "z" + word[at + 1:], word[:at] + word[at + 1:]}
    return sorted(w for w in words if len(w) >= 4)


def test_near_words_are_all_pairs_one_edit_apart(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    expected = {pair for a, b in combinations(words, 2) if one_edit(a, b) for pair in ((a, b), (b, a))}
    found = [(r.word, r.near) for r in near_words(table).collect()]
    assert len(expected) > 200
    assert len(found) == len(set(found)) and set(found) == expected


def test_pivots_are_the_rarest_pairs_that_do_not_overlap():
    draw = random.Random(1)
    for _ in range(200):
        word = "".join(draw.choices("abcd", k=draw.randint(4, 10)))
        frequency = {a + b: rank for rank, (a, b) in enumerate(draw.sample([(x, y) for x in "abcd" for y in "abcd"], 16))}
        ranks = [frequency[word[i:i + 2]] for i in range(len(word) - 1)]
        places, (first, second), last = rare_pairs(word, frequency)
        assert places == [i for i, rank in enumerate(ranks) if rank <= sorted(ranks)[2]] and last == sorted(ranks)[2]
        assert second - first >= 2
        assert ranks[first] + ranks[second] == min(ranks[i] + ranks[j] for i in places for j in places if j - i >= 2)


def test_forms_and_roots(spark, documents):
    counts = {"carriage": 300, "cariage": 25, "cariagé": 2, "carriags": 31, "wagonette": 2, "singular": 1, "minimum": 2, "minimun": 2}
    rows = [(i % 3, f"{word.upper() if word == 'wagonette' else word}, " * n) for i, (word, n) in enumerate(counts.items())]
    found = {r.word: tuple(r)[1:] for r in spelling_groups(documents([*rows, (None, None), (2, ""), (3, "4 - 7 short")])).collect()}
    assert found == {
        "carriage": (300, 2, None, None, "carriage"), "cariage": (25, 2, "carriage", 300, "carriage"),
        "cariagé": (2, 1, "cariage", 25, "carriage"), "carriags": (31, 1, None, None, "carriags"),
        "wagonette": (2, 0, None, None, "wagonette"), "minimum": (2, 1, None, None, "minimum"),
        "minimun": (2, 1, None, None, "minimun")}


def test_a_tie_goes_to_the_first_form(spark, documents):
    found = spelling_groups(documents([(1, "letters " * 20 + "lettera " * 20 + "letter_ letterz letterz")])).collect()
    assert {r.word: r.form for r in found}["letterz"] == "lettera"


def test_no_words(spark, documents):
    result = spelling_groups(documents([]))
    assert result.columns == ["word", "n", "n_near", "form", "form_n", "root"] and result.count() == 0
    assert spelling_groups(documents([(1, None), (2, "too few")])).count() == 0
