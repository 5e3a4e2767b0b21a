"""Paragraph fingerprints against plain set differences. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shiprisk.llm.paragraph_sketch import all_digests, compare_versions, differences, digests, peel, sketch, with_next_text


def made_up_texts(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    lines = [f"line {i} " + "word " * draw.randint(0, 60) + "." for i in range(300)]
    return ["\n".join(draw.choices(lines, k=draw.choice([0, 1, 3, 10, 200]))) for _ in range(count)]


def as_set(found):
    return set(zip(found[0].tolist(), found[1].tolist()))


def test_differences_equal_set_differences():
    a, b = made_up_texts(40, 1), made_up_texts(40, 2)
    b[:5] = a[:5]
    a_found, b_found = all_digests(a), all_digests(b)
    gone, new = differences(a_found, b_found, 40)
    assert as_set(gone) == as_set(a_found) - as_set(b_found) and len(gone[0]) == len(as_set(gone))
    assert as_set(new) == as_set(b_found) - as_set(a_found) and len(new[0]) == len(as_set(new))


def test_a_small_table_says_that_it_is_too_small():
    a, b = all_digests(["\n".join(map(str, range(500)))]), all_digests(["same"])
    assert not peel(sketch(a, 1), sketch(b, 1))[2][0]
    assert peel(sketch(a, 1, 3000), sketch(b, 1, 3000))[2][0]


def test_digests_cover_the_text_and_differ():
    text = "copy\n" * 2000 + "One sentence. " * 40 + "\n\r\nlast"
    found = digests(text)
    assert len(set(found)) == len(found)
    assert sum(d & 0xFFFF for d in found) == len(text)


def test_compare_versions(spark):
    long = "\n".join(f"paragraph {i}" for i in range(3000))
    rows = [(1, "a\nb\nc", "a\nb\nd"), (2, "same", "same"), (2, "same", "same"), (3, None, ""), (4, None, "x"), (5, long, long + "\nmore"),
            (None, "a", "b")]
    table = spark.createDataFrame([(*r, 7, "kept") for r in rows],
                                  "doc_id long, text string, new string, new_likeness long, text_note string")
    found = compare_versions(table, "text", ["new"]).collect()
    assert [r.doc_id for r in found] == [r[0] for r in rows] and {r.text_note for r in found} == {"kept"}
    assert [round(r.new_likeness, 2) for r in found] == [0.8, 1, 1, 1, 0, 1, 0]
    assert [(len(r.new_gone), len(r.new_new)) for r in found] == [(1, 1), (0, 0), (0, 0), (0, 0), (0, 1), (1, 2), (1, 1)]
    assert [r.text_fingerprint == r.new_fingerprint for r in found] == [a == b or not (a or b) for _, a, b in rows]
    assert compare_versions(table.limit(0), "text", ["new"]).count() == 0


@pytest.mark.parametrize("rows", [1, 3, 4000])
def test_next_text(documents, rows):
    ids = np.random.default_rng(0).permutation(50) ** 3 - 1000
    texts = {int(i): f"text {i}" for i in ids} | {7777: None}
    found = {r.doc_id: (r.text, r.next_text) for r in with_next_text(documents(texts), rows).collect()}
    order = sorted(texts)
    assert found == {i: (texts[i] or "", texts[j] or "") for i, j in zip(order, order[1:] + order[:1])}


def test_next_text_of_odd_rows(documents):
    found = [tuple(r) for r in with_next_text(documents([(1, "b"), (1, "a"), (None, "x"), (None, None)])).collect()]
    assert sorted(found, key=str) == sorted([(1, "a", "b"), (1, "b", "a"), (None, "x", ""), (None, "", "")], key=str)
    assert [tuple(r) for r in with_next_text(documents({3: "only"})).collect()] == [(3, "only", "only")]
    assert with_next_text(documents({})).count() == 0
