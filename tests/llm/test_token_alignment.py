"""Token alignment against a comparison of all token spans. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shiprisk.llm.token_alignment import align_tokens, count_links

TEXTS = {1: "Plain words, some unbelievablenesses and 1234567 numbers.", 2: "naïve 漢字 🙂 x\ty\n\n  spaces   ", 3: "", 4: None,
         5: "a ▁ sign of its own", 6: "<s> and <|endoftext|> stand for themselves", 7: " leading", 8: "Plain words, some",
         9: "long " * 400 + "w" * 900, 10: "two\n\n lines .. and...  dots. St. e.g., \u3000wide"}


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return {"tokenizer": f"{folder}/byte_bpe_50k.json", "ranks": f"{folder}/byte_bpe_50k.tiktoken", "model": f"{folder}/piece_bpe_32k.model"}


def spans(text, files):
    """(start, end, id) of the tokens of both, from the libraries' own tables."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files["tokenizer"]), SentencePieceProcessor(model_file=files["model"])
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(letter_of_byte())}
    out = []
    for ids, spelt in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                       (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                        else b.id_to_piece(i).replace("▁", " ").encode())):
        at, found = 0, []
        for i in ids:
            found.append((at, at + len(spelt(i)), i))
            at += len(spelt(i))
        if b"".join(map(spelt, ids)) != (" " + text).encode() or not text:
            return [], []
        out.append(found)
    return out


def letter_of_byte() -> list[str]:
    """Printable bytes stand for themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


def test_alignment_equals_comparison_of_all_spans(spark, documents, files):
    aligned = align_tokens(documents([*TEXTS.items(), (8, TEXTS[8])]), **files)
    links, expected = {}, {}
    for i, text in TEXTS.items():
        a, b = spans(text or "", files)
        links[i] = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        part = lambda tokens, lo, hi: ",".join(str(x) for _, e, x in tokens if lo < e <= hi)
        groups = [f"{part(a, lo, hi)}|{part(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)]
        expected[i] = len(a), len(b), groups
    rows = aligned.collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        n_a, n_b, groups = expected[r.doc_id]
        assert (r.n_a, r.n_b) == (n_a, n_b)
        assert (r.n_groups, r.groups) == (len(groups), ";".join(groups))
        assert dict(zip(r.links, r.times)) == Counter(x << 32 | y for x, y in links[r.doc_id])
    assert [r.n_a for r in sorted(rows, key=lambda r: r.doc_id) if r.doc_id in (3, 4, 5)] == [0, 0, 0]


def test_counts_come_from_the_whole_table(spark):
    link = lambda a, b: a << 32 | b
    rows = [(1, [link(1, 1), link(1, 2)], [5, 1]), (2, [link(1, 1), link(2, 1)], [1, 2]), (2, [link(1, 2), link(3, 3)], [1, 1]), (3, [], [])]
    found = count_links(spark.createDataFrame(rows, "doc_id long, links array<long>, times array<long>")).collect()
    # pairs (1,1) and (1,2) are in two rows each, so both are the best of id 1
    assert sorted(tuple(r) for r in found) == [(1, 6, 6, 12), (2, 2, 2, 3), (2, 3, 3, 4), (3, 0, 0, 0)]
    worse = spark.createDataFrame(rows[:2], "doc_id long, links array<long>, times array<long>")
    assert sorted(tuple(r) for r in count_links(worse).collect()) == [(1, 6, 5, 11), (2, 3, 3, 4)]


def test_no_documents(documents, files):
    assert count_links(align_tokens(documents([]), **files).drop("groups")).count() == 0
