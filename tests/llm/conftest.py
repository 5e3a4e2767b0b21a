"""Small tables for the corpus operators. All texts and credentials are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, fp string, hash long, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a document table from {doc_id: text} or (doc_id, text) rows, with extra columns."""
    def build(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", 1, 0.5) for i, t in rows], DOCUMENT)

    return build


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
