"""Small document tables, all invented for these tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, words string, row int, spans int, found int, label string"


@pytest.fixture(scope="session", autouse=True)
def importable_by_workers():
    """Python workers find the library from any working folder."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def table(spark, importable_by_workers):
    """Makes documents from texts; further columns bear names that operators use inside."""
    def make(texts, langs=None, sources=None):
        rows = [(i, text, langs[i] if langs else None, sources[i] if sources else None, len(text or ""), "x", "y", 1, 2, 3, "z")
                for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def sentence():
    """A sentence of known length from a small invented vocabulary."""
    import random

    def make(seed, words=80):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice(["ba", "ko", "ti", "ru", "sen", "lo"]) for _ in range(pick.randint(1, 4))) for _ in range(words))
    return make
