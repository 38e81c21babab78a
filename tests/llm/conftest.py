"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_lines string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (id, text) rows; two columns have names that results use too."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", "mine", "mine") for i, t in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Empty, blank, repeated and very long texts, and characters of many kinds."""
    pick = random.Random(5)
    words = [f"w{pick.randrange(400)}" for _ in range(30_000)]
    return [None, "", " \t\n", "a", "One two", "one TWO\x0bthree\x0cfour", "one two three four", "\n\n\n",
            " ".join(words), " ".join(words[:200]), " ".join(words[:200]), " ".join(words[1:200]),
            "é" * 30 + "\nÉ ê 中文字 👩‍👩‍👧 ½ don't", "<|endoftext|>x<|startoftext|>", "a  b \n c\x1cd\x85e　f",
            *[" ".join(words[k:k + 150]) + f" end{k % 3}" for k in range(0, 12)]]
