"""Small document tables, made up for the tests, with odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, kept string, score string, leaks string"


@pytest.fixture(scope="session")
def texts():
    """Invented prose: long, repeated, nearly repeated, empty and null texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=30))
    near = prose[0].split()
    near[5] = "changed"
    return [
        *prose, prose[1], prose[1].replace(" ", "\n "), " ".join(near), passage, f"{prose[2]} {passage}", f"{passage}. {prose[3]}",
        " ".join(rng.choices(words, k=6000)), "", None, None, "   \n", "a", "Ünïcode ▁ \x1c text 漢字 \U0001f600", "12 !!",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, one row repeated, one id missing, and columns whose names the jobs use too."""
    rows = [(n, t, "xx", "s", None if t is None else len(t), "i", "k", "s", "l") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[5], None, None, 1, None, None, None, None)], SCHEMA)
