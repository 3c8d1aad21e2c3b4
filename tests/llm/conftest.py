import random

import pytest


@pytest.fixture
def words():
    """Draws made-up prose from a fixed seed."""
    draw = random.Random(5)
    stock = ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    return lambda n: " ".join(draw.choice(stock) for _ in range(n))


@pytest.fixture
def frame(spark):
    """Documents with odd extra columns, whose names clash with those the jobs use."""

    def make(rows, parts=3):
        rows = [(i, t, "x", 1, "y", "z") for i, t in rows]
        schema = "doc_id long, text string, leaf string, n long, key string, row string"
        return spark.createDataFrame(rows, schema).repartition(parts)

    return make
