import os
import random

import pytest


@pytest.fixture(scope="session")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    text = lambda n: " ".join(word() + draw.choice(["", "", ".", "\n"]) for _ in range(n))
    passage, line = text(70), "A line that many share."
    made = [text(draw.randint(0, 120)) for _ in range(40)]
    made += [made[3], made[3], made[4] + " end", text(9) + passage + text(9), passage, f"{line}\n{text(20)}",
             f"{text(5)}\n  {line.upper()}\t\n{text(5)}\n{line}", None, "", " \n\n ", "a" * 3000, "word " * 2000]
    return [(i, t) for i, t in enumerate(made)] + [(3, made[3]), (None, made[5]), (None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "k") for i, t in rows],
                                 "doc_id long, text string, id string, n_words int, kept string").repartition(3)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
