"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Besides the columns of documents, some that operators use or might use inside.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, key long, hash string, bytes int, row string, `a.b` int"


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts):
        rows = [(i, t, "en", "src0", len(t or ""), 1, "h", 2, "r", 3) for i, t in texts]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Copies, near copies, shared passages and lines, empty, blank, null and long texts, repeated rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "ß", "The", "the", "naïve word"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = say(45)
    texts = [say(rng.randrange(1, 90)) for _ in range(25)]
    texts += [f"{say(15)} {shared}\n{say(15)}" for _ in range(6)]
    texts += [f"{shared} {shared}", texts[3], texts[3], texts[4] + " more", shared[:60], "", " \n\t ", None, None, "one", "a b", "same " * 70]
    texts += ["l1\nl2\nl3\nl4\n" + say(4), "x\nl1\nl2\nl3\nl4", "l2\nl3\nl4\nl5", "l1\nl2\nq\nl3", "\n\n\n\n", "z\nz\nz\nz\nz\nz"]
    texts.append("\n".join(say(12) for _ in range(900)))
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = list(zip(order, texts, strict=True))
    return rows + [rows[4], rows[27]]
