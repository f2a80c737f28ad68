"""Small made-up documents with the odd cases that every operator must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, id long, body string, kept string, shard string, items string, component string"
WORDS = "alpha beta gamma delta Über naïve 東京 x1 it's end. one two three four five six seven eight nine ten".split()


def prose(seed: int, words: int) -> str:
    """Made-up running text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Texts with nulls, blanks, copies, near copies, shared passages and one very long text."""
    base, shared = prose(1, 200), prose(2, 60)
    near = [" ".join(w if k != 20 * n else "changed" for k, w in enumerate(base.split())) for n in range(1, 6)]
    return [None, "", " \n\t ", "a", "a", "A", None, "one two three", "One two\tthree", base, base, base.upper(), *near,
            f"{prose(3, 30)} {shared} {prose(4, 90)}", f"{shared}\n{prose(5, 20)}", prose(6, 40) + " é́ \x00 ñ",
            "z" * 3000, "ab " * 900, prose(7, 30000), *[prose(100 + n, 5 + 7 * n) for n in range(20)]]


def documents(spark, texts: list[str | None] | None = None):
    """The texts as a table whose other columns clash with names used inside the operators."""
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(3 * k, text, None, -k, "other", "no", "?", None, "x") for k, text in enumerate(texts)], SCHEMA)
