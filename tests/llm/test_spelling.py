"""Spelling variants equal those that comparing all pairs of words finds."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from adpulse.llm import spelling
from adpulse.llm.spelling import spelling_variants
from tests.llm.samples import documents, odd_texts


def neighbours(word: str, letters: str) -> set[str]:
    """All strings at an edit distance of one."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1) if len(b) >= k}
    return (changed | {a + b[1:] for a, b in cuts if b}) - {word}


def plain_variants(texts: list[str | None]) -> set[tuple]:
    """The expected rows, from every neighbour of every word."""
    runs = (run.encode().lower().decode() for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in Counter(runs).items() if n >= 3 and len(word) >= 5}
    letters = "".join(sorted(set("".join(counts))))
    near = defaultdict(list)
    for word in counts:
        near[word] = sorted((-counts[other], other) for other in neighbours(word, letters) if other in counts)
    forms = {word: near[word][0][1] if near[word] and -near[word][0][0] >= 2 * n else None for word, n in counts.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def made_up_texts(seed: int) -> list[str]:
    """Made-up words of few syllables, some misspelt, so that many differ by one character."""
    draw = random.Random(seed)
    words = []
    for _ in range(9000):
        word = "".join(draw.choice(["na", "no", "ta", "Éa", "an", "s", "th"]) for _ in range(draw.randint(2, 5)))
        at = draw.randrange(len(word))
        words.append(draw.choice([word, word, word[:at] + word[at + 1:], word[:at] + draw.choice("aéXz") + word[at:]]))
    return [" ".join(words[k:k + 30]) for k in range(0, len(words), 30)]


@pytest.mark.parametrize("frequent", [spelling.FREQUENT, 40])
def test_variants_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    texts = made_up_texts(frequent) + odd_texts() + ["qumqum " * 40 + "qumquma " * 12 + "qumqumab " * 4]
    rows = [tuple(row) for row in spelling_variants(documents(spark, texts)).collect()]
    assert len(rows) == len(set(rows)) > 200
    assert any(row[1] != row[2] and row[1] for row in rows)
    assert set(rows) == plain_variants(texts)


def test_no_words(spark):
    assert spelling_variants(documents(spark, [None, "", "one two 123"])).collect() == []
    assert spelling_variants(documents(spark, [])).collect() == []
