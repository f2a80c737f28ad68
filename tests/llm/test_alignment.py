"""Alignments equal those of plain loops over whole texts and all token pairs."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adpulse.llm import alignment
from adpulse.llm.alignment import aligned, byte_alphabet, packed_places, unpacked_places
from adpulse.llm.word_tokens import tokenizer_file
from tests.llm.samples import documents, odd_texts, prose

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
STRANGE = ["  two  spaces ", "a\n b\t c", "▁block", "<|endoftext|> <s> </s>", "don't  'tis", "a b  c", "\r\n\r\n x", " ", "\n", "\U0001F600 \U0001F600 \U0001F600"]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """All columns but the id, from whole texts and every pair of tokens."""
    first, second = Tokenizer.from_file(tokenizer_file(FILES[0])), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    first.encode_special_tokens = True
    alphabet = byte_alphabet()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        one = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        two = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(one) == b"".join(two) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (one, two)]
        starts = [[0, *e[:-1]] for e in ends]
        links, j = [], 0
        for i, token in enumerate(a):
            while ends[1][j] <= starts[0][i]:
                j += 1
            k = j
            while k < len(b) and starts[1][k] < ends[0][i]:
                links.append((token, b[k]))
                k += 1
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [";".join("|".join(",".join(str(t) for t, e in zip(ids, end, strict=True) if low < e <= high) for ids, end in zip((a, b), ends, strict=True))
                           for low, high in zip([0, *cuts], cuts, strict=False))]
        found.append((a, b, links, groups[0]))
    counts = Counter(pair for _, _, links, _ in found for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[p] == highest[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


@pytest.mark.parametrize("block_links", [alignment.BLOCK_LINKS, 50])
def test_alignment_matches_plain_loops(spark, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    texts = [text for text in odd_texts() if len(text or "") < 20_000] + STRANGE + [prose(9, 4000)]
    rows = aligned(documents(spark, texts), *map(tokenizer_file, FILES)).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == plain_alignment(texts)


def test_no_documents(spark):
    assert aligned(documents(spark, []), *map(tokenizer_file, FILES)).collect() == []


def test_bitmaps_keep_their_places():
    draw = np.random.default_rng(3)
    for share in (0.001, 0.03, 0.5, 1):
        places = np.flatnonzero(draw.random(1 << 16) < share)
        assert unpacked_places(packed_places(places)).tolist() == places.tolist()
