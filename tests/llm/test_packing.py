"""Packed pieces hold every token id once, in gapless sequences with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adpulse.llm.cutting_stock import plan
from adpulse.llm.packing import packed
from adpulse.llm.word_tokens import WordEncoder, default_tokenizer, encoder
from tests.llm.samples import documents, odd_texts


def test_pieces_rebuild_every_document(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed(documents(spark), default_tokenizer(), length=256, group=7).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for k, text in enumerate(odd_texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted(pieces[3 * k], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256


def test_empty_table_and_repeated_ids(spark):
    assert packed(documents(spark, []), default_tokenizer()).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    got = sorted((r.sequence_id, r.offset, r.length) for r in packed(rows, default_tokenizer()).collect())
    assert got[0][1] == 0 and sum(length for *_, length in got) == 8 and len(set(got)) == 3


def test_words_give_the_ids_of_the_whole_text():
    words = encoder(open(default_tokenizer(), encoding="utf-8").read())
    odd = ["a\x1cb\x85c\xa0d e ́x <|endoftext|>y <|endoftext|>  don't we'll İΣ ΑΣ é '", "x \r\n\t y", "J̌ J̌", "a|b | c|.|", "Ab... (c), d!\""]
    for text in [text or "" for text in odd_texts()] + odd:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_need_only_the_model():
    words = WordEncoder(open(default_tokenizer(), encoding="utf-8").read())
    text = "The naïve señor, à côté: straße! Ends here?)\nÿß ñandú... again, again."
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    words.encode(", : ! ?) ... . ")  # punctuation takes the tokenizer's whole way, once
    words.tokenizer = words.known.tokenizer = None
    assert np.frombuffer(words.encode(text), "<u4").tolist() == expected


def test_patterns_cover_the_demand_near_the_optimum():
    draw = np.random.default_rng(0)
    for count, scale in ((0, 1), (3, 20), (4000, 12), (90_000, 40)):
        sizes = np.minimum(128, 1 + draw.exponential(scale, count).astype(int))
        demand = np.bincount(sizes, minlength=129)
        patterns = plan(demand)
        assert (sum((p * n for p, n in patterns), np.zeros(129, int)) >= demand).all()
        assert all((p * np.arange(129)).sum() <= 128 for p, _ in patterns)
        assert sum(n for _, n in patterns) <= 1.01 * sizes.sum() / 128 + 8
