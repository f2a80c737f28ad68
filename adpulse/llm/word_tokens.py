"""Token ids of whole texts, encoding each distinct word once.

For tokenizers that drop white space, the ids of a text are those of its
words in turn, so a worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import os
import re
from pathlib import Path
from struct import pack

from tokenizers import Tokenizer

KEPT_WORDS = 800_000
# ASCII punctuation that ends a word after a lower-case Latin letter is a token run of its own.
ENDING = re.compile(rb"[!-/:-@\[-`{-~](?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*(?= |$)")
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
ENCODERS: dict[str, WordEncoder] = {}


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def default_tokenizer() -> str:
    """The word tokenizer's file."""
    return tokenizer_file("word_bpe_49k.json")


def split_words(text: str) -> list[bytes]:
    """Parts of a text whose ids in turn are the text's ids.

    Letters are lower-cased and punctuation is split off first, as the
    tokenizer would do, so that fewer distinct words remain. Texts with a
    special token's mark or combining accents are only cut at spaces.
    """
    data = text.encode().replace(b"\n", b" ")
    if b"<|" not in data and b"\xcc" not in data:
        data = ENDING.sub(rb" \g<0>", data.lower())
    return data.split(b" ")


class KnownWords(dict[bytes, bytes]):
    """The ids of each word, found when it is first looked up.

    A word of lower-case Latin letters is one run that the tokenizer leaves as
    it is, so it goes straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spelling = {code: tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if LETTERS.fullmatch(text):
            ids = [token.id for token in self.model.tokenize(text if text.isascii() else text.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        self[word] = found = pack(f"<{len(ids)}I", *ids)
        return found


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = KnownWords(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, split_words(text)))


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition (the text of its file)."""
    if definition not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[definition] = WordEncoder(definition)
    return ENCODERS[definition]
