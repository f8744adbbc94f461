"""Token ids of texts, by a public tokenizer file."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words kept for each Python worker: about 100 MB.  Later words are encoded
# each time; by then the frequent ones are known.
KNOWN_WORDS = 400_000
ASCII_RUNS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class WordIds(dict):
    """The ids of each word, as little-endian unsigned 32-bit integers.

    For BPE tokenizers that lower-case the text, drop white space and never
    join letters, digits and other characters in one token.  Their ids for a
    text are those of its words in turn, and encoding a known word is a lookup.
    Printable ASCII words without apostrophes go to the BPE model run by run;
    all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable() and "'" not in word
        if plain and not any(s in word for s in self.special):
            runs = ASCII_RUNS.findall(word.lower())
            ids = [token.id for run in runs for token in self.model.tokenize(run)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text.  Words are cut at spaces and line ends only."""
        words = text.decode().replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """One cache for each Python worker, which keeps it from task to task."""
    return WordIds(Tokenizer.from_str(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer's file, to ship to tasks (vocabulary-sized, a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()
