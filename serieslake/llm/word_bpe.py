"""Fast use of the word-level BPE tokenizer.

The tokenizer drops white space, lower-cases, and encodes each run of letters, digit or
run of symbols on its own.  Texts repeat most of their words, so ids are remembered for
each chunk between white space and for each such run; the tokenizers library sees
only what is new.
"""

from __future__ import annotations

import os

import numpy as np
import regex
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Beyond these characters a chunk is given to the library whole.
LATIN = regex.compile(r"[!-~¡-ɏ]*")
REMEMBERED = 500_000
#: The tokenizer's alphabet: visible Latin-1 bytes stand for themselves, the other bytes
#: for the characters from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
ALPHABET = {byte: 0x100 + n for n, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        # The library finds the vocabulary's special tokens in plain texts too.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        self.runs: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        letters = run if run.isascii() else run.encode().decode("latin-1").translate(ALPHABET)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        if len(self.runs) < REMEMBERED:
            self.runs[run] = ids
        return ids

    def _new(self, chunk: str) -> bytes:
        if "<" in chunk and any(t in chunk for t in self.special):
            return self._whole(chunk)
        if chunk.isascii() and chunk.isprintable():
            plain = chunk.lower()
        elif LATIN.fullmatch(chunk):
            plain = self.normalizer.normalize_str(chunk)
        else:
            return self._whole(chunk)
        runs, run = self.runs.get, self._run
        if plain.isalpha():
            ids = runs(plain) or run(plain)
        else:
            ids = b"".join([runs(r) or run(r) for r in RUNS.findall(plain)])
        if len(self.known) < REMEMBERED:
            self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, new = self.known.get, self._new
        chunks = text.replace("\n", " ").split(" ")
        found = [known(c) for c in chunks]
        if None in found:
            found = [new(c) if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        return b"".join(found)


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(folder: str | None = None) -> WordEncoder:
    """The encoder of this Python process; the folder defaults to its TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
