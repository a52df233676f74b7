"""Byte-level BPE by backtracking over longest matches.

Bytes are mapped to the characters of Latin-1, so that an Aho-Corasick automaton of
the vocabulary finds all tokens in a piece of text in one pass.  The encoder takes the
longest token at each place and goes back to a shorter one where a token can't follow
the one before it.  Two tokens can be neighbours when merging their joined bytes gives
just these two again; each answer is remembered.  A sequence whose neighbours are all
possible is the one that the merges produce, so the ids equal those of the merges.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANKS = "byte_bpe_50k.tiktoken"
#: A space that doesn't begin a piece.
LOOSE_SPACE = regex.compile(r" (?!\P{White_Space})")
#: Entries that an encoder remembers; further ones are encoded again each time.
REMEMBERED = 500_000


class BytePairEncoder:
    """Encodes and decodes with a file of ranks (base64 of a token and its rank a line)."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.rank = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.token = [""] * (max(self.rank.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            self.token[rank] = token
            self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()
        self.bytes_of = [t.encode("latin-1") for t in self.token]
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.rank.items()}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}
        self.spaced: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by the definition: the pair of lowest rank merges first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.token)) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == len(self.token):
                break
            at = ranks.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, left: str, right: str) -> bool:
        answer = self.neighbours.get((left, right))
        if answer is None:
            answer = self.merged(left + right) == [left, right]
            if len(self.neighbours) < REMEMBERED:
                self.neighbours[left, right] = answer
        return answer

    def next_shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of a token."""
        if token not in self.shorter:
            cut = (token[:n] for n in range(len(token) - 1, 0, -1))
            self.shorter[token] = next((t for t in cut if t in self.rank), None)
        return self.shorter[token]

    def tokens(self, piece: str) -> list[str]:
        """Tokens of a piece given as Latin-1 characters."""
        if piece in self.rank:
            return [piece]
        longest = [""] * len(piece)
        for end, (before, token) in self.automaton.iter(piece):
            longest[end - before] = token  # matches come by their end: the last is the longest
        taken = [longest[0]]
        at, dead, known, stop = len(longest[0]), set(), self.neighbours.get, len(piece)
        token = longest[at] if at < stop else ""
        while at < stop:
            while token and (dead and at + len(token) in dead or taken and not (
                    known((taken[-1], token)) or self.can_follow(taken[-1], token))):
                token = self.next_shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                token = longest[at] if at < stop else ""
            else:  # nothing can go on from here: take a shorter token before it
                dead.add(at)
                token = taken.pop()
                at -= len(token)
                token = self.next_shorter(token)
        return taken

    def _pieces(self, text: str) -> bytes:
        """Ids of a text split into pieces."""
        found = []
        for piece in SPLIT.findall(text):
            # For ASCII the Latin-1 characters of the bytes are the text itself.
            ids = self.spaced.get(piece[1:]) if piece[0] == " " else self.packed.get(piece) if piece.isascii() else None
            if ids is None:
                tokens = self.tokens(piece.encode("utf-8", "surrogatepass").decode("latin-1"))
                ids = b"".join([self.packed[t] for t in tokens])
                if piece[0] == " " and len(self.spaced) < REMEMBERED:
                    self.spaced[piece[1:]] = ids
            found.append(ids)
        return b"".join(found)

    def _after_space(self, chunk: str) -> bytes:
        ids = self._pieces(" " + chunk)
        if len(self.spaced) < REMEMBERED:
            self.spaced[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        A space before a visible character always begins a piece, so text is cut there
        and most of the chunks are remembered from earlier.
        """
        if LOOSE_SPACE.search(text):
            return self._pieces(text)
        first, *rest = text.split(" ")
        known, new = self.spaced.get, self._after_space
        return self._pieces(first) + b"".join([known(c) or new(c) for c in rest])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, BytePairEncoder] = {}


def encoder(ranks_path: str) -> BytePairEncoder:
    """The encoder of this Python process for a file of ranks."""
    if ranks_path not in _ENCODERS:
        _ENCODERS[ranks_path] = BytePairEncoder(ranks_path)
    return _ENCODERS[ranks_path]


def _ranks_path(folder: str | None) -> str:
    """Each Python process finds the vocabulary in its own TOKENIZER_DIR by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def encode_texts(docs: DataFrame, keep: list[str], tokenizer_dir: str | None = None) -> DataFrame:
    """The ``keep`` columns with ``ids``: all tokens of the text; none for NULL or empty."""
    def start():
        encode = encoder(_ranks_path(tokenizer_dir)).encode
        return lambda texts: [[encode(t or "") for t in texts]]
    return with_text_columns(docs, "text", keep, "ids binary", start)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the text decoded from them, one row for each document."""
    def start():
        bpe = encoder(_ranks_path(tokenizer_dir))

        def compute(texts):
            ids = [bpe.encode(t or "") for t in texts]
            digest = lambda data: hashlib.sha256(data).hexdigest()
            return [[len(i) // 4 for i in ids], [digest(i) for i in ids], [digest(bpe.decode(i)) for i in ids]]
        return compute
    return with_text_columns(docs, "text", ["doc_id"],
                             "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)


def encoded_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers), ready for training."""
    found = encode_texts(docs, ["doc_id"], tokenizer_dir)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")
