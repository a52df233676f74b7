"""Benchmark decontamination with a suffix automaton of the test items.

The words of all test items form one generalised suffix automaton.  The words of a
document are streamed through it while it tracks the longest run that also occurs in
an item; whatever lies in a run of at least ``WINDOW`` words, or is a whole shorter
item, is hit.  A document is contaminated when at least one in twenty of its words is.

The items are read in portions of bounded size, each with an automaton of its own, so
a benchmark of any size can be used; hits of all portions are united.

Defined cases: a NULL or empty text has no words and is clean; an item without words
matches nothing; an item without an id can be hit but isn't listed; repeated items and
documents change nothing; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.arrow import with_text_columns
from serieslake.llm.storage import Workspace

WINDOW = 13
#: A longer run of hit words is cut from a text, however little of the text it is.
LONGEST_RUN = 50
#: Words of test items in one automaton; it has at most twice as many states.
PORTION_WORDS = 100_000
#: A-Z become a-z; digits, letters and all bytes of other characters stay; the rest parts words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for name, words in items if words]
        for _, ids in coded:
            last = 0
            for word in ids:
                last = self._append(last, word)
        #: Items by the state that stands for one of their windows, with the window's length.
        self.items: dict[int, set] = defaultdict(set)
        self.shortest = min((len(ids) for _, ids in coded), default=window)
        short = set()
        for name, ids in coded:
            size, state = min(window, len(ids)), 0
            for at, word in enumerate(ids):
                state = self.moves[state][word]
                if at + 1 >= size:
                    key = self._of_length(state, size)
                    self.items[key, size].add(name)
                    if size < window:
                        short.add((key, size))
        #: For each state, the whole short items that end wherever it does.
        self.short: dict[int, list[tuple[int, int]]] = {}
        own = defaultdict(list)
        for key, size in short:
            own[key].append((key, size))
        if own:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                ends = self.short.get(self.link[state], []) + own.get(state, [])
                if ends:
                    self.short[state] = ends

    def _append(self, last: int, word: int) -> int:
        """Add ``word`` after the string of ``last``; the state of the longer string."""
        moves, link, length = self.moves, self.link, self.length
        if word in moves[last]:
            there = moves[last][word]
            return there if length[there] == length[last] + 1 else self._split(last, word, there)
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while last != -1 and word not in moves[last]:
            moves[last][word] = new
            last = link[last]
        if last != -1:
            there = moves[last][word]
            link[new] = there if length[there] == length[last] + 1 else self._split(last, word, there)
        return new

    def _split(self, last: int, word: int, there: int) -> int:
        """Give the shorter strings of state ``there`` a state of their own."""
        own = len(self.moves)
        self.moves.append(dict(self.moves[there]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[there])
        self.link[there] = own
        while last != -1 and self.moves[last].get(word) == there:
            self.moves[last][word] = own
            last = self.link[last]
        return own

    def _of_length(self, state: int, size: int) -> int:
        """The state for the last ``size`` words of the strings of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, text: str | None) -> tuple[int, list[int], list[str]]:
        """Number of words, positions of hit words, and the items whose windows occur."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        # No match spans a word that no item has, so only long runs of known words are streamed.
        gaps = np.concatenate(([-1], np.flatnonzero(ids < 0), [len(ids)]))
        least = min(self.window, self.shortest)
        hit: set[int] = set()
        names: set = set()
        for k in np.flatnonzero(np.diff(gaps) > least):
            start = int(gaps[k]) + 1
            self._stream(ids[start:gaps[k + 1]].tolist(), start, hit, names)
        return len(words), sorted(hit), sorted(str(n) for n in names if n is not None)

    def _stream(self, ids: list[int], start: int, hit: set[int], names: set) -> None:
        moves, link, length, window = self.moves, self.link, self.length, self.window
        state = matched = 0
        for at, word in enumerate(ids, start):
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            if word in moves[state]:
                state = moves[state][word]
                matched += 1
            if matched >= window:
                hit.update(range(at - window + 1, at + 1))
                names |= self.items[self._of_length(state, window), window]
            for key, size in self.short.get(state, ()):
                if size <= matched:
                    hit.update(range(at - size + 1, at + 1))
                    names |= self.items[key, size]


def portions(benchmark: DataFrame, window: int = WINDOW,
             limit: int = PORTION_WORDS) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items in portions of about ``limit`` words.

    A longer item is cut into pieces that overlap by one word less than a window, which
    keeps each of its windows whole.
    """
    held, size = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        step = max(1, limit - window + 1)
        for at in range(0, max(1, len(words) - window + 1), step):
            held.append((name, words[at:at + step + window - 1]))
            size += len(held[-1][1])
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held


def with_hits(docs: DataFrame, keep: list[str], benchmark: DataFrame, work: Workspace) -> DataFrame:
    """The ``keep`` columns with n_words, hit_words (positions) and items (ids as strings)."""
    sc = docs.sparkSession.sparkContext
    rows = docs.select(*[docs[f"`{c}`"] for c in keep], docs["text"].alias("__body"),
                       F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hit_words"),
                       F.array().cast("array<string>").alias("items"))
    first = True
    for portion in portions(benchmark):
        automaton = sc.broadcast(ItemAutomaton(portion))
        if not first:
            rows = work.keep(rows, "hits")
        first = False
        found = with_text_columns(
            rows, "__body", [*keep, "__body", "hit_words", "items"],
            "n_words bigint, more_words array<int>, more_items array<string>",
            lambda automaton=automaton: lambda texts: list(zip(*map(automaton.value.hits, texts), strict=True)))
        rows = found.select(*[f"`{c}`" for c in keep], "__body", "n_words",
                            F.array_union("hit_words", "more_words").alias("hit_words"),
                            F.array_union("items", "more_items").alias("items"))
    if first:  # no items at all
        rows = with_text_columns(rows.drop("n_words"), "__body", [*keep, "hit_words", "items"], "n_words bigint",
                                 lambda: lambda texts: [[len(words_of(t)) for t in texts]])
    return rows.drop("__body")


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least one word in twenty is hit."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def contamination(docs: DataFrame, benchmark: DataFrame, work: Workspace) -> DataFrame:
    """One row for each document with its hits and the verdict."""
    found = with_hits(docs, ["doc_id"], benchmark, work)
    found = found.withColumn("n_hit", F.size("hit_words").cast("long"))
    return found.withColumn("contaminated", contaminated())


def cut_runs(text: str | None, hit: np.ndarray, longest: int = LONGEST_RUN) -> str | None:
    """The text without its runs of more than ``longest`` hit words.

    All runs go when at least one in twenty words is hit.  What stands between other words
    stays as it is.
    """
    if text is None or not len(hit):
        return text
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    least = 1 if 20 * len(hit) >= len(words) else longest + 1
    hit = np.sort(hit)
    left, at = [], 0
    for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
        if len(run) >= least:
            left.append(data[at:words[run[0]][0]])
            at = words[run[-1]][1]
    return b"".join([*left, data[at:]]).decode("utf-8", "surrogatepass")


def without_passages(docs: DataFrame, benchmark: DataFrame, work: Workspace,
                     longest: int = LONGEST_RUN, drop: bool = False) -> DataFrame:
    """The documents, with benchmark passages cut from their texts as ``cut_runs`` does.

    With ``drop``, contaminated documents go instead, and only the others' long passages are
    cut.  Documents without long passages stay as they are; so do those with a NULL text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_runs(t, h, longest) for t, h in zip(texts, hits, strict=True)], dtype=object)

    held = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("__row"), docs["text"])
    found = with_hits(held, ["__row"], benchmark, work).withColumn("n_hit", F.size("hit_words"))
    if drop:
        found = found.where(~contaminated())
    text, concerned = F.col("__row.text"), contaminated() | (F.col("n_hit") > longest)
    # Only texts that may change go to Python again.
    changed = F.when(concerned, cut(F.when(concerned, text), "hit_words")).otherwise(text)
    return found.withColumn("__row", F.col("__row").withField("text", changed)).select("__row.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, work: Workspace, longest: int = LONGEST_RUN) -> DataFrame:
    """The documents that aren't contaminated, without passages of more than ``longest`` words."""
    return without_passages(docs, benchmark, work, longest, drop=True)
