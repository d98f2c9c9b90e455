"""Runs of words that repeat with a period, as in looping or templated text.

A run of period q holds a stretch of places whose word comes again q words later.  Places on a
grid that gets coarser with q (n/1 + n/2 + n/3 + ... in all) hit every such stretch.  From a hit,
the longest common extension of both places to either side gives the whole run.

Extensions are looked up: only suffixes at places of a difference cover are sorted.  Any two places
reach such suffixes after the same few words, which are compared one by one; the rest is the
smallest common prefix between their ranks, from a sparse table.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.batches import map_slices

# Every difference modulo 13 is one between two of these residues.
PERIOD = 13
COVER = (0, 1, 3, 9)
# Words and grid places worked on at a time.
WORDS_AT_ONCE = 200_000
PLACES_AT_ONCE = 1 << 20

SCHEMA = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
          "collapsed string")

_PLACE_IN_COVER = np.array([COVER.index(r) if r in COVER else -1 for r in range(PERIOD)])
# Per difference of two places: the residue to which the first has to move.
_MEET = np.array([next(a for a in COVER if (a + d) % PERIOD in COVER) for d in range(PERIOD)])


class CommonExtension:
    """Longest common extension of any two places of ``words``, which must end in ``PERIOD``
    words that occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = len(words) // PERIOD + 1
        places = (np.arange(blocks)[:, None] * PERIOD + np.array(COVER)).ravel()
        padded = np.append(words, np.full(2 * PERIOD, -1, words.dtype))
        names = np.zeros(len(places), np.int64)
        columns = [padded[places + i] for i in range(PERIOD)]
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(places), bool)
        for column in columns:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        names[order] = np.cumsum(new) + 1
        # Names of twice as many words are those of the pairs of names, as long as any are equal.
        levels, step = [names], len(COVER)
        while names.max() < len(names) and step < len(names):
            after = np.append(names[step:], np.zeros(step, np.int64))
            names = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1] + 1
            levels.append(names)
            step *= 2
        order = np.argsort(names, kind="stable")
        self.rank = np.empty(len(names), np.int64)
        self.rank[order] = np.arange(len(names))
        self.table = self._sparse_table(self._neighbours(places, order, levels, padded))

    @staticmethod
    def _neighbours(places, order, levels, padded) -> np.ndarray:
        """Words that each sorted suffix has in common with the next one."""
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            names = np.append(levels[level], [0, -1])
            same = names[np.minimum(left, len(order))] == names[np.minimum(right, len(order) + 1)]
            left[same] += len(COVER) << level
            right[same] += len(COVER) << level
            common[same] += PERIOD << level
        left, right = places[order[:-1]] + common, places[order[1:]] + common
        same = np.ones(len(left), bool)
        last = len(padded) - 1
        for i in range(PERIOD):
            same &= padded[np.minimum(left + i, last)] == padded[np.minimum(right + i, last)]
            common += same
        return common

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of equal words from ``left`` and ``right`` on, which must differ."""
        shift = (_MEET[(right - left) % PERIOD] - left) % PERIOD
        common = np.zeros(len(left), np.int64)
        same = np.ones(len(left), bool)
        for i in range(PERIOD - 1):
            same &= (i < shift) & (self.words[np.minimum(left + i, len(self.words) - 1)]
                                   == self.words[np.minimum(right + i, len(self.words) - 1)])
            common += same
        met = np.flatnonzero(common == shift)
        ranks = [self.rank[at // PERIOD * len(COVER) + _PLACE_IN_COVER[at % PERIOD]]
                 for at in (left[met] + shift[met], right[met] + shift[met])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        least = np.empty(len(met), np.int64)
        for number in np.unique(level):
            own = level == number
            row = self.table[number]
            least[own] = np.minimum(row[low[own]], row[high[own] - (1 << number)])
        common[met] += least
        return common


def _repeated_places(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, min_words: int,
                     min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the grid whose word and some neighbours come again a period later, and the periods."""
    most = np.where(sizes >= min_words, sizes // min_periods, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    # A run has at least so many places whose word comes again.
    step = np.maximum(min_words - period, (min_periods - 1) * period)
    n = (sizes[text] - period - 1) // step + 1
    found = []
    for part in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(n) // PLACES_AT_ONCE)) + 1):
        count, q = n[part], np.repeat(period[part], n[part])
        place = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
        gap = np.repeat(step[part], count)
        at = np.repeat(begins[text[part]], count) + place * gap
        same = words[at] == words[at + q]
        at, q, gap = at[same], q[same], gap[same]
        # One of several such places in a row has a neighbour among them.
        near = (words[at - 1] == words[at - 1 + q]) | (words[at + 1] == words[at + 1 + q]) | (gap < 2)
        found.append((at[near], q[near]))
    return tuple(map(np.concatenate, zip(*found)))


def find_word_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = 24,
                   min_periods: int = 3) -> list[np.ndarray]:
    """Runs of each text as rows (start, length, period), by start and then period.

    ``words`` holds the word numbers of all texts one after another, ``sizes`` their word counts.
    """
    # A number of its own between texts keeps runs from crossing over.
    own = words.max(initial=0) + 1
    begins = np.cumsum(sizes + 1) - sizes
    laid = own + np.arange(sizes.sum() + len(sizes) + 1 + PERIOD)
    inside = np.ones(sizes.sum() + len(sizes) + 1, bool)
    inside[np.append(0, begins + sizes)] = False
    laid[np.flatnonzero(inside)] = words
    at, period = _repeated_places(laid, begins, sizes, min_words, min_periods)
    none = np.zeros((0, 3), np.int64)
    if not len(at):
        return [none] * len(sizes)
    # Extensions are only needed within texts that have repeated places.
    text = np.searchsorted(begins, at, side="right") - 1
    used = np.unique(text)
    if len(used) < len(sizes):
        picked = np.repeat(np.isin(np.arange(len(sizes)), used), sizes)
        runs = iter(find_word_runs(words[picked], sizes[used], min_words, min_periods))
        wanted = set(used.tolist())
        return [next(runs) if i in wanted else none for i in range(len(sizes))]
    forward = CommonExtension(laid)(at, at + period)
    end = len(laid) - PERIOD
    mirrored = np.append(laid[:end][::-1], laid[end:])
    backward = CommonExtension(mirrored)(end - at - period, end - at)
    start, length = at - backward, backward + forward + period
    long = length >= np.maximum(min_words, min_periods * period)
    rows = np.stack([text[long], start[long], length[long], period[long]], axis=1)
    rows = rows[np.lexsort(rows.T[::-1])]
    # The same stretch is found under multiples of its period, of which the first is the least.
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[first]
    rows[:, 1] -= begins[rows[:, 0]]
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return np.split(rows[:, 1:], np.searchsorted(rows[:, 0], np.arange(1, len(sizes))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words with a space between them, without what a run repeats of its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(edges) == 0).tolist()))


def find_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Periodic runs of every text of (doc_id, text), and the text without their repetitions.

    Words are runs of anything but ASCII white space, numbered from 0.  A run is a stretch that
    keeps its smallest period for at least ``min_words`` words and ``min_periods`` periods and can't
    be made longer; runs are listed by start, then period.  ``collapsed`` keeps the first period of
    each.  A null text has no words.  Repeated rows each give a row; other columns are ignored.
    """
    def run(doc_id, text):
        out = {"doc_id": doc_id, "n_words": [], "runs": [], "collapsed": []}
        texts: list[list[bytes]] = []
        for i, value in enumerate(text):
            texts.append((value or "").encode().split())
            if i + 1 == len(text) or sum(map(len, texts)) >= WORDS_AT_ONCE:
                numbers: dict[bytes, int] = {}
                sizes = np.array(list(map(len, texts)))
                words = np.fromiter((numbers.setdefault(word, len(numbers)) for words in texts for word in words),
                                    np.int64, sizes.sum())
                for words, runs in zip(texts, find_word_runs(words, sizes, min_words, min_periods)):
                    out["n_words"].append(len(words))
                    out["runs"].append([dict(zip(("start", "length", "period"), row)) for row in runs.tolist()])
                    out["collapsed"].append(collapse(words, runs).decode())
                texts = []
        return out

    return map_slices(docs.select("doc_id", "text"), run, SCHEMA)
