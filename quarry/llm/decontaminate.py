"""Find passages of benchmark items in texts, also with a few edits.

By the q-gram lemma, a passage within k edits of an item of n bytes shares at least
n + 1 - q(k + 1) of its q-grams, all within k diagonals of each other.  Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are aligned.  Items too
short for that are found word for word.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices

Q = 12
FILTER_BITS = 22
# Texts are searched in windows of this many bytes, and shared q-grams counted so many at a time.
WINDOW_BYTES = 1 << 16
PAIRS_AT_ONCE = 1 << 20

SCHEMA = "doc_id bigint, item_id bigint, edits int, passage string"


def normalise(text: str | None) -> bytes:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split()).encode()


def _gram_codes(data: bytes) -> np.ndarray:
    """A 64-bit code of the ``Q`` bytes from every place on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    head = np.ndarray(n, "<u8", data, 0, (1,)).astype(np.uint64)
    tail = np.ndarray(n, "<u4", data, 8, (1,)).astype(np.uint64)
    mixed = (head ^ (tail * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of a block of benchmark items, sorted, with a bit filter in front."""

    item_ids: list[int]
    items: list[bytes]
    budgets: np.ndarray   # edits allowed per item
    bounds: np.ndarray    # shared q-grams needed per item
    codes: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    present: np.ndarray


def build_index(items: list[tuple[int, bytes]], edit_share: float) -> PassageIndex:
    lengths = np.array([len(text) for _, text in items])
    budgets = np.minimum((lengths * edit_share).astype(int), lengths // Q - 1)
    codes = [_gram_codes(text) for _, text in items]
    item_of = np.repeat(np.arange(len(items)), [len(x) for x in codes])
    place_of = np.concatenate([np.arange(len(x)) for x in codes])
    joined = np.concatenate(codes)
    order = np.argsort(joined, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[joined >> np.uint64(64 - FILTER_BITS)] = True
    return PassageIndex([number for number, _ in items], [text for _, text in items], budgets,
                        lengths + 1 - Q * (budgets + 1), joined[order], item_of[order],
                        place_of[order], present)


@functools.lru_cache(maxsize=4096)  # repetitive texts show the same region again and again
def align(item: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """(edits, end in region) of the best match of the item in the region, or None over the budget.

    The region must begin at most 4 * budget + 4 bytes before the match, so each row of the
    alignment needs only a band of that width.
    """
    width = min(len(region), 6 * budget + 6) + budget
    # The padding in front leaves room for a match that begins with the region and lacks bytes.
    text = np.frombuffer(b"\0" * budget + region + b"\0" * (len(item) + width), np.uint8)
    steps = np.arange(width + 1)
    row = np.zeros(width + 1, np.int64)
    for i, byte in enumerate(item):
        # Cell j of row i stands for place i + j of the padded region, so a match keeps its cell.
        diagonal = row + (text[i:i + width + 1] != byte)
        above = np.append(row[1:] + 1, budget + 1)
        best = np.minimum(diagonal, above)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), min(len(region), len(item) + end - budget)


def _band_counts(at, low, n, index: PassageIndex, shift: int, size: int):
    """Shared q-grams per (item, band) key, for places ``at`` with ``n`` index entries from ``low``."""
    at = np.repeat(at, n)
    entry = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    item = index.item_of[entry]
    # Bands are two steps wide and begin every step, so some band holds any run of k + 1 diagonals.
    band = (at - index.place_of[entry] + shift) // (index.budgets[item] + 1) + 1
    return np.unique(np.concatenate([item * size + band, item * size + band - 1]), return_counts=True)


def search_window(data: bytes, index: PassageIndex) -> dict[int, tuple[int, bytes]]:
    """Per item number: (edits, passage) of its best match in ``data``."""
    codes = _gram_codes(data)
    at = np.flatnonzero(index.present[codes >> np.uint64(64 - FILTER_BITS)])
    low = np.searchsorted(index.codes, codes[at], "left")
    n = np.searchsorted(index.codes, codes[at], "right") - low
    at, low, n = at[n > 0], low[n > 0], n[n > 0]
    if not len(at):
        return {}
    shift = max(map(len, index.items))
    size = len(data) + shift + 2
    # Repeated characters share many q-grams with an item, so these are counted in portions.
    cuts = np.flatnonzero(np.diff(np.cumsum(n) // PAIRS_AT_ONCE)) + 1
    portions = [_band_counts(*part, index, shift, size) for part in
                zip(*(np.split(x, cuts) for x in (at, low, n)))]
    keys, place = np.unique(np.concatenate([keys for keys, _ in portions]), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([count for _, count in portions]))
    best: dict[int, tuple[int, bytes]] = {}
    for key in keys[counts >= index.bounds[keys // size]].tolist():
        number, band = divmod(key, size)
        budget = int(index.budgets[number])
        if number in best and best[number][0] == 0:
            continue
        begin = max(0, (band - 1) * (budget + 1) - shift - budget)
        wanted = index.items[number]
        region = data[begin:begin + len(wanted) + 4 * budget + 4]
        exact = region.find(wanted)
        found = (0, exact + len(wanted)) if exact >= 0 else align(wanted, region, budget)
        if found and found[0] < best.get(number, (budget + 1,))[0]:
            best[number] = found[0], region[max(0, found[1] - len(wanted)):found[1]]
    return best


def search(data: bytes, index: PassageIndex) -> list[tuple[int, int, bytes]]:
    """(item number, edits, passage) of the best match of each item found in ``data``."""
    # Windows overlap by more than the longest passage, so each lies whole in one of them.
    overlap = 2 * max(map(len, index.items))
    best: dict[int, tuple[int, bytes]] = {}
    for begin in range(0, max(1, len(data) - overlap), WINDOW_BYTES):
        for number, match in search_window(data[begin:begin + WINDOW_BYTES + overlap], index).items():
            if number not in best or match[0] < best[number][0]:
                best[number] = match
    return [(number, *match) for number, match in best.items()]


def _is_word(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def build_short_index(items: list[tuple[int, str]]) -> ahocorasick.Automaton:
    """Automaton over short items; each text leads to the ids of the items that have it."""
    ids: dict[str, list[int]] = {}
    for number, text in items:
        ids.setdefault(text, []).append(number)
    automaton = ahocorasick.Automaton()
    for text, numbers in ids.items():
        automaton.add_word(text, (text, numbers))
    automaton.make_automaton()
    return automaton


def search_short(text: str, automaton: ahocorasick.Automaton) -> dict[int, str]:
    """Short items that stand in ``text``, neither beginning nor ending within a word."""
    found: dict[int, str] = {}
    for last, (item, numbers) in automaton.iter(text):
        first = last + 1 - len(item)
        if (not (first and _is_word(text[first - 1]) and _is_word(item[0]))
                and not (last + 1 < len(text) and _is_word(text[last + 1]) and _is_word(item[-1]))):
            found.update(dict.fromkeys(numbers, item))
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05,
                  short_bytes: int = 40, block_bytes: int = 4_000_000) -> DataFrame:
    """Benchmark items (item_id, text) that stand in texts of (doc_id, text), one row per pair.

    Both sides are compared in lower case with single spaces.  An item matches within edits of
    ``edit_share`` of its bytes; ``passage`` is about where it stands.  Items under ``short_bytes``
    must stand word for word, between word boundaries, since ordinary prose comes close to them by
    chance; take trivial ones, such as single words, out of the benchmark first.  Items without
    text match nothing.  Of equally good places of an item the first counts.  The benchmark is
    searched for in blocks of about ``block_bytes``, so what each task holds does not grow with it.
    Repeated documents repeat their rows; repeated items count once.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    found = spark.createDataFrame([], SCHEMA)
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        texts = {(row.item_id, normalise(row.text)) for row in rows}
        long = sorted((x for x in texts if len(x[1]) >= max(short_bytes, Q)), key=str)
        short = [(number, text.decode()) for number, text in texts if 0 < len(text) < max(short_bytes, Q)]
        if long or short:
            found = found.unionByName(_search_block(docs, spark.sparkContext.broadcast(
                (build_index(long, edit_share) if long else None,
                 build_short_index(short) if short else None))))
    return found


def _search_block(docs: DataFrame, shared) -> DataFrame:
    def run(doc_id, text):
        index, automaton = shared.value
        out = {"doc_id": [], "item_id": [], "edits": [], "passage": []}
        for doc, value in zip(doc_id, text):
            data = normalise(value)
            rows = []
            if index:
                rows += [(doc, index.item_ids[number], edits, passage.decode(errors="replace"))
                         for number, edits, passage in search(data, index)]
            if automaton:
                rows += [(doc, number, 0, item)
                         for number, item in search_short(data.decode(), automaton).items()]
            for row in rows:
                for column, item in zip(out.values(), row):
                    column.append(item)
        return out

    return map_slices(docs.select("doc_id", "text"), run, SCHEMA)
