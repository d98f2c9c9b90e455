"""Quality rules: how far a text's characters and common words lie from its language.

Per language, all texts together give the usual share of each class of characters and of
each common word.  A text whose own shares lie too far off, by Jensen-Shannon distance, is
rejected, unless it is too short for its shares to mean anything.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices, written

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# Classes of UTF-8 bytes; bytes inside a multi-byte character count under none.
CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other mark", "control", "non-ASCII")

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, char_distance double, word_distance double, "
          "base_failed boolean, kept boolean")


def _byte_classes() -> np.ndarray:
    of = np.full(256, len(CLASSES))
    of[0xC0:] = 7
    of[:0x80] = 5
    of[:0x20] = of[0x7F] = 6
    of[list(b".,;:!?'\"()-")] = 4
    of[list(WHITE_SPACE)] = 3
    of[ord("0"):ord("9") + 1] = 2
    of[ord("A"):ord("Z") + 1] = 1
    of[ord("a"):ord("z") + 1] = 0
    return of


BYTE_CLASS = _byte_classes()


@dataclass(frozen=True)
class LanguageReference:
    """Shares of character classes and common words; the last word share is all other words."""

    classes: np.ndarray
    words: dict[bytes, int]
    word_shares: np.ndarray


def _class_counts(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(BYTE_CLASS, weights=counts, minlength=len(CLASSES) + 1)[:len(CLASSES)]


def language_references(docs: DataFrame, common_share: float = 0.002,
                        min_words: int = 1000) -> dict[str, LanguageReference]:
    """References from every row of (text, lang); rows with a null in either are left out.

    Common words make up at least ``common_share`` of their language's words, so a language has
    at most 1 / common_share of them.  Every word is counted in all rows.  Languages under ``min_words`` get no reference.
    """
    def count(text, lang):
        classes: dict[str, np.ndarray] = {}
        words: dict[str, Counter] = {}
        for value, name in zip(text, lang):
            data = value.encode()
            classes[name] = classes.get(name, 0) + _class_counts(data)
            words.setdefault(name, Counter()).update(data.lower().split())
        out = {"lang": [], "word": [], "class": [], "n": []}
        for name, counter in words.items():
            total = counter.total()
            rows = [(None, i, int(n)) for i, n in enumerate(classes[name])] + [(None, -1, total)]
            rows += [(word, None, n) for word, n in counter.items()]
            for word, number, n in rows:
                for column, item in zip(out.values(), (name, word, number, n)):
                    column.append(item)
        return out

    rows = docs.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sums = written(map_slices(rows, count, "lang string, word binary, class int, n bigint", 2000)
                   .groupBy("lang", "word", "class").agg(F.sum("n").alias("n")), "word_sums")
    # One row per language, so its words stay where they are.
    totals = sums.filter("class = -1").select("lang", F.col("n").alias("total"))
    found = (sums.join(F.broadcast(totals), "lang").filter(F.col("total") >= min_words)
             .filter(F.col("class").isNotNull() | (F.col("n") >= F.col("total") * common_share))
             .select("lang", "word", "class", "n").collect())
    references = {}
    for lang in {row.lang for row in found}:
        own = [row for row in found if row.lang == lang]
        classes = np.zeros(len(CLASSES))
        for row in own:
            if row.word is None and row["class"] >= 0:
                classes[row["class"]] = row.n
        total = next(row.n for row in own if row["class"] == -1)
        words = sorted((bytes(row.word), row.n) for row in own if row.word is not None)
        shares = np.array([n for _, n in words], float) / total
        references[lang] = LanguageReference(
            classes / classes.sum(), {word: i for i, (word, _) in enumerate(words)},
            np.append(shares, max(0.0, 1 - shares.sum())))
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two distributions."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def repeated_words(ids: np.ndarray) -> int:
    """Words inside a window of ``WINDOW`` words that occurs more than once."""
    n = len(ids)
    if n <= WINDOW:
        return 0
    names, span = ids.astype(np.int64), 1
    while span < WINDOW:
        # A window's number stands for the numbers of its two halves.
        distinct, names = np.unique(names[:-span] * (n + 1) + names[span:], return_inverse=True)
        if len(distinct) == len(names):
            return 0
        span *= 2
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _distances(data: bytes, distinct: dict[bytes, int], ids: np.ndarray,
               reference: LanguageReference) -> tuple[float, float]:
    classes = _class_counts(data)
    words = np.zeros(len(reference.word_shares))
    for word, n in zip(distinct, np.bincount(ids).tolist()):
        words[reference.words.get(word.lower(), -1)] += n
    return (jensen_shannon(classes / classes.sum(), reference.classes),
            jensen_shannon(words / words.sum(), reference.word_shares))


def score_quality(docs: DataFrame, references: dict[str, LanguageReference],
                  min_words: int = 50, max_char_distance: float = 0.25,
                  max_word_distance: float = 0.5) -> DataFrame:
    """Measure every text of (doc_id, text, lang) and decide whether to keep it.

    Words are runs of anything but ASCII white space.  ``base_failed``: under 20 words, or over
    30% of them in repeated windows.  Texts from ``min_words`` words up also fail when a distance
    to their language exceeds its limit; without a reference for the language the nearest one
    counts, and without any the distances are null and decide nothing.  A null text has no
    words.  Repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def measure(text, lang):
        data = (text or "").encode()
        words = data.split()
        distinct: dict[bytes, int] = {}
        ids = np.fromiter((distinct.setdefault(word, len(distinct)) for word in words), np.int64,
                          len(words))
        lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
        repeated = repeated_words(ids)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        chars = words_off = None
        if len(words) >= min_words and shared.value:
            known = shared.value.get(lang)
            chars, words_off = min((_distances(data, distinct, ids, reference) for reference in
                                    ([known] if known else shared.value.values())), key=sum)
        kept = not failed and (chars is None or (chars <= max_char_distance
                                                 and words_off <= max_word_distance))
        return (len(words), len(text or "") - sum(map(data.count, WHITE_SPACE)),
                sum(map(data.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, chars,
                words_off, failed, kept)

    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def run(doc_id, text, lang):
        rows = [(doc, *measure(value, name)) for doc, value, name in zip(doc_id, text, lang)]
        return dict(zip(names, map(list, zip(*rows))))

    return map_slices(docs.select("doc_id", "text", "lang"), run, SCHEMA)
