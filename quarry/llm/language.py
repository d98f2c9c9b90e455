"""Language identification with spans for mixed-language text.

A word's script leaves only the languages written in it; character trigrams score the
word under each of those; a Viterbi path over the words, which pays for every change of
language, labels the text.  The longest share of letters names the document's language.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.batches import map_slices

UNDETERMINED = "und"
TRIGRAM_BUCKETS = 1 << 16
SCRIPTS = ("LATIN", "GREEK", "CYRILLIC", "ARMENIAN", "HEBREW", "ARABIC", "DEVANAGARI", "BENGALI",
           "TAMIL", "THAI", "GEORGIAN", "ETHIOPIC", "HANGUL", "HIRAGANA", "KATAKANA", "CJK")
OTHER_SCRIPT = len(SCRIPTS) + 1
# A language uses a script when at least this share of its letters is written in it.
SCRIPT_SHARE = 0.01
OUT_OF_SCRIPT = 1000.0
WORDS_AT_ONCE = 100_000

SCHEMA = ("doc_id bigint, lang_pred string, score double, "
          "spans array<struct<start: int, end: int, lang: string>>")


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities (bucket x language) and the scripts each language uses."""

    languages: tuple[str, ...]
    log_prob: np.ndarray
    uses_script: np.ndarray


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its script (0 when it is no letter) and its lower-case form."""
    script = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    number = {name: i for i, name in enumerate(SCRIPTS, 1)}
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            script[code] = number.get(unicodedata.name(char, "").split(" ")[0], OTHER_SCRIPT)
            if len(char.lower()) == 1:
                lower[code] = ord(char.lower())
    return script, lower


@dataclass
class _Words:
    """Letters and words (runs of letters) of several texts laid end to end."""

    text: np.ndarray        # per word: index of its text
    start: np.ndarray       # per word: first character in its text
    end: np.ndarray
    script: np.ndarray      # per word: script of its first letter
    first_letter: np.ndarray
    buckets: np.ndarray     # per letter: bucket of the trigram around it


def _words(texts: list[str | None]) -> _Words:
    script_of, lower_of = _character_tables()
    texts = [text or "" for text in texts]
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
    script = script_of[codes]
    letters = np.flatnonzero(script)
    folded = np.where(script > 0, lower_of[codes], 0).astype(np.uint32)
    mixed = (folded[letters - 1] * np.uint32(0x9E3779B1) + folded[letters] * np.uint32(0x85EBCA77)
             + folded[letters + 1] * np.uint32(0xC2B2AE3D))
    buckets = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    first = np.flatnonzero(script[letters - 1] == 0)
    last = np.append(first[1:], len(letters))[:len(first)] - 1
    begins = np.cumsum([1] + [len(text) + 1 for text in texts])[:-1]
    at = letters[first]
    text = np.searchsorted(begins, at, side="right") - 1
    return _Words(text, at - begins[text], letters[last] + 1 - begins[text], script[at], first,
                  buckets)


def _training_counts(text: list[str], lang: list[str]) -> dict[str, list]:
    """Letters per (language, trigram bucket), and per (language, script) above the buckets."""
    names = sorted(set(lang))
    number = np.array([names.index(x) for x in lang])
    words = _words(text)
    lengths = np.diff(np.append(words.first_letter, len(words.buckets)))
    language = number[words.text]
    width = TRIGRAM_BUCKETS + OTHER_SCRIPT + 1
    counts = np.bincount(np.repeat(language, lengths) * width + words.buckets,
                         minlength=len(names) * width)
    counts += np.bincount(language * width + TRIGRAM_BUCKETS + words.script, weights=lengths,
                          minlength=len(names) * width).astype(counts.dtype)
    found = np.flatnonzero(counts)
    return {"lang": [names[i] for i in found // width], "feature": (found % width).tolist(),
            "letters": counts[found].tolist()}


def train(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Fit the trigram model to rows of (doc_id, text, lang); null texts and languages are left out.

    About ``rows_per_language`` rows of each language are read, picked by a hash of doc_id, so
    the fit costs the same whatever the size of the collection.  The driver receives one
    number per language and trigram bucket.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").count()  # one row per language, so whole texts need not be shuffled
    picked = (rows.join(F.broadcast(sizes), "lang")
              .filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count")
                      < F.lit(1_000_000 * rows_per_language))
              .select("text", "lang"))
    counts = (map_slices(picked, _training_counts, "lang string, feature int, letters bigint", 1000)
              .groupBy("lang", "feature").agg(F.sum("letters").alias("letters")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((TRIGRAM_BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).astype(int)
    table[counts["feature"].to_numpy(int), column.to_numpy(int)] = counts["letters"].to_numpy(float)
    grams, scripts = table[:TRIGRAM_BUCKETS], table[TRIGRAM_BUCKETS:]
    seen = max(1, np.count_nonzero(grams.sum(axis=1)))
    log_prob = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * seen))
    return LanguageModel(languages, log_prob.astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Log probability of each word under each language, with other scripts' languages ruled out."""
    scores = np.empty((len(words.text), len(model.languages)), np.float32)
    for low in range(0, len(scores), WORDS_AT_ONCE):
        first = words.first_letter[low:low + WORDS_AT_ONCE]
        high = low + len(first)
        stop = words.first_letter[high] if high < len(scores) else len(words.buckets)
        grams = model.log_prob[words.buckets[first[0]:stop]]
        scores[low:high] = np.add.reduceat(grams, first - first[0], axis=0)
    usable = model.uses_script[words.script]
    scores[~usable & usable.any(axis=1, keepdims=True)] -= OUT_OF_SCRIPT
    return scores


def _largest_gain(gains: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Per word: the largest sum of gains over a run of words of its text that ends there."""
    after = np.cumsum(gains.astype(float))
    # Each text starts far below the ones before it, so running minima restart with the text.
    drop = text * (2 * np.abs(after).max() + 1)
    return after - drop - np.minimum.accumulate(after - gains - drop)


def _viterbi(scores: np.ndarray, penalty: float) -> list[int]:
    """The best language of every word, where each change of language costs ``penalty``."""
    value = [0.0] * scores.shape[1]
    before = []
    for row in scores.tolist():
        before.append(value)
        switched = max(value) - penalty
        value = [(v if v >= switched else switched) + s for v, s in zip(value, row)]
    state = value.index(max(value))
    path = []
    for value in reversed(before):
        path.append(state)
        best = max(value)
        if value[state] < best - penalty:
            state = value.index(best)
    return path[::-1]


def _label(words: _Words, model: LanguageModel, n_texts: int, penalty: float) -> np.ndarray:
    """Language of every word: the Viterbi path of each text."""
    scores = _word_scores(words, model)
    n_languages = len(model.languages)
    totals = np.stack([np.bincount(words.text, weights=column, minlength=n_texts)
                       for column in scores.T], axis=1)
    main = totals.argmax(axis=1)[words.text]
    labels = main.astype(np.int32)
    own = scores[np.arange(len(scores)), main]
    mixed = np.zeros(n_texts, bool)
    for language in range(n_languages):
        # Where no run of words gains more than half a change costs, one language is optimal.
        gain = _largest_gain(np.where(main == language, 0, scores[:, language] - own), words.text)
        mixed[words.text[gain > penalty / 2]] = True
    starts = np.searchsorted(words.text, np.arange(n_texts + 1))
    for text in np.flatnonzero(mixed):
        low, high = starts[text], starts[text + 1]
        labels[low:high] = _viterbi(scores[low:high], penalty)
    return labels


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float):
    """(language, score, spans) of each text."""
    words = _words(texts)
    if not model.languages or not len(words.text):
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    labels = _label(words, model, len(texts), penalty)
    n_languages = len(model.languages)
    letters = np.bincount(words.text * n_languages + labels, weights=words.end - words.start,
                          minlength=len(texts) * n_languages).reshape(len(texts), n_languages)
    change = np.flatnonzero(np.diff(words.text, prepend=-1) | np.diff(labels, prepend=-1))
    last = np.append(change[1:], len(labels)) - 1
    spans: list[list] = [[] for _ in texts]
    for text, start, end, label in zip(words.text[change].tolist(), words.start[change].tolist(),
                                       words.end[last].tolist(), labels[change].tolist()):
        spans[text].append({"start": start, "end": end, "lang": model.languages[label]})
    return [(model.languages[row.argmax()], row.max() / row.sum(), span) if span
            else (UNDETERMINED, 0.0, []) for row, span in zip(letters, spans)]


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """Language of every text of (doc_id, text): lang_pred, score and the labelled spans.

    ``score`` is the share of letters in ``lang_pred``; spans are character offsets.  A null
    text, one without letters, or an empty model gives ``und``, score 0 and no span.  Repeated
    rows each give a row; other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(doc_id, text):
        found = label_texts(text, shared.value, penalty)
        return {"doc_id": doc_id, "lang_pred": [x[0] for x in found],
                "score": [float(x[1]) for x in found], "spans": [x[2] for x in found]}

    return map_slices(docs.select("doc_id", "text"), run, SCHEMA)


def fill_languages(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """``docs`` (text, lang and others) without texts whose language can't be told, and with the
    language found where ``lang`` is null.

    Rows are labelled where they lie, so no text is shuffled.  All columns keep their names and types.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = to_arrow_schema(docs.schema)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [x[0] for x in label_texts(part["text"].to_pylist(), shared.value, penalty)]
                lang = [new if old is None else old for old, new in zip(part["lang"].to_pylist(), found)]
                columns = [pa.array(lang, pa.string()) if name == "lang" else part[name] for name in schema.names]
                yield (pa.RecordBatch.from_arrays(columns, names=schema.names)
                       .filter(pa.array([language != UNDETERMINED for language in found])))

    return docs.mapInArrow(run, docs.schema)
