"""Licence scans over an index of the rarest words of known licence notices.

Each notice is indexed under the rarest words of its key phrase with their places in it.  Those
words in a file vote for where a notice would have to begin; a place that all words of a notice
vote for counts when the key phrase stands there exactly.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_slices

# Phrases that name a licence wherever they stand.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Standard notices: label, wording, and the phrase without which it is another licence's.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this "
     "file except in compliance with the license", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either "
     "version 2 of the license or at your option any later version", "gnu general public license as "
     "published by the free software foundation either version 2 of the license"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either "
     "version 2 or at your option any later version", "gnu general public license as published by "
     "the free software foundation either version 2 or"),
    ("gpl-2.0", "licensed under the gnu general public license version 2",
     "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license as published by the free software foundation",
     "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted", "with or without fee is hereby granted"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0",
     "mozilla public license version 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license 2 0", "mozilla public license 2 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("proprietary", "all rights reserved", "all rights reserved"),
)
# A copyright line that reserves all rights is no licence when one follows within so many words.
GRANT_WORDS = 40
# ASCII letters and digits, lower-cased, and all bytes of other characters make up words.
WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
                   for byte in bytes(range(256)).lower())

SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
          "base_labels array<string>, labels array<string>, score double, "
          "notices array<struct<label: string, word: int, share: double>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class NoticeIndex:
    """Word -> (notice, place) postings of the rarest words of each notice's key phrase."""

    notices: tuple[tuple[str, list[bytes], int, int], ...]  # label, words, start and end of the key
    postings: dict[bytes, list[tuple[int, int]]]
    needed: tuple[int, ...]  # indexed words per notice


def build_index(docs: DataFrame, notices=NOTICES, rare_words: int = 4) -> NoticeIndex:
    """Index ``notices`` under the ``rare_words`` rarest words of their key phrases.

    Rarity goes by document counts over all of ``docs``.
    """
    wordings = [wording.encode().split() for _, wording, _ in notices]
    vocabulary = frozenset(word for words in wordings for word in words)

    def count(text):
        found: dict[bytes, int] = defaultdict(int)
        for value in text:
            for word in vocabulary.intersection(words_of(value)):
                found[word] += 1
        return {"word": [None, *found], "n": [len(text), *found.values()]}

    seen = {row.word and bytes(row.word): row.n for row in
            map_slices(docs.select("text"), count, "word binary, n bigint", 2000)
            .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = seen.pop(None, 0)
    rarity = {word: math.log((total + 1) / (seen.get(word, 0) + 0.5)) for word in vocabulary}
    entries, postings, needed = [], defaultdict(list), []
    for number, ((label, _, key), words) in enumerate(zip(notices, wordings)):
        phrase = key.encode().split()
        start = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        entries.append((label, words, start, start + len(phrase)))
        rarest = sorted(set(phrase), key=lambda word: (-rarity[word], word))[:rare_words]
        needed.append(len(rarest))
        for word in rarest:
            postings[word] += [(number, start + i) for i, other in enumerate(phrase) if other == word]
    return NoticeIndex(tuple(entries), dict(postings), tuple(needed))


def _find_notices(words: list[bytes], index: NoticeIndex) -> list[dict]:
    votes = defaultdict(set)
    for at, word in enumerate(words):
        for notice, place in index.postings.get(word, ()):
            votes[notice, at - place].add(word)
    found = []
    for (notice, begin), voters in votes.items():
        label, wording, start, end = index.notices[notice]
        if (len(voters) == index.needed[notice] and begin + start >= 0
                and words[begin + start:begin + end] == wording[start:end]):
            same = sum(0 <= begin + i < len(words) and words[begin + i] == word
                       for i, word in enumerate(wording))
            found.append({"label": label, "word": begin + start, "share": same / len(wording)})
    granted = sorted(notice["word"] for notice in found if notice["label"] != "proprietary")

    def stands(notice):
        after = bisect.bisect(granted, notice["word"])
        return (notice["label"] != "proprietary" or after == len(granted)
                or granted[after] > notice["word"] + GRANT_WORDS)

    return sorted(filter(stands, found), key=lambda x: (x["word"], x["label"]))


def scan_licences(docs: DataFrame, index: NoticeIndex) -> DataFrame:
    """Licences named in every text of (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where ``BASE_PHRASES`` stand;
    ``notices`` are all notices whose key phrase stands in the text, and the word at which it does.  ``score`` is the largest share of a
    notice found in place, at least 0.5 with a base phrase.  A null text has no words.  Repeated
    rows each give a row; other columns are ignored.
    """
    def scan(text):
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        places, labels = [], set()
        for phrase, label in BASE_PHRASES.items():
            needle = f" {phrase} ".encode()
            at, word, counted = line.find(needle), 0, 0
            while at >= 0:
                word += line.count(b" ", counted, at)
                counted = at
                places.append(word)
                labels.add(label)
                at = line.find(needle, at + 1)
        notices = _find_notices(words, index)
        score = max([notice["share"] for notice in notices] + [0.5 if places else 0.0])
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                sorted(labels), sorted(labels | {notice["label"] for notice in notices}), score,
                notices)

    names = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
             "score", "notices")

    def run(doc_id, text):
        rows = [(doc, *scan(value)) for doc, value in zip(doc_id, text)]
        return dict(zip(names, map(list, zip(*rows))))

    return map_slices(docs.select("doc_id", "text"), run, SCHEMA)
