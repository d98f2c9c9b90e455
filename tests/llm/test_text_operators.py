"""The text operators against brute-force versions, on rows that the tests make up.

Personal data, licence lines and damaged archives in these rows are invented for the tests.
"""

import gzip
import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import (byte_bpe, decontaminate, language, licences, line_dedup, near_duplicates,
                        personal_data, pieces, quality, token_counts, web_archive)

ENGLISH = "the of and to in is that for it with was on are by this from river house green stone".split()
GERMAN = "der die und das ist nicht mit ein eine von für über haus grün fluß stein wasser schön".split()


def prose(seed, n, words=ENGLISH):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", "s", "ing", "er", ",", "."]) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  words ", "don't 'sit'!\x1c\x1f end", "日本語のテキスト。 かな",
             "é́  x y 😀😀", "x" * 5000, "1" * 3000, " " * 3000 + "z", "!?" * 2000,
             "<|endoftext|> tail <|endoftext|>", "\ttab\r\nline\x0bfeed\x0c"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    rows = [*ODD_TEXTS, *(prose(i, rng.choice([3, 40, 400, 3000])) for i in range(40))]
    return [*rows, rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, prose and a repeated text, with a column whose name operators use themselves."""
    rows = [(i, text, ("en", "de", None)[i % 3], "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    rows = {row.doc_id: row for row in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages_of_unseen_and_mixed_texts(spark):
    rows = [(i, prose(i, 60, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(labelled)
    mixed = prose(900, 80, ENGLISH) + " " + prose(901, 40, GERMAN)
    new = [(i, prose(i + 1000, 60, GERMAN if i % 2 else ENGLISH)) for i in range(100)]
    found = by_id(language.identify(
        spark.createDataFrame([*new, (100, mixed), (101, None), (102, "12 !"), (103, "")],
                              "doc_id bigint, text string"), model))
    assert sum(found[i].lang_pred == ("de" if i % 2 else "en") for i, _ in new) >= 98
    assert [span.lang for span in found[100].spans] == ["en", "de"]
    assert abs(found[100].spans[1].start - mixed.index(prose(901, 40, GERMAN))) < 20
    assert found[100].lang_pred == "en" and 0.5 < found[100].score < 0.8
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (101, 102, 103))


def test_scripts_rule_languages_out(spark):
    rows = [(1, prose(1, 300), "en"), (2, "и в не на я что тот быть с он весь это как " * 30, "ru")]
    model = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    found = language.label_texts(["щука"], model, 30.0)
    assert found[0][0] == "ru"


def test_one_language_shortcut_agrees_with_the_full_path():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.normal(size=(40, 3)).astype(np.float32) * 4
        scores[:, 0] += 2
        text = np.zeros(40, int)
        words = language._Words(text, text, text + 1, text + 1, np.arange(40), np.arange(40))
        model = language.LanguageModel(("a", "b", "c"), scores, np.ones((2, 3), bool))
        assert list(language._label(words, model, 1, 12.0)) == language._viterbi(scores, 12.0)


def test_languages_without_labels_or_rows(docs, empty):
    model = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row.lang_pred for row in language.identify(docs, model).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


@pytest.mark.parametrize("chunk", [64, 50_000])
def test_encoding_matches_the_library_and_decodes(docs, texts, chunk):
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk, 16), ranks))
    encoding: tiktoken.Encoding = byte_bpe.load_encoding(ranks)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(found[i].decoded).decode() == (text or "")


@pytest.mark.parametrize("chunk", [64, 50_000])
def test_token_counts_match_the_library(docs, texts, chunk):
    path = tokenizer("byte_bpe_50k.json")
    found = by_id(token_counts.count_tokens(docs, path, chunk, 16))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False))
        assert found[i].n_bytes == len((text or "").encode())


def test_cuts_widen_their_overlap():
    text = "word " * 20 + "x" * 500 + " end of text " * 10
    cuts = pieces.cut_points(text, byte_bpe.pre_token_ends, 110, 4)
    assert cuts[0] == 0 and 600 in cuts and all(text[cut] == " " for cut in cuts[1:])
    assert pieces.cut_points("x" * 500, byte_bpe.pre_token_ends, 100, 4) == [0]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.load_counter(tokenizer("word_bpe_49k.json"))


def test_benchmark_passages(spark):
    items = [(i, prose(i + 50, 25)) for i in range(20)]
    changed = items[3][1].replace(" ", "\n", 3).upper().split("\n")
    edited = items[4][1][:60] + "x" + items[4][1][62:]
    benchmark = spark.createDataFrame([*items, (90, None), (91, "short"), items[0]], "item_id bigint, text string")
    rows = [(1, prose(1, 300) + " " + items[2][1] + " " + prose(2, 50)), (2, " \n ".join(changed)), (3, edited),
            (4, prose(9, 2000)), (5, None), (6, ""), (7, items[5][1][:70]), (8, items[6][1] + " " + items[7][1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for block in (4_000_000, 500):
        found = {(row.doc_id, row.item_id): row.edits
                 for row in decontaminate.find_passages(docs, benchmark, block_bytes=block).collect()}
        assert found == {(1, 2): 0, (2, 3): 0, (3, 4): 2, (8, 6): 0, (8, 7): 0}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0


def test_short_items_stand_between_word_boundaries(spark):
    benchmark = spark.createDataFrame([(1, "What is seven times 6?"), (2, "red fox"), (3, "a - b"), (4, " ")],
                                      "item_id bigint, text string")
    texts = ["so WHAT is\nseven times 6? yes", "red foxes", "(red  fox)", "infrared fox", "x a - b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {(0, 1), (2, 2), (4, 3)}


def test_passages_in_endless_repetition_take_bounded_memory():
    dashes = "-" * 200_000
    items = [(0, "-" * 100), (1, "-" * 60 + " rare " + "-" * 60), (2, "-" * 50 + "=" * 50)]
    index = decontaminate.build_index([(i, text.encode()) for i, text in items], 0.05)
    tracemalloc.start()
    found = decontaminate.search((dashes + " rare " + dashes).encode(), index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {(i, edits) for i, edits, _ in found} == {(0, 0), (1, 0)}
    assert peak < 500_000_000


def test_language_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    for case in range(60):
        scores, penalty = rng.normal(size=(7, 3)) * 4, float(rng.choice([0.5, 3, 9]))

        def value(path):
            changes = sum(a != b for a, b in itertools.pairwise(path))
            return sum(scores[i, state] for i, state in enumerate(path)) - penalty * changes

        best = max(map(value, itertools.product(range(3), repeat=len(scores))))
        assert value(language._viterbi(scores, penalty)) == pytest.approx(best)


def test_texts_without_letters_have_no_language(spark):
    model = language.train(spark.createDataFrame([(1, "some words", "en")], "doc_id bigint, text string, lang string"))
    for texts in ([None], ["12 !"], [None, "", "?"]):
        assert [x[0] for x in language.label_texts(texts, model, 30.0)] == [language.UNDETERMINED] * len(texts)


def test_endless_white_space_is_encoded_whole(spark):
    text = "a" + " " * 2_000_000 + "b\n" + "\n" * 60_000
    docs = spark.createDataFrame([(1, text), (2, " " * 60_000)], "doc_id bigint, text string")
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    assert {row.doc_id: bytes(row.decoded).decode() for row in
            byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()} == {1: text, 2: " " * 60_000}
    counts = by_id(token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")))
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    assert counts[2].n_tokens == len(own.encode(" " * 60_000, add_special_tokens=False).ids)
    assert counts[1].n_bytes == len(text)


def edit_distance_anywhere(item, text):
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (char != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_edited_passages_match_brute_force():
    rng = random.Random(3)
    items = [(i, decontaminate.normalise(prose(i, 30))) for i in range(5)]
    index = decontaminate.build_index(items, 0.05)
    for case in range(60):
        number = case % 5
        chars = list(items[number][1].decode())
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(chars))
            chars[at:at + rng.randrange(2)] = rng.choice(["", "q", "zz"])
        data = decontaminate.normalise(prose(case + 500, 20) + " " + "".join(chars) + " " + prose(case, 20))
        expected = edit_distance_anywhere(items[number][1], data)
        found = {item: edits for item, edits, _ in decontaminate.search(data, index)}
        assert found.get(number) == (expected if expected <= index.budgets[number] else None)


def naive_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(twice))


def test_quality_measures(spark, docs):
    phrase = prose(5, 9)
    extra = [phrase + " x " + phrase + " y\n\n#a|b\n#a|b\n#a|b", "one two " * 30, phrase]
    rows = docs.select("doc_id", "text", "lang").union(
        spark.createDataFrame([(i + 500, text, "en") for i, text in enumerate(extra)], "doc_id bigint, text string, lang string"))
    found = by_id(quality.score_quality(rows, quality.language_references(rows, min_words=100)))
    for row in rows.filter(F.length("text") < 8000).collect():
        mine = found[row.doc_id]
        assert (mine.n_words, mine.word_chars, mine.n_symbols, mine.n_dup_lines,
                mine.n_repeat_words) == naive_quality(row.text)
        assert mine.base_failed == (mine.n_words < 20 or 100 * mine.n_repeat_words > 30 * mine.n_words)
        assert not (mine.kept and mine.base_failed)


def test_texts_unlike_their_language_fail(spark):
    rows = [(i, prose(i, 200), "en") for i in range(60)]
    rows += [(100, " ".join(w + "###" for w in prose(1, 200).split()), "en"), (101, prose(2, 200).upper(), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = by_id(quality.score_quality(docs, quality.language_references(docs)))
    assert all(found[i].kept for i in range(60))
    assert not found[100].kept and not found[101].kept
    assert quality.score_quality(docs.limit(0), {}).count() == 0
    assert all(row.char_distance is None for row in quality.score_quality(docs, {}).collect())


def test_common_words_are_counted_in_all_rows(spark):
    # 19 of 9,100 words are just over the limit, also when one of them stands alone in a long text.
    rows = [("a " * 7999 + "stone", "en"), ("a " * 1082 + "stone " * 18, "en")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "text string, lang string")
    assert b"stone" in quality.language_references(docs)["en"].words


def naive_groups(rows, size):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if top == high else top for doc, top in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def test_near_duplicates_match_brute_force(spark, texts):
    rng = random.Random(11)
    rows = list(enumerate(texts))
    for family in range(4):
        base = prose(family + 100, 150).split()
        for _ in range(60):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4, 6, 9])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, prose(77, 40) + " " + prose(i, 60)) for i in range(50)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size in (4, 5):
        found = near_duplicates.near_duplicate_groups(docs, size).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == naive_groups(rows, size)


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    shared, own = rng.integers(0, 2**63, 800, np.uint64), rng.integers(0, 2**63, 200, np.uint64)
    sets = [np.concatenate([shared, own[:100]]), np.concatenate([shared, own[100:]]), shared[:3]]
    signature = near_duplicates.super_minhash(np.concatenate(sets), np.repeat([0, 1, 2], [900, 900, 3]), 3, 150)
    assert abs((signature[0] == signature[1]).mean() - 0.8) < 0.12
    assert (signature < np.iinfo(np.uint64).max).all()


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60)]
    found = near_duplicates.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {row.node: row.root for row in found.collect()} == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_recurring_lines(spark):
    rows = [(i, f"{prose(i, 12)}\nVisit 12{i} of this page at {i}:30 today\n\n{prose(i + 900, 9)}", "src")
            for i in range(30)]
    rows += [(40, None, "src"), (41, "", "src"), (42, "Visit 9 of this page at 7:30 today", None),
             (43, "Visit 9 other things quite unlike those lines", "src")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string").repartition(4)
    found = by_id(line_dedup.drop_recurring_lines(docs, min_docs=10))
    assert found[0].text == rows[0][1] and found[0].n_dropped == 0
    for i in range(1, 30):
        lines = rows[i][1].split("\n")
        assert found[i].text == "\n".join([lines[0], *lines[2:]])
        assert (found[i].n_lines, found[i].n_dropped) == (4, 1)
    assert found[40].text is None and found[41].text == "" and found[42].text == ""
    assert found[43].text == rows[-1][1]
    assert line_dedup.drop_recurring_lines(docs.limit(0)).count() == 0
    assert by_id(line_dedup.drop_recurring_lines(docs, min_docs=100))[5].text == rows[5][1]


def dropped_lines(spark, lines_of_docs):
    docs = spark.createDataFrame(list(enumerate(lines_of_docs)), "doc_id bigint, lines array<string>")
    found = line_dedup.drop_recurring_lines(docs.select("doc_id", F.array_join("lines", "\n").alias("text")))
    return [row.n_dropped for row in found.orderBy("doc_id").collect()]


def test_different_lines_with_numbers_stay(spark):
    # Sentences and figures are made up for the test.
    subjects, verbs = "猫犬鳥魚馬牛", "食見聞読書"
    sentences = [[f"{a}は{i}時に{b}をした。"] for i, (a, b) in enumerate((a, b) for a in subjects for b in verbs)]
    assert sum(dropped_lines(spark, sentences)) == 0
    assert sum(dropped_lines(spark, [[f"{i} {i * 7}.5 {i * i}", f"{i}|{i + 3}"] for i in range(30)])) == 0
    tables = [[f"{' '.join(map(str, range(i, i + 9)))} {line}"] for i, [line] in enumerate(sentences)]
    assert sum(dropped_lines(spark, tables)) == 0
    # The same line with other numbers still recurs, and so does the same row of numbers.
    assert dropped_lines(spark, [[f"第{i}章は{i * 7}頁から", "1 2 3"] for i in range(30)]) == [0] + [2] * 29
    assert dropped_lines(spark, [[f"Seen {n} times, id {i:x}7f"] for i, n in enumerate(["7", "1,234", "5.5"] * 5)]
                         ) == [0] + [1] * 14


def test_all_recurring_lines_of_a_leaf_go(spark):
    # Notices are made up for the test.
    apache, copying = "Licensed under the Apache License, Version 2.0.", "Licensed under the terms in COPYING file."
    assert dropped_lines(spark, [[apache]] * 100 + [[copying]] * 90) == [0] + [1] * 99 + [0] + [1] * 89
    rng = random.Random(5)
    # Ordinary lines with the same start and length outvote the recurring ones at every place.
    ordinary = [["We saw the " + " ".join(rng.choice(["a", "b", "c", f"w{chr(97 + i % 26)}"]) + rng.choice("xyz") * 2
                                          + chr(97 + i // 26) for _ in range(9))] for i in range(400)]
    fixed = [["We saw the sign that asks all guests to leave early today"]] * 12
    names = [[f"We saw the page that user {chr(97 + i)}{chr(98 + i)} wrote for all of us"] for i in range(12)]
    found = dropped_lines(spark, ordinary + fixed + names)
    assert sum(found[:400]) == 0 and found[400:] == ([0] + [1] * 11) * 2


def test_licences(spark, docs):
    rows = [(1, prose(1, 50) + "\nLicensed under CC BY-NC 4.0.\n" + prose(2, 50)),
            (2, "The MIT License. MIT LICENSE; the mit  license"), (3, "all rights, reserved!"),
            (4, "This work is licensed under the GNU General Public License, version 3."),
            (5, "summit license and apache licensee"), (6, None), (7, "")]
    all_docs = docs.select("doc_id", "text").filter("doc_id > 14").union(
        spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = by_id(licences.scan_licences(all_docs, licences.build_index(all_docs)))
    assert found[1].labels == ["cc-by", "cc-by-nc"] and found[1].base_labels == ["cc-by"] and found[1].first_word == 52
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (3, 1, 6)
    assert found[3].labels == ["proprietary"] and found[3].base_labels == [] and found[3].score == 1
    assert found[4].labels == ["gpl", "gpl-3.0"]
    assert all(found[i].labels == [] and found[i].score == 0 for i in (5, 6, 7))


def test_files_with_many_notices(spark):
    notices = [(0, "\n".join(wording for _, wording, _ in licences.NOTICES))]
    docs = spark.createDataFrame(notices, "doc_id bigint, text string")
    found = {notice.label for notice in by_id(licences.scan_licences(docs, licences.build_index(docs)))[0].notices}
    assert found == {label for label, _, _ in licences.NOTICES}


def test_notices_of_other_licences_or_versions(spark):
    rows = [(0, "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
            (1, "Mozilla Public License Version 1.1"), (3, "The hall may be booked with or without fee"),
            (2, "Copyright (c) A. Writer. All rights reserved. Redistribution and use in source and binary forms, with or without"),
            (4, "Apache License, Version 2.0"), (5, "Redistribution and use in source and binary forms. All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {i: row.labels for i, row in by_id(licences.scan_licences(docs, licences.build_index(docs))).items()}
    assert found == {0: ["lgpl"], 1: [], 2: ["bsd"], 3: [], 4: ["apache", "apache-2.0"], 5: ["bsd", "proprietary"]}


def test_notices_match_a_plain_search(spark):
    rng = random.Random(8)
    parts = [word for _, wording, key in licences.NOTICES for text in (wording, key)
             for word in (text, " ".join(text.split()[:3]), " ".join(text.split()[2:]))] + ["plain words stand here"] * 20
    rows = [(i, ". ".join(rng.choices(parts, k=rng.randrange(9)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = by_id(licences.scan_licences(docs, licences.build_index(docs)))
    for i, text in rows:
        words = re.findall("[a-z0-9]+", text)
        places = {(at, label) for label, _, key in licences.NOTICES for at in range(len(words))
                  if words[at:at + len(key.split())] == key.split()}
        open_ = [at for at, label in places if label != "proprietary"]
        expected = {(at, label) for at, label in places if label != "proprietary"
                    or not any(at < other <= at + licences.GRANT_WORDS for other in open_)}
        assert {(notice.word, notice.label) for notice in found[i].notices} == expected


def test_short_forms_of_notices(spark):
    rows = [(i, f"See the {key} for more") for i, (_, _, key) in enumerate(licences.NOTICES)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = by_id(licences.scan_licences(docs, licences.build_index(docs)))
    assert all(label in found[i].labels for i, (label, _, _) in enumerate(licences.NOTICES))


def naive_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(kind, m.start(), m.end()) for kind, pattern in patterns.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def test_personal_data_matches_brute_force(spark, docs, texts):
    rng = random.Random(2)
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "1.2.3.45.6.7.8", "256.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (988) 555-2485", "+12", "+49 30 12345678 .", " ", "é😀", "_q@r.s-t.u", "7", "-", "\n"]
    made = ["".join(rng.choice(parts) for _ in range(30)) for _ in range(300)]
    made += ["IBAN DE89 3704 0044 0532 0130 00 ok", "DE88370400440532013000", "ssn: 078-05-1120", "code 078-05-1120"]
    rows = docs.select("doc_id", "text").union(
        spark.createDataFrame([(i + 1000, text) for i, text in enumerate(made)], "doc_id bigint, text string"))
    found = by_id(personal_data.find_personal_data(rows))
    for i, text in [*enumerate(texts), *((i + 1000, text) for i, text in enumerate(made))]:
        spans = [(x.kind, x.start, x.end) for x in found[i].spans if x.kind in personal_data.BASE_KINDS]
        assert spans == naive_spans(text)
    added = [[(x.kind, x.start, x.end) for x in found[1300 + i].spans] for i in range(4)]
    assert ("iban", 5, 32) in added[0] and not any(x[0] == "iban" for x in added[1])
    assert ("ssn", 5, 16) in added[2] and added[3] == []
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "WARC/1.1 inside\r\n\r\n", "<p>é</p>"]
    rows = [(i, None if i == 1 else f"http://a/{i}\r\nX: y", text) for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    web_archive.write_archives(pages.repartition(2), scratch_dir + "/warc", records_per_file=2)
    found = {row.page_id: row for row in web_archive.read_archives(spark, scratch_dir + "/warc").collect()}
    assert len(found) == len(rows) and not any(row.problem for row in found.values())
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), web_archive.digest(data))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert found[i].payload == (data if first == i else None)
    web_archive.write_archives(pages, scratch_dir + "/plain", min_revisit_bytes=1)
    small = {row.page_id: row.record_type for row in web_archive.read_archives(spark, scratch_dir + "/plain").collect()}
    assert small[1] == "response" and small[3] == "revisit"


@pytest.mark.parametrize("packed", [True, False])
def test_damaged_archives(packed):
    rng = random.Random(4)
    plain = [web_archive.build_record(i, "http://a", hashlib.sha256(bytes([i])).hexdigest() * 40, None, "2020-01-01T00:00:00Z")
             for i in range(6)]
    records = [gzip.compress(record) if packed else record for record in plain]
    damaged = bytearray(records[2])
    for _ in range(5):
        damaged[rng.randrange(len(damaged) // 2, len(damaged) - 12)] ^= 0x55
    data = b"junk" + records[0] + records[1] + bytes(damaged) + records[3] + records[4] + records[5][:-30]
    found = list(web_archive.salvage(data))
    assert [row["page_id"] for row in found if "page_id" in row] == [0, 1, 3, 4]
    gaps = [(row["start"], row["end"]) for row in found if "problem" in row]
    ends = np.cumsum([4, *map(len, records)]).tolist()
    assert gaps == [(0, 4), (ends[2], ends[3]), (ends[5], len(data))]
    assert list(web_archive.salvage(b"")) == []
