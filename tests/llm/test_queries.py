"""The digest columns of the queries against plain Python, on made-up tables with odd rows.

The addresses, numbers and notices in these rows are invented for the tests.
"""

import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import queries
from quarry.llm.byte_bpe import SPLIT_PATTERN

COPIED = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [None, "", "12 !", COPIED, COPIED + "\n", COPIED.upper(), "mail a.b@c.example or +1 (555) 010-0199",
         "Under the MIT License. Or the Apache License 2.0", "same " * 600, "日本語 текст 😀", "ip 10.0.0.1 and 300.1.1.1"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en" if i % 2 else None, "s", 0) for i, text in enumerate(TEXTS)]
    rows.append(rows[3])
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    pages = [(5, "u", "<p>x</p>"), (2, None, "<p>x</p>"), (9, "u", None), (7, "u", ""), (8, "v", "<b>é</b>"), (8, "v", "<b>é</b>")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def rows_by_id(frame):
    """Rows by doc_id; the repeated document must give two equal rows."""
    rows = frame.collect()
    assert len(rows) == len(TEXTS) + 1
    found = {row.doc_id: row.asDict() for row in rows}
    assert all(row.asDict() == found[row.doc_id] for row in rows) and len(found) == len(TEXTS)
    return found


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_tokens(spark, tables):
    with open(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, counts = rows_by_id(queries.document_tokens(spark, tables)), rows_by_id(queries.document_token_counts(spark, tables))
    for i, text in enumerate(TEXTS):
        ids = plain.encode_ordinary(text or "")
        assert found[i] == {"doc_id": i, "n_tokens": len(ids), "ids_sha256": sha(np.array(ids, "<u4").tobytes()),
                            "decoded_sha256": sha((text or "").encode())}
        n = len(own.encode(text or "", add_special_tokens=False).ids)
        assert counts[i] == {"doc_id": i, "n_bytes": len((text or "").encode()), "n_tokens": n, "over_limit": n > 512}
    assert counts[8]["over_limit"]


def test_copies_and_quality(spark, tables):
    copies = rows_by_id(queries.document_copies(spark, tables))
    assert {i: row["component_id"] for i, row in copies.items()} == {i: 3 if i in (3, 4, 5) else i for i in range(len(TEXTS))}
    assert [i for i, row in copies.items() if not row["kept"]] == [4, 5]
    assert (copies[3]["n_shingles"], copies[2]["n_shingles"], copies[0]["n_shingles"]) == (9, 1, 0)
    quality = rows_by_id(queries.document_quality(spark, tables))
    assert (quality[8]["n_words"], quality[8]["n_repeat_words"], quality[8]["base_failed"]) == (600, 600, True)
    assert not any(row["kept"] for row in quality.values() if row["base_failed"])


def test_licences_and_personal_data(spark, tables):
    licences = rows_by_id(queries.document_licences(spark, tables))
    assert (licences[7]["base_labels"], licences[7]["n_base"], licences[7]["first_word"], licences[7]["last_word"]) == (
        "apache,mit", 2, 2, 6)
    assert licences[0]["labels"] == "" and licences[0]["first_word"] is None
    personal = rows_by_id(queries.document_personal_data(spark, tables))
    spans = {6: "email:5:18,phone:22:39", 10: "ip:3:11"}
    for i, row in personal.items():
        assert row["base_sha256"] == sha(spans.get(i, "").encode())
        assert set(filter(None, spans.get(i, "").split(","))) <= set(row["spans"].split(","))


def test_archived_pages(spark, tables):
    found = sorted(tuple(row) for row in queries.archived_pages(spark, tables).collect())

    def digest(html):
        return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()

    assert found == [(2, 8, digest("<p>x</p>"), "response", None), (5, 8, digest("<p>x</p>"), "revisit", 2),
                     (7, 0, digest(""), "response", None), (8, 9, digest("<b>é</b>"), "response", None),
                     (8, 9, digest("<b>é</b>"), "response", None), (9, 0, digest(""), "revisit", 7)]
