import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions import whitespace_fields, word_tokens
from quarry.functions.fields import ASCII_WHITESPACE, NON_WORD
from quarry.operators import text, weblog

from tests.compare import rows_of, same_rows


def java_split_model(s: str, pattern: str) -> list[str]:
    """Java's String.split(regex) with limit 0, written with Python's re."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


ALPHABET = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "a", "B", "7", "_", "é", "日", ".", "-", "\xa0"]
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_whitespace_split_matches_java_rules(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(whitespace_fields("line")).collect()]
    assert got == [java_split_model(x, "[ \t\n\x0b\x0c\r]+") for x in lines]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_word_split_matches_java_rules(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(word_tokens("line")).collect()]
    assert got == [java_split_model(x, "[^A-Za-z0-9_]+") for x in lines]


def test_patterns_are_the_java_classes():
    assert ASCII_WHITESPACE == "[ \\t\\n\\x0B\\f\\r]+"
    assert NON_WORD == "[^A-Za-z0-9_]+"


def test_results_do_not_depend_on_partitioning(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    notes = spark.read.parquet(f"{data_root}/odd/text_lines.parquet")
    for shuffled_log, shuffled_notes in [(log.repartition(7), notes.repartition(5)),
                                         (log.coalesce(1), notes.coalesce(1))]:
        same_rows(rows_of(weblog.page_stats(shuffled_log)), rows_of(weblog.page_stats(log)))
        same_rows(rows_of(weblog.top_pages(shuffled_log)), rows_of(weblog.top_pages(log)),
                  ordered=True)
        same_rows(rows_of(text.word_count(shuffled_notes)), rows_of(text.word_count(notes)),
                  ordered=True)
