"""Word statistics over prose lines.

Input: ``text_lines(file, line_no, line)``, each ``(file, line_no)`` stored once.
A word is a maximal run of ASCII letters, digits and underscores; everything else
(accented and non-Latin letters, emoji, punctuation) separates words.  Words are
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import word_tokens


def words(lines: DataFrame, column: str = "line", keep_empty: bool = False) -> DataFrame:
    """One row per word occurrence: ``word``.  Splitting and exploding run in the
    scan stage; only ``column`` is read.  ``keep_empty`` keeps the empty word that a
    leading separator or an empty line produces under Java's split rules."""
    found = lines.select(F.explode(word_tokens(column)).alias("word"))
    return found if keep_empty else found.filter(F.col("word") != "")


def word_count(lines: DataFrame, column: str = "line", keep_empty: bool = False) -> DataFrame:
    """Occurrences per word, most frequent first, then by word.  Frequent words are
    combined inside each task before the shuffle (partial aggregation)."""
    return (words(lines, column, keep_empty).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "word"))


def words_by_length(lines: DataFrame, column: str = "line") -> DataFrame:
    """Distinct words grouped by length, each list sorted.

    Words are made distinct first (a partial-aggregated shuffle on the word), so a
    length group gathers each word once; the lists are the requested output and
    hold every distinct word of that length.
    """
    distinct = words(lines, column).distinct()
    return (distinct.groupBy(F.length("word").alias("length"))
            .agg(F.sort_array(F.collect_list("word")).alias("words"),
                 F.count(F.lit(1)).alias("n")))


def note_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each note (file) apart: file, pos, word, n and score.

    The score is n x ln(notes / notes with the word), rounded to 6 decimals; ties go to the lesser
    word.  Very frequent words are counted per note inside each task before they are shuffled.
    """
    counts = (lines.select("file", F.explode(word_tokens("line")).alias("word")).filter("word <> ''")
              .groupBy("file", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("notes_with"))
    notes = lines.select("file").distinct().agg(F.count(F.lit(1)).alias("notes"))
    score = F.round(F.col("n") * F.log(F.lit(notes.scalar()) / F.col("notes_with")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    pos = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"), "word"))
    return (scored.withColumn("pos", pos).filter(F.col("pos") <= k)
            .select("file", "pos", "word", "n", "score"))


WORDS_SQL = """
SELECT unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({WORDS_SQL}) WHERE word <> ''
GROUP BY word ORDER BY n DESC, word
"""

WORDS_BY_LENGTH_SQL = f"""
SELECT length(word)::INT AS length, list_sort(list(word)) AS words, count(*)::BIGINT AS n
FROM (SELECT DISTINCT word FROM ({WORDS_SQL}) WHERE word <> '') GROUP BY length(word)
"""

NOTE_KEYWORDS_SQL = """
WITH w AS (SELECT file, unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM text_lines),
c AS (SELECT file, word, count(*)::BIGINT AS n FROM w WHERE word <> '' GROUP BY file, word),
s AS (SELECT file, word, n, round(n * ln((SELECT count(DISTINCT file) FROM text_lines)
                                         / count(*) OVER (PARTITION BY word)), 6) AS score FROM c)
SELECT file, (row_number() OVER (PARTITION BY file ORDER BY score DESC, word))::INT AS pos, word, n, score
FROM s QUALIFY pos <= 10
"""
