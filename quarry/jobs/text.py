"""Word statistics and weather jobs over ``text_lines`` and ``weather_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.jobs._io import run_folder, write_table
from quarry.operators import sketches, text, weather
from quarry.sources import read_fixed_width, read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word of the notes, most frequent first."""
    return text.word_count(read_table(spark, tables_dir, "text_lines"))


def words_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the notes grouped by length, each list sorted."""
    return text.words_by_length(read_table(spark, tables_dir, "text_lines"))


def word_frequency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least 0.1% of all words, counts within 0.01% of the total."""
    words = text.words(read_table(spark, tables_dir, "text_lines"))
    return sketches.frequent_items(words, "word", support=0.001, epsilon=0.0001,
                                   name="word", count_name="n_est")


def weather_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Typed weather readings with a validity flag, written as a table."""
    out = run_folder(spark, "weather_ingest", run_dir)
    readings = weather.readings(read_table(spark, tables_dir, "weather_records"))
    return write_table(readings, f"{out}/readings")


def weather_yearly_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature reading of every year."""
    return weather.yearly_max(read_table(spark, tables_dir, "weather_records"))


def weather_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings far outside what their station measures in that calendar month."""
    return weather.outliers(read_table(spark, tables_dir, "weather_records"))


def note_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set every note apart from the others."""
    return text.note_keywords(read_table(spark, tables_dir, "text_lines"))


def weather_climate(spark: SparkSession, path: str) -> DataFrame:
    """Usual temperatures per station and calendar month, from fixed-width weather files at ``path``."""
    layout = [(name, *place) for name, place in {**weather.LAYOUT, "month": weather.MONTH}.items()]
    return weather.climate(read_fixed_width(spark, path, layout))
