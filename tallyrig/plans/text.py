"""Word statistics over the ``text_lines`` table, with stop list 1 of ``stop_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrig.operators import similarity, sketches, stopwords, words
from tallyrig.session import scratch_path, stored
from tallyrig.sources import sinks, tables


def _inputs(spark: SparkSession, folder: str, list_id: int = stopwords.DEFAULT_LIST_ID):
    return tables.text_lines(spark, folder), stopwords.stop_lookup(tables.stop_lists(spark, folder), list_id)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every non-stop word, rarest first, ties by word."""
    text, stop = _inputs(spark, folder)
    return words.rarest_first(words.word_counts(text, stop), "word")


def word_count_text_output(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes ``(word,count)`` lines rarest first to ``out`` and returns them in file order."""
    out = out or scratch_path(spark, "word-count-text")
    ordered = word_count(spark, folder)
    sinks.write_ordered_text(ordered, sinks.pair_line("word", "count"), out)
    return sinks.read_ordered_text(spark, out)


def stop_word_set(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries of every stop list, how often each is written, whether it can match a token."""
    return stopwords.stop_word_set(tables.stop_lists(spark, folder))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Kept tokens of every line with their 1-based position among the line's tokens."""
    text, stop = _inputs(spark, folder)
    return words.positioned_tokens(text, stop)


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent non-stop words, ranked, ties by word."""
    text, stop = _inputs(spark, folder)
    return words.top_k(words.word_counts(text, stop), "word", k)


def word_count_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each non-stop word within each text work."""
    text, stop = _inputs(spark, folder)
    return words.word_counts_by(text, stop, "work_id").select("work_id", "word", "count")


def word_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-stop word: lines containing it and total occurrences."""
    text, stop = _inputs(spark, folder)
    return words.word_line_frequency(text, stop)


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens, kept tokens and distinct kept words over all text."""
    text, stop = _inputs(spark, folder)
    return words.vocabulary_size(text, stop)


def approx_vocabulary_size(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-stop words, one pass."""
    text, stop = _inputs(spark, folder)
    kept = words.kept_words(text, stop)
    return kept.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate"))


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words that may reach ``support`` of all kept tokens, counts within ``error * N``."""
    text, stop = _inputs(spark, folder)
    found = sketches.frequent_items(words.kept_words(text, stop), "word", support, error)
    return found.select(F.col("item").alias("word"), F.col("counter").cast("double").alias("count_estimate"))


def word_count_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each non-stop word per UTC day on which its lines arrived."""
    text, stop = _inputs(spark, folder)
    return words.word_counts_by_load_day(text, stop).select("day", "word", "count")


def stop_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens removed by each matchable entry of stop list 1, to audit the list."""
    text, stop = _inputs(spark, folder)
    return words.stop_word_counts(text, stop)


def text_stats_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Per work: lines, empty lines, tokens, kept tokens and distinct words."""
    text, stop = _inputs(spark, folder)
    return words.text_stats_by_work(text, stop)


def distinctive_words_by_work(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The words that set each text work apart from the others, by tf-idf."""
    text, stop = _inputs(spark, folder)
    return words.distinctive_words(stored(words.word_counts_by(text, stop, "work_id"), "work-words"), k)


def neighbouring_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that follow each other, such as names and fixed phrases, and how much more often than by chance."""
    text, stop = _inputs(spark, folder)
    return words.neighbouring_words(text, stop)


def text_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """For every kept word, the files and line numbers where it stands."""
    text, stop = _inputs(spark, folder)
    return words.concordance(text, stop)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words that may be misspellings of a more frequent word one edit away."""
    text, stop = _inputs(spark, folder)
    return words.spelling_variants(text, stop)


def similar_works(spark: SparkSession, folder: str) -> DataFrame:
    """For each text work, the other work whose vocabulary is most like its own."""
    text, stop = _inputs(spark, folder)
    return similarity.similar_works(stored(words.word_counts_by(text, stop, "work_id"), "work-words"))
