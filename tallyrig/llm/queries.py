"""Each operator over a landing folder: functions of the session and the folder.

The operators return texts, spans or packed pieces; these queries reduce their output to the
identifiers, counts and digests that make two runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrig.llm import (
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    phrases,
    quality_network,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from tallyrig.llm.texts import bucket

WORD_VOCABULARY = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    models = language_id.fit(docs.where(bucket() % 3 != 1))
    held_out = F.coalesce(bucket() % 3 == 1, F.lit(False))
    return language_id.predict(docs, models).withColumn("held_out", held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with a lexicon learned from two thirds of the labels."""
    docs = read(spark, folder, "documents")
    lexicon = toxicity.fit(docs, read(spark, folder, "labels").where(bucket() % 3 != 1))
    return toxicity.toxicity_scores(docs, lexicon).select(
        "doc_id", F.coalesce(bucket() % 3 == 1, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "n_matches",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document with the verdicts of the base and the strict policy."""
    entries = quality_rules.ledger(read(spark, folder, "documents"))
    base = quality_rules.passes(quality_rules.BASE)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~base).alias("base_failed"),
        (base & quality_rules.passes(quality_rules.STRICT)).alias("kept"), "failed",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that is left when each group of similar lines keeps one line."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the secrets in every document."""
    base = ("assign", "access", "hex")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    kinds = ", ".join(f"'{k}'" for k in base)
    spans = secret_scan.secret_spans(read(spark, folder, "documents"))
    return spans.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in base),
        F.sha2(F.expr(joined.format(f"filter(spans, s -> s.kind in ({kinds}))")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the word vocabulary."""
    return token_counts.token_counts(read(spark, folder, "documents"), vocabulary_path())


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its near duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(read(spark, folder, "documents"), vocabulary_path())


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in those of which items."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"),
        F.size("near_items").alias("n_near_items"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from four fifths of them."""
    docs = read(spark, folder, "documents")
    found = lm_scoring.text_scores(docs, docs.where(bucket() % 5 != 1), vocabulary_path())
    return found.withColumn("held_out", F.coalesce(bucket() % 5 == 1, F.lit(False)))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.phrases(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order and at every step."""
    left = filter_audit.survivors(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_audit.interactions(left)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of good quality of every document, learned from three quarters of the labels."""
    docs = read(spark, folder, "documents")
    network = quality_network.fit(docs, read(spark, folder, "labels").where(bucket() % 4 != 2))
    return quality_network.quality_scores(docs, network).select(
        "doc_id", F.coalesce(bucket() % 4 == 2, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
