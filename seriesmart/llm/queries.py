"""Corpus queries with production settings, exposed as functions of ``(spark, folder)``.

The folder contains one ``<table>.parquet`` for each of ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings``.
"""

from __future__ import annotations

import logging
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from seriesmart.llm.batches import store
from seriesmart.llm.decontamination import find_leaks
from seriesmart.llm.extraction import fit_extraction_model, label_by_markup
from seriesmart.llm.labels import in_fold
from seriesmart.llm.language_model import fit_language_model
from seriesmart.llm.packing import pack_documents
from seriesmart.llm.quality import fit_quality_model, text_statistics
from seriesmart.llm.repeats import remove_repeats
from seriesmart.llm.search import quantize, find_top_k_matches
from seriesmart.llm.simhash import near_duplicates
from seriesmart.llm.surrogates import pseudonymize
from seriesmart.llm.tokens import read_vocabulary
from seriesmart.llm.toxicity import ToxicityModel, fit_toxicity_model
from seriesmart.llm.unigrams import count_words, compute_unigram_scores
from seriesmart.session import configure_session, repartition_if_few_files

TOXIC_FROM, GOOD_FROM = 0.5, 0.3
EMBEDDING_SCALE, QUERY_EVERY, MATCHES = 256, 50, 5
ARROW_MAX_BATCH_BYTES = "16m"
VOCABULARY, END_ID = "word_bpe_49k.json", 2

# Each pair is (number of folds, fold held out from training).
LABEL_HOLDOUT, TEXT_HOLDOUT = (5, 0), (7, 2)

# Spark config key for the pseudonymization secret. Spark redacts keys with such names in logs.
SECRET_SETTING = "spark.seriesmart.surrogate.secret"
PUBLIC_SECRET = "not secret"


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that mark up their article."""
    pages = read_table(spark, folder, "pages")
    text = fit_extraction_model(label_by_markup(pages)).main_text("html")
    extracted = repartition_if_few_files(pages).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    hex_fingerprint = format_string("%016x", "fingerprint")
    return near_duplicates(_read_documents(spark, folder)).withColumn(
        "fingerprint", hex_fingerprint
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal counts and a digest of the rest."""
    return remove_repeats(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches for every 50th embedding, ranked by integer inner product."""
    vector = quantize("embedding", EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return find_top_k_matches(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, MATCHES
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    score = toxicity_model(spark, folder).score("text")
    return _with_predictions(_read_documents(spark, folder), score, TOXIC_FROM)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its label's holdout flag."""
    statistics = text_statistics("text").alias("statistics")
    features = store(_read_documents(spark, folder).select("doc_id", statistics))
    model = fit_quality_model(features, _read_training_labels(spark, folder, "quality"))
    return _with_predictions(features, model.score("statistics"), GOOD_FROM)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report what was replaced."""
    result = pseudonymize("text", surrogate_secret(spark)).alias("result")
    rewritten = (
        _read_documents(spark, folder)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )
    return rewritten.withColumn("n_replaced", size("kinds").cast("long"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and add-one unigram models."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(*TEXT_HOLDOUT)
    counts = count_words(docs.filter(~held_out))
    model = fit_language_model(docs.filter(~held_out))
    scored = compute_unigram_scores(
        docs, counts, ("doc_id", model.read("text").alias("code"))
    )
    return model.code_lengths(scored, "code").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        (col("code.bits") * -log10(2)).alias("score"),
        "code.bits_per_byte",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids and minimum edit distance."""
    leaks = find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("min_edits"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session, cap its Arrow batch size and read a Parquet table from ``folder``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_MAX_BATCH_BYTES)
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout fold."""
    return fit_toxicity_model(
        _read_documents(spark, folder), _read_training_labels(spark, folder, "toxic")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production vocabulary, preserving the source mix in each window."""
    return pack_documents(docs, read_vocabulary(VOCABULARY), END_ID)


def surrogate_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and fall back to a public one meant only for testing."""
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo surrogates", SECRET_SETTING
    )
    return PUBLIC_SECRET


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_few_files(read_table(spark, folder, "documents"), "doc_id")


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~in_fold(*LABEL_HOLDOUT))
    return labels.select("doc_id", col(label_col).alias("label"))


def _with_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select(
        "doc_id", in_fold(*LABEL_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
