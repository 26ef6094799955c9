"""Five-stage pipeline from raw documents to training sequences, materialized after each stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve the input columns. Null text is
treated as empty and stays null; empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from seriesmart.llm import queries
from seriesmart.llm.batches import store
from seriesmart.llm.decontamination import drop_contaminated
from seriesmart.llm.simhash import drop_near_duplicates
from seriesmart.llm.surrogates import replace_personal_data
from seriesmart.llm.toxicity import filter_toxic_documents
from seriesmart.session import repartition_if_few_files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return filter_toxic_documents(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_FROM
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values in every row and recompute ``n_chars``."""
    pseudonymized = replace_personal_data(docs, queries.surrogate_secret(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks that pack into full sequences, with token ids and their CRC32."""
    return queries.training_pieces(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages, storing each in ``spark.checkpoint.dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, repartition_if_few_files(docs, "doc_id"), sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into pieces of training sequences."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet, benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces, as Parquet")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.folder).write.parquet(
        arguments.output
    )
