"""Test the LLM queries on sample tables, against reference SQL where possible or on held-out rows."""

import pytest
from pyspark.sql import functions as F

from seriesmart.llm import queries, queries_sql
from tests.support import assert_matches_sql, collect_rows


def test_embedding_search_matches_sql(spark, snapshots):
    snapshot_dir = snapshots["sample"]
    assert_matches_sql(
        queries.search_embeddings(spark, snapshot_dir),
        queries_sql.BEST_MATCHES_SQL,
        snapshot_dir,
    )


@pytest.mark.parametrize(
    "query, label, least_recall",
    [(queries.score_toxicity, "toxic", 0.85), (queries.score_quality, "quality", 0.98)],
)
def test_classifiers_predict_held_out_labels(
    spark, snapshots, query, label, least_recall
):
    labels_df = queries.read_table(spark, snapshots["large"], "labels")
    held_out_df = (
        query(spark, snapshots["large"]).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy(label).avg("predicted"))
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > least_recall


def test_context_mixing_outperforms_unigrams_on_held_out_text(spark, snapshots):
    held_out_df = queries.score_language_model(spark, snapshots["large"]).filter(
        "held_out"
    )
    mixing_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < mixing_score < 0
