import random
from itertools import combinations

import numpy as np
import pytest

from seriesmart.llm.quality import QUALITY_FEATURES, fit_quality_model, text_statistics
from seriesmart.llm.toxicity import (
    ToxicityModel,
    filter_toxic_documents,
    fit_toxicity_model,
    hash_terms,
)
from tests.llm.corpus import (
    documents,
    make_df,
    labels,
    generate_text,
    evaluate_on_texts,
)
from tests.support import collect_rows

# Fictional insults and group names.
INSULTS = ["grubnik", "snarfle", "wozzock"]
GROUPS = ["zembrans", "quillians", "vorgons"]
INVALID_LABELS = [(None, 1), (0, None), (10**6, 1), (1, 7)]


def generate_text_with_words(seed, *words):
    return (
        f"{generate_text(seed, 25)} {' '.join(words)} {generate_text(seed + 10**6, 25)}"
    )


def generate_low_quality_text(seed):
    """Generate synthetic text corrupted in one of four ways."""
    words = generate_text(seed, 60 + seed % 200).split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 90,
    ]
    return variants[seed // 5 % 4]


def accuracy(scores, y_true):
    return np.mean((np.array(scores) >= 0.5) == y_true)


def test_toxicity_detects_insults_in_held_out_texts_of_any_length(spark):
    y_true = [int(n % 6 == 0) for n in range(700)]
    texts = [
        generate_text_with_words(n, *INSULTS[n // 6 % 3 :][:toxic])
        for n, toxic in enumerate(y_true)
    ]
    docs = documents(
        spark, [*enumerate(texts[:500]), (0, texts[0]), (1, None), (None, "x")]
    )
    model = fit_toxicity_model(
        docs, labels(spark, [*enumerate(y_true), *INVALID_LABELS]), max_rows=400
    )
    assert (
        accuracy(evaluate_on_texts(spark, texts[500:], model.score), y_true[500:]) == 1
    )

    long_text = generate_text(1, 250_000)
    edge_case_df = documents(
        spark, enumerate([None, "", long_text, f"{long_text} “{INSULTS[0].upper()}”!"])
    )
    filtered_df = filter_toxic_documents(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert collect_rows(filtered_df, "doc_id") == [(0,), (1,), (2,)]


def test_toxicity_distinguishes_unseen_insult_variants_from_words_with_shared_prefix(
    spark,
):
    y_true = [int(n % 5 == 0) for n in range(500)]
    texts = [
        generate_text_with_words(n, f"{'grubnik' if toxic else 'grubby'}{n}")
        for n, toxic in enumerate(y_true)
    ]
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels(spark, enumerate(y_true[:400]))
    )
    assert (
        accuracy(evaluate_on_texts(spark, texts[400:], model.score), y_true[400:]) == 1
    )


def test_toxicity_learns_pairwise_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1800)]
    texts = [
        generate_text_with_words(n, INSULTS[a], GROUPS[b])
        for n, (a, b) in enumerate(index_pairs)
    ]
    y_true = [int(a == b) for a, b in index_pairs]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(y_true[:1500]))
    pairwise_model = fit_toxicity_model(docs, labels_df)
    linear_model = fit_toxicity_model(docs, labels_df, factors=0)
    assert (
        accuracy(
            evaluate_on_texts(spark, texts[1500:], pairwise_model.score), y_true[1500:]
        )
        > 0.97
    )
    assert (
        accuracy(
            evaluate_on_texts(spark, texts[1500:], linear_model.score), y_true[1500:]
        )
        < 0.7
    )


def test_toxicity_learns_interactions_of_rare_individually_uninformative_terms(spark):
    pairs = [(f"{INSULTS[a]} {GROUPS[b]}", int(a == b)) for a in (0, 1) for b in (0, 1)]
    common_terms = " ".join(map(str, range(2500)))
    other_examples = [(common_terms, 0)] * 50 + [(INSULTS[2], 1), ("", 0)] * 935
    examples = pairs * 20 + other_examples + pairs * 25
    texts = [f"{generate_text(n, 5)} {words}" for n, (words, _) in enumerate(examples)]
    y_true = [toxic for _, toxic in examples]
    labels_df = labels(spark, enumerate(y_true[:2000]))
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    _, rare_terms = hash_terms([words.encode() for words, _ in pairs])
    assert not np.isin(rare_terms, model.terms).any()
    assert (
        accuracy(evaluate_on_texts(spark, texts[2000:], model.score), y_true[2000:])
        > 0.97
    )


def test_toxicity_detects_insults_when_they_exceed_max_terms(spark):
    y_true = [int(n % 3 == 0) for n in range(700)]
    texts = [
        generate_text_with_words(n, f"{n % 10}{INSULTS[0]}" * toxic)
        for n, toxic in enumerate(y_true)
    ]
    docs = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(y_true[:600]))
    model = fit_toxicity_model(docs, labels_df, max_terms=4, factors=0)
    assert (
        accuracy(evaluate_on_texts(spark, texts[600:], model.score), y_true[600:]) == 1
    )


def test_toxicity_logit_sums_bias_linear_and_pairwise_terms():
    weights, *factors = np.random.default_rng(0).normal(size=(4, 5))
    model = ToxicityModel(np.arange(5), np.array([0.5]), weights, np.array(factors).T)
    pairwise_sum = sum(
        model.vectors[a] @ model.vectors[b] for a, b in combinations([0, 2, 3], 2)
    )
    expected = 0.5 + weights[[0, 2, 3]].sum() + pairwise_sum
    assert model.logits(np.array([[1.0, 0, 1, 1, 0]])) == pytest.approx([expected])


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_toxicity_predicts_non_toxic_without_informative_examples(spark, known):
    docs = documents(spark, [(doc_id, " " * doc_id) for doc_id, _ in known])
    model = fit_toxicity_model(docs, labels(spark, known))
    (score,) = set(evaluate_on_texts(spark, [None, "any text"], model.score))
    assert 0 < score < 0.5
    assert filter_toxic_documents(documents(spark, []), model).count() == 0


def test_quality_separates_held_out_prose_from_low_quality_text(spark):
    y_true = [int(n % 5 > 0) for n in range(900)]
    texts = [
        generate_text(n, 30 + n % 300) if good else generate_low_quality_text(n)
        for n, good in enumerate(y_true)
    ]
    docs = documents(spark, [*enumerate(texts[:600]), (1, texts[1]), (None, None)])
    features_df = docs.withColumn("statistics", text_statistics("text"))
    model = fit_quality_model(
        features_df, labels(spark, [*enumerate(y_true), *INVALID_LABELS])
    )
    edge_cases = [None, "", "\0", generate_text(1, 250_000)]
    scores = evaluate_on_texts(
        spark, edge_cases + texts[600:], lambda text: model.score(text_statistics(text))
    )
    assert accuracy(scores[len(edge_cases) :], y_true[600:]) > 0.98
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_quality_score_matches_regularized_gaussian_posterior(spark):
    num_features = len(QUALITY_FEATURES)
    y_true = np.arange(300) % 3 > 0
    features = np.random.default_rng(0).normal(size=(300, num_features)) * (
        1.3 - 0.3 * y_true[:, None]
    )
    features_df = make_df(
        spark, "doc_id long, statistics array<double>", enumerate(features.tolist())
    )
    model = fit_quality_model(
        features_df, labels(spark, enumerate(map(int, y_true))), 0.4, 0.2
    )

    class_covs = [np.cov(features[y_true == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([101 / 302, 201 / 302]):
        blended_cov = (
            0.6 * class_covs[label] + 0.4 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - features[y_true == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        score
        for _, score in collect_rows(
            features_df.select("doc_id", model.score("statistics"))
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize("known, expected", [([], 1 / 2), ([(1, 1)], 2 / 3)])
def test_quality_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, expected
):
    docs = documents(spark, [(doc_id, "text") for doc_id, _ in known])
    features_df = docs.withColumn("statistics", text_statistics("text"))
    model = fit_quality_model(features_df, labels(spark, known))
    scores = evaluate_on_texts(
        spark, [None, "any text"], lambda text: model.score(text_statistics(text))
    )
    assert scores == pytest.approx([expected] * 2)
