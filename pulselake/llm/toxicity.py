"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

A text's score is the sum of the weights of its words and stems. All grades share those weights and differ only in
their threshold: P(grade >= k) = sigmoid(score - threshold[k]). Weights are non-negative and scores are not normalised
by length, so adding benign text cannot dilute toxic content.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.adam import Adam, sigmoid
from pulselake.llm.frames import bind_once, words
from pulselake.session import materialize_as_parquet

_STEM_LENGTHS, _STEM_MARK = (4, 7), "*"
# A selected feature must be at least this many times as frequent in toxic texts as in clean ones, and pass a G-test.
_MIN_RATE_RATIO = 8
_MIN_G_STATISTIC = 15.0
# A word is abusive if at least this fraction of the texts containing it are toxic.
_ABUSIVE_SHARE = 0.5
_RIDGE_PENALTY = 0.3
_STEPS = 800
_RATE = 0.3
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    # In ascending order. The first threshold separates grade 0 (clean) from grade 1.
    thresholds: tuple[float, ...]


def word_features(text_words: Column) -> Column:
    """Return a text's distinct words, their stems (`stem*`), and the stems shared by multiple words (`stem**`).

    Stems let the model generalise to unseen word forms and distinguish an isolated word from a repeated pattern.
    """

    def extract_stems(distinct_words: Column, length: int) -> Column:
        eligible_words = F.filter(distinct_words, lambda word: F.length(word) >= length)
        return F.transform(
            eligible_words,
            lambda word: F.concat(F.substring(word, 1, length), F.lit(_STEM_MARK)),
        )

    def mark_repeated_stems(sorted_stems: Column) -> Column:
        def mark_if_repeated(stem: Column, index: Column) -> Column:
            return F.when(
                stem == F.get(sorted_stems, index - 1),
                F.concat(stem, F.lit(_STEM_MARK)),
            ).otherwise(stem)

        return F.array_distinct(F.transform(sorted_stems, mark_if_repeated))

    def append_stems(distinct_words: Column) -> Column:
        sorted_stems = F.sort_array(
            F.concat(
                *(extract_stems(distinct_words, length) for length in _STEM_LENGTHS)
            )
        )
        return F.concat(distinct_words, bind_once(sorted_stems, mark_repeated_stems))

    return bind_once(F.array_distinct(text_words), append_stems)


def fit_severity(
    docs_df: DataFrame,
    grades_df: DataFrame,
    *,
    escalate_at: Sequence[int] = (),
    max_examples: int = 50_000,
    max_features: int = 1000,
) -> SeverityModel:
    """Fit a severity model on `docs_df` (doc_id, text) and `grades_df` (doc_id, grade), where grade 0 is clean.

    Use `escalate_at` to refine binary labels: a toxic text moves up one grade for each of these thresholds that its
    count of distinct abusive words reaches.

    Training samples the `max_examples` labelled ids with the smallest hashes. Spark counts their features and selects
    the `max_features` most significant. Only each example's selected features are collected to the driver.

    Null grades and null ids are ignored. Duplicate ids and texts count once, with their highest grade. Unless there are
    both clean and toxic examples, the model classifies every text as clean.
    """
    sample_df = (
        grades_df.select("doc_id", F.col("grade").cast("int"))
        .filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs_df.select("doc_id"), "doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    features = word_features(words("text"))
    features_df = labelled_df.select(
        "doc_id", "grade", F.xxhash64("text").alias("hash"), features.alias("has")
    )
    examples_df = _deduplicate_examples(
        materialize_as_parquet(
            features_df.withColumn("row", F.monotonically_increasing_id())
        )
    )
    toxic_count, clean_count = examples_df.agg(
        F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)
    ).first()
    toxic_rates = (
        _select_features(examples_df, toxic_count, clean_count, max_features)
        if toxic_count and clean_count
        else {}
    )
    if not toxic_rates:
        return SeverityModel({}, (math.inf,))

    vocabulary = sorted(toxic_rates)
    active_features = F.sort_array(
        F.filter("has", lambda feature: feature.isin(vocabulary))
    )
    pattern_counts = (
        examples_df.groupBy(active_features.alias("held"), "grade")
        .count()
        .orderBy("held", "grade")
        .toArrow()
    )
    row_indices = pc.list_parent_indices(pattern_counts["held"]).to_numpy()
    col_indices = np.searchsorted(
        np.array(vocabulary, object), pc.list_flatten(pattern_counts["held"]).to_numpy()
    )
    grades = pattern_counts["grade"].to_numpy()

    is_abusive = np.array(
        [
            toxic_rates[word] >= _ABUSIVE_SHARE and not word.endswith(_STEM_MARK)
            for word in vocabulary
        ]
    )
    abusive_word_counts = np.bincount(row_indices, is_abusive[col_indices], len(grades))
    grades = grades + (grades > 0) * np.searchsorted(
        sorted(escalate_at), abusive_word_counts, side="right"
    )

    weights, thresholds = _fit_cumulative_link(
        row_indices, col_indices, grades, pattern_counts["count"].to_numpy()
    )
    positive_weights = {
        feature: float(weight)
        for feature, weight in zip(vocabulary, weights)
        if weight > 0
    }
    return SeverityModel(positive_weights, tuple(thresholds.tolist()))


def score_severity(docs_df: DataFrame, model: SeverityModel) -> DataFrame:
    """Add toxicity_score, toxic_probability, expected_severity, grade (the median) and is_toxic to `docs_df`.

    Each row is scored on its full `text`, without a shuffle. A null or empty text scores 0. A score exactly at a
    threshold gets the higher grade. All rows are preserved regardless of id, including duplicates, and empty input
    produces empty output. Existing columns with these names are overwritten.
    """
    score = F.col("toxicity_score")
    exceedance_probs = [
        1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds
    ]
    return docs_df.withColumn(
        "toxicity_score", _compute_linear_score("text", model)
    ).withColumns(
        {
            "toxic_probability": exceedance_probs[0],
            "expected_severity": sum(exceedance_probs),
            "grade": sum(
                (score >= threshold).cast("int") for threshold in model.thresholds
            ),
            "is_toxic": score >= model.thresholds[0],
        }
    )


def drop_toxic(docs_df: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that `score_severity` flags as toxic, leaving the rest unchanged."""
    return (
        score_severity(docs_df.select(F.struct("*").alias("row"), "text"), model)
        .filter("NOT is_toxic")
        .select("row.*")
    )


def _compute_linear_score(text_col: str, model: SeverityModel) -> Column:
    if not model.weights:
        return F.lit(0.0)
    weight_map = F.map_from_arrays(
        F.lit(list(model.weights)), F.lit(list(model.weights.values()))
    )
    # A word shares its prefix with all of its features, so only the few words matching a model prefix need stemming.
    prefix_length = min(_STEM_LENGTHS)
    prefixes = sorted(
        {feature.rstrip(_STEM_MARK)[:prefix_length] for feature in model.weights}
    )
    candidate_words = F.filter(
        words(text_col), lambda word: F.substring(word, 1, prefix_length).isin(prefixes)
    )
    active_features = F.filter(
        word_features(candidate_words), lambda feature: feature.isin(*model.weights)
    )
    return F.aggregate(
        active_features, F.lit(0.0), lambda acc, feature: acc + weight_map[feature]
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per id and per text. Only the keys are aggregated, which avoids shuffling the features."""
    per_id_df = examples_df.groupBy("doc_id").agg(
        F.min(F.struct("hash", "grade", "doc_id", "row")).alias("pick")
    )
    per_text_df = per_id_df.groupBy("pick.hash").agg(F.max("pick")["row"].alias("row"))
    return examples_df.join(
        F.broadcast(materialize_as_parquet(per_text_df)), "row", "left_semi"
    )


def _select_features(
    examples_df: DataFrame, toxic_count: int, clean_count: int, limit: int
) -> dict[str, float]:
    """Return the features most associated with toxicity, each mapped to the fraction of its examples that are toxic."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def compute_g_term(observed: Column, class_count: int) -> Column:
        expected = (toxic + clean) * (class_count / (toxic_count + clean_count))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    top_features_df = (
        examples_df.select(F.explode("has").alias("feature"), "grade")
        .groupBy("feature")
        .agg(
            F.count_if(F.col("grade") > 0).alias("toxic"),
            F.count_if(F.col("grade") == 0).alias("clean"),
        )
        .filter(toxic / toxic_count >= _MIN_RATE_RATIO * clean / clean_count)
        .withColumn(
            "g", compute_g_term(toxic, toxic_count) + compute_g_term(clean, clean_count)
        )
        .filter(F.col("g") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("g"), "feature")
        .limit(limit)
    )
    return dict(top_features_df.select("feature", toxic / (toxic + clean)).collect())


def _fit_cumulative_link(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by minimising the penalised negative log-likelihood.

    `row_indices` and `col_indices` locate the nonzero entries of the sparse binary feature matrix.
    """
    grade_count = grades.max() + 1
    weights = np.zeros(col_indices.max() + 1)
    thresholds = np.arange(1.0, grade_count)
    weight_optimizer = Adam(weights, _RATE, _STEPS)
    threshold_optimizer = Adam(thresholds, _RATE, _STEPS)
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    for _ in range(_STEPS):
        scores = np.bincount(row_indices, weights[col_indices], len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # P(grade) factors as p_at_least * (1 - p_above) * (1 - exp(-width)), so its logarithm has simple gradients.
        p_at_least = sigmoid(scores - bounds[grades])
        p_above = sigmoid(scores - bounds[grades + 1])
        width_grad = (1 / np.expm1(np.diff(bounds)))[grades]
        lower_bound_grad = np.bincount(
            grades, sample_weights * (1 - p_at_least + width_grad), grade_count
        )
        neg_upper_bound_grad = np.bincount(
            grades, sample_weights * (p_above + width_grad), grade_count
        )
        weight_optimizer.step(
            np.bincount(
                col_indices, (sample_weights * (p_at_least + p_above - 1))[row_indices]
            )
            + _RIDGE_PENALTY * weights
        )
        threshold_optimizer.step(lower_bound_grad[1:] - neg_upper_bound_grad[:-1])
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
