"""Gradient-boosted trees that classify candidate spans, fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hpcledger.llm.pii.candidates import (
    GENERATORS,
    features,
    get_pii_kind,
    generate_candidates,
)

# One in this many examples is held out from training to calibrate the thresholds.
HOLDOUT_MODULUS = 4

# Threshold search grid. Ties go to the first value, so the grid is sorted by distance from 0.5.
THRESHOLDS = sorted(
    (step / 20 for step in range(1, 21)), key=lambda threshold: abs(threshold - 0.5)
)

LEARNING_RATE = 0.5
L2_REGULARISATION = 1.0
MIN_SPLIT_GAIN = 1.0
SPLITS_PER_FEATURE = 32


@dataclass(frozen=True)
class SpanModel:
    """``probability`` is a SQL expression over an array named ``features``. ``thresholds`` has one value per generator.

    Both are plain values, so a model can be serialised to JSON and reused without refitting.
    """

    probability: str
    thresholds: tuple[float, ...]


def fit_span_model(
    examples: DataFrame,
    *,
    max_candidates: int = 20_000,
    trees: int = 16,
    depth: int = 6,
    miss_cost: float = 2.0,
) -> SpanModel:
    """Fit a model on rows of ``text`` and labelled PII ``spans``, each with a ``kind``, ``start`` and ``end``.

    Candidates and features are computed in Spark exactly as they are at inference time. At most ``max_candidates``
    are collected to the driver, sampled by lowest hash. A candidate is labelled positive if at least 90% of it
    overlaps a labelled span of the same kind. Each generator's threshold is calibrated to minimise cost on the
    held-out examples, where a false negative costs ``miss_cost`` times as much as a false positive.
    """
    candidate = F.col("candidate")
    sample = (
        examples.select(
            "spans",
            F.xxhash64("text").alias("lot"),
            generate_candidates(F.col("text")).alias("candidates"),
        )
        .withColumn("candidate", F.explode_outer("candidates"))
        .filter(~candidate["proven"])
        .orderBy(F.xxhash64("lot", candidate))
        .limit(max_candidates)
        .select(
            candidate["generator"],
            features(candidate).alias("features"),
            F.exists("spans", lambda span: _matches_span(candidate, span))
            .eqNullSafe(True)
            .alias("right"),
            (F.pmod("lot", F.lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
        )
        .collect()
    )
    if not sample:
        raise ValueError("The examples hold no candidate span to learn from")
    generator_ids, feature_matrix, labels, holdout_mask = map(np.array, zip(*sample))
    tree_exprs, probabilities = _fit_boosted_trees(
        feature_matrix, labels, ~holdout_mask, trees, depth
    )
    costs = np.where(
        probabilities[:, None] >= THRESHOLDS,
        ~labels[:, None],
        miss_cost * labels[:, None],
    )
    best_indices = [
        costs[holdout_mask & (generator_ids == i)].sum(axis=0).argmin()
        for i in range(len(GENERATORS))
    ]
    return SpanModel(
        f"1 / (1 + exp(-({' + '.join(tree_exprs)})))",
        tuple(THRESHOLDS[index] for index in best_indices),
    )


def _matches_span(candidate: Column, span: Column) -> Column:
    overlap = F.least(candidate["end"], span["end"]) - F.greatest(
        candidate["start"], span["start"]
    )
    return (get_pii_kind(candidate) == span["kind"]) & (
        10 * overlap >= 9 * (candidate["end"] - candidate["start"])
    )


def _fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> tuple[list[str], np.ndarray]:
    """Run Newton boosting with logistic loss. Return each tree as SQL and each row's predicted probability."""
    quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE)
    split_points = [
        np.unique(np.quantile(np.unique(values), quantiles, method="lower"))
        for values in feature_matrix.T
    ]
    splits = [
        (feature, threshold)
        for feature, values in enumerate(split_points)
        for threshold in values
    ]
    goes_left = np.column_stack(
        [feature_matrix[:, feature] <= threshold for feature, threshold in splits]
    )
    log_odds = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        remaining_depth: int,
    ) -> str:
        node_stats = np.stack([residual[rows], hessian[rows]])
        node_sums = node_stats.sum(axis=1)
        left_sums = node_stats @ goes_left[rows]
        gains = (
            _leaf_score(*left_sums)
            + _leaf_score(*(node_sums[:, None] - left_sums))
            - _leaf_score(*node_sums)
        )
        best_split = gains.round(6).argmax()
        if remaining_depth == 0 or gains[best_split] < MIN_SPLIT_GAIN:
            leaf_value = round(
                LEARNING_RATE * node_sums[0] / (node_sums[1] + L2_REGULARISATION), 4
            )
            log_odds[rows] += leaf_value
            return f"{leaf_value}D"
        subtrees = [
            grow_tree(
                rows[goes_left[rows, best_split] == is_left],
                residual,
                hessian,
                remaining_depth - 1,
            )
            for is_left in (True, False)
        ]
        return "if(features[{}] <= {}D, {}, {})".format(*splits[best_split], *subtrees)

    tree_exprs = []
    probabilities = np.full(len(labels), 0.5)
    for _ in range(n_trees):
        residual, hessian = (labels - probabilities) * train_mask, probabilities * (
            1 - probabilities
        ) * train_mask
        tree_exprs.append(
            grow_tree(np.arange(len(labels)), residual, hessian, max_depth)
        )
        probabilities = 1 / (1 + np.exp(-log_odds))
    return tree_exprs, probabilities


def _leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + L2_REGULARISATION)
