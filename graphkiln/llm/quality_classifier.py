"""Quality classifier that combines each text's score with a site-level prior, using hierarchical empirical Bayes.

A logistic regression model scores every text. Scores are aggregated by path and by host, and each level's mean is
shrunk towards its parent: paths towards their host, hosts towards the corpus. The shrinkage strength is estimated from
the corpus, based on how far the variance between sites exceeds sampling noise. A site with few documents therefore has
little influence, and if sites do not differ at all, the result depends only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col, let
from graphkiln.llm.quality_rules import text_counts
from graphkiln.llm.tables import bounded_sample, text_or_empty
from graphkiln.operators.skew import skew_aware_join
from graphkiln.storage import Workspace

# The model's features are the log word count and the square roots of these ratios.
_FEATURE_RATIOS = (
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_lines", "n_words"),
    ("dup_line_chars", "line_chars"),
)
_MAX_NEWTON_STEPS = 100
_MAX_LOG_ODDS = 12.0
# Bounds on prior strength, as a pseudo-count of documents. The upper bound represents no variance between sites.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e15


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on text features. ``base_rate`` is the fraction of positive labels in the training data."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    def log_odds(self, text: Column) -> Column:
        """Return the log odds that a text is high quality. The text must not be null."""
        terms = F.zip_with(
            _extract_features(text),
            F.lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        total = F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        return F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(total, F.lit(_MAX_LOG_ODDS)))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 50_000,
    ridge: float = 1.0,
) -> QualityModel:
    """Fit the text model on at most ``max_rows`` labelled documents, sampled by a hash of their key.

    ``labels`` has the ``key`` and ``label`` columns, where 1 or true marks a high-quality text. Rows with a null in
    either column are ignored, and multiple labels for a key are averaged. Documents are deduplicated by key. With no
    labels, the model scores every text 0.5.
    """
    key_hash = F.when(
        quoted_col(key).isNotNull(), F.xxhash64(quoted_col(key).cast("string"))
    ).alias("key")
    binary_labels = labels.select(
        key_hash, (quoted_col(label).cast("double") > 0).cast("double").alias("good")
    ).dropna()
    sampled_labels = bounded_sample(
        binary_labels.groupBy("key").agg(F.avg("good").alias("good")),
        F.col("key"),
        max_rows,
    )
    labelled = docs.select(key_hash, text_or_empty(text).alias("text")).join(
        F.broadcast(sampled_labels), "key"
    )
    featurized = labelled.select(
        "key", "good", _extract_features(F.col("text")).alias("features")
    )
    sample = (
        featurized.groupBy("key", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("key")
    )
    if not len(sample):
        return QualityModel((0.0,) * (len(_FEATURE_RATIOS) + 1), 0.0, 0.5)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    return _fit_logistic_regression(features, sample["good"].to_numpy(), ridge)


def extract_site_columns(url: Column) -> dict[str, Column]:
    """Extract a URL's ``host`` and the first directory of its ``path``, for use with ``withColumns``."""
    pattern = "://([^/?#]*)(?:/([^/?#]*)/)?"
    return {
        "host": F.lower(F.regexp_extract(url, pattern, 1)),
        "path": F.regexp_extract(url, pattern, 2),
    }


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    work: Workspace,
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``key, host, path, text_score, host_quality, path_quality, quality, kept`` for each row.

    ``text_score`` is the model's probability that the text is high quality, and ``host_quality`` and ``path_quality``
    are the posterior means for its site. ``quality`` combines the text's evidence with a leave-one-out prior from the
    site's *other* documents, to avoid double counting. A document is kept if ``quality`` is at least ``threshold``.

    Texts are read once, in full, and never shuffled. Null or blank texts get the lowest score. A null host or path is
    treated as its own site, and null keys pass through. Duplicate rows are each counted and get identical results.
    Empty input gives empty output. Other columns are not read, regardless of their names.
    """
    text_col = text_or_empty(text)
    site = F.struct(
        F.struct(quoted_col(host).alias("name")).alias("host"),
        quoted_col(path).alias("path"),
    )
    log_odds = F.when(text_col.rlike(r"\S"), model.log_odds(text_col)).otherwise(
        -_MAX_LOG_ODDS
    )
    scored = work.save(
        docs.select(
            quoted_col(key).alias("key"), site.alias("site"), log_odds.alias("log_odds")
        )
    )
    scored = scored.withColumn("score", _logistic(F.col("log_odds")))
    site_posteriors, prior_strength = _compute_site_posteriors(scored, work)

    leave_one_out_prior = _smoothed_mean(
        F.col("total") - F.col("score"),
        F.col("n") - 1,
        F.col("expected"),
        prior_strength,
    )
    quality = _logistic(
        _logit(leave_one_out_prior) + F.col("log_odds") - _logit(F.lit(model.base_rate))
    )
    return skew_aware_join(
        scored, site_posteriors, ["site"], spread_by=["key", "log_odds"]
    ).select(
        F.col("key").alias(key),
        F.col("site.host.name").alias("host"),
        F.col("site.path").alias("path"),
        F.col("score").alias("text_score"),
        "host_quality",
        _smoothed_mean(
            F.col("total"), F.col("n"), F.col("expected"), prior_strength
        ).alias("path_quality"),
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )


def _compute_site_posteriors(
    scored: DataFrame, work: Workspace
) -> tuple[DataFrame, float]:
    """Return per-path ``n``, ``total``, ``host_quality`` and ``expected``, along with the path-level prior strength.

    ``expected`` is the path's prior mean, estimated from the host's other paths. Scores are summed as decimals so that
    the sums do not depend on task completion order.
    """
    score = F.col("score")
    score_sum, sum_of_squares = (
        F.sum(value.cast("decimal(20,12)")) for value in (score, score * score)
    )
    site_stats = scored.groupBy("site").agg(
        F.count("*").alias("n"),
        score_sum.alias("total"),
        sum_of_squares.alias("squares"),
    )
    path_stats = work.save(site_stats.withColumn("host", F.col("site.host")))
    host_stats = path_stats.groupBy("host").agg(
        *[F.sum(name).cast("double").alias(name) for name in ("n", "total", "squares")]
    )
    path_stats = path_stats.withColumns(
        {name: F.col(name).cast("double") for name in ("n", "total", "squares")}
    )

    doc_count, grand_total = host_stats.agg(F.sum("n"), F.sum("total")).first()
    global_mean = grand_total / doc_count if doc_count else 0.5
    host_strength = _estimate_prior_strength(
        host_stats.withColumns(
            {"parent_n": F.lit(doc_count or 1), "parent_mean": F.lit(global_mean)}
        )
    )
    parent_stats = host_stats.select(
        "host", F.col("n").alias("parent_n"), F.col("total").alias("parent_total")
    )
    joined_stats = work.save(
        skew_aware_join(path_stats, parent_stats, ["host"], spread_by=["site"])
    )
    path_strength = _estimate_prior_strength(
        joined_stats.withColumn(
            "parent_mean", F.col("parent_total") / F.col("parent_n")
        )
    )

    sibling_total = F.col("parent_total") - F.col("total")
    sibling_n = F.col("parent_n") - F.col("n")
    posteriors = joined_stats.select(
        "site",
        "n",
        "total",
        _smoothed_mean(
            F.col("parent_total"), F.col("parent_n"), F.lit(global_mean), host_strength
        ).alias("host_quality"),
        _smoothed_mean(
            sibling_total, sibling_n, F.lit(global_mean), host_strength
        ).alias("expected"),
    )
    return posteriors, path_strength


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the parent mean's pseudo-count: within-group variance divided by the variance of the true group means.

    Both variances are method-of-moments estimates from a one-way ANOVA with unequal group sizes.
    """
    n, total = F.col("n"), F.col("total")
    ss_between, dof_between, effective_size, ss_within, dof_within = group_stats.agg(
        F.sum(n * F.pow(total / n - F.col("parent_mean"), 2)),
        F.sum(1 - n / F.col("parent_n")),
        F.sum(n - n * n / F.col("parent_n")),
        F.sum(F.col("squares") - total * total / n),
        F.sum(n - 1),
    ).first()
    if not dof_within or not effective_size:
        return _MOST_STRENGTH
    var_within = max(ss_within, 0.0) / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, _LEAST_STRENGTH), _MOST_STRENGTH)
        if var_between > 1e-12
        else _MOST_STRENGTH
    )


def _extract_features(text: Column) -> Column:
    def build_feature_vector(counts: Column) -> Column:
        ratios = [
            F.sqrt(counts[numerator] / F.greatest(counts[denominator], F.lit(1)))
            for numerator, denominator in _FEATURE_RATIOS
        ]
        return F.array(F.log1p(counts.n_words), *ratios)

    return let(
        text_counts(text, [name for ratio in _FEATURE_RATIOS for name in ratio]),
        build_feature_vector,
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> QualityModel:
    """Fit L2-regularized logistic regression on standardized features, using Newton's method with a capped step size."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * coefs)
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[1:] / scale
    base_rate = (math.fsum(labels) + 1) / (len(labels) + 2)
    return QualityModel(
        tuple(weights.tolist()), float(coefs[0] - weights @ mean), base_rate
    )


def _smoothed_mean(
    total: Column, count: Column, prior: Column, strength: float
) -> Column:
    return (total + strength * prior) / (count + strength)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.greatest(F.lit(1e-6), F.least(probability, F.lit(1 - 1e-6)))
    return F.log(clipped / (1 - clipped))
