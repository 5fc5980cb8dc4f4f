"""Document quality classifier that combines text features with a site-level prior.

A text classifier estimates the probability that each document is high quality. These scores are
aggregated per host and per path within a host. Estimates for sites with few documents are shrunk
toward the parent level, by an amount derived from the between-site variance in the corpus
(hierarchical empirical Bayes, in the linear form of Jewell's credibility model). A document's prior
is the leave-one-out posterior of its path, which avoids counting its text twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import distinct, expand_groups, flatten_lists
from caretrail.llm.frames import join_results, stored, utf8, with_labels
from caretrail.llm.logistic import prior_log_odds, fit_dense
from caretrail.llm.minhash import ngram_hashes
from caretrail.llm.texts import ROW_BITS, TokenisedTexts, iter_text_chunks
from caretrail.operators.joins import lookup

_PROSE_PUNCTUATION = ".,;:'\"()-"
# Character classes whose relative frequencies are used as features.
CHARACTER_KINDS = (
    ascii_uppercase,
    digits,
    "\n",
    _PROSE_PUNCTUATION,
    "!?",
    "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION + "!?"),
)
N_FEATURES = len(CHARACTER_KINDS) + 6

# Minimum and maximum prior strength, as an equivalent number of documents.
STRENGTH_RANGE = (1.0, 1e9)
# Site priors are clipped to this range so that strong text evidence can always override them.
PRIOR_RANGE = (0.01, 0.99)

_KIND_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_KINDS)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on text features, with the log odds of its training labels."""

    weights: np.ndarray
    bias: float
    training_logit: float


@dataclass(frozen=True)
class Hyperparameters:
    """Mean corpus quality and the host and path prior strengths, measured in documents."""

    mean: float
    host_strength: float
    path_strength: float


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    ridge: float = 1.0,
) -> QualityModel:
    """Train on ``docs`` using ``labels`` (``doc_id``, ``label``): 1 is high quality, 0 is low.

    At most ``max_training_rows`` labels are sampled by id hash, and only the feature vectors, not
    the texts, are collected to the driver. Null labels and ids are ignored, null text is treated
    as empty, and rows are deduplicated. If either class is missing, all texts get the same score.
    """

    def extract_features(column: pa.Array) -> pa.Array:
        rows = [
            row
            for texts in iter_text_chunks(column)
            for row in _extract_text_features(texts)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    labelled_df = with_labels(docs.select("doc_id", "text"), labels, max_training_rows)
    features_col = F.arrow_udf(extract_features, "array<double>")(utf8()).alias(
        "features"
    )
    sample = (
        labelled_df.select("doc_id", "label", features_col)
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_lists(sample["features"])
    targets = sample["label"].to_numpy()
    weights, bias = fit_dense(features.reshape(-1, N_FEATURES), targets, ridge)
    return QualityModel(weights, bias, prior_log_odds(targets))


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Add ``quality``, the probability that a document is high quality given its text and site.

    ``host`` and ``path`` identify the site; for web pages, use ``url_host`` and ``url_section``
    from :mod:`caretrail.llm.urls`. Also adds the component scores: ``text_quality`` from the text
    alone, and the leave-one-out ``host_quality`` and ``path_quality``. Sites are aggregated
    map-side, so skew (such as one site with a third of the corpus) adds no cost.

    Null text is scored as empty. Null hosts, and null paths within a host, form their own site.
    Rows with the same id, text and site count once, even if the id is null. Existing columns with
    the same names as the added ones are overwritten. Empty input returns no rows.
    """

    def predict_logits(column: pa.Array) -> pa.Array:
        logits = [
            _extract_text_features(texts) @ model.weights + model.bias
            for texts in iter_text_chunks(column)
        ]
        return pa.array(np.concatenate([[], *logits]))

    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    join_key = F.struct(
        "doc_id", F.xxhash64("text").alias("text_hash"), site.alias("site")
    )
    logit = F.arrow_udf(predict_logits, "double")(utf8())
    text_scores_df = stored(
        docs.select(join_key.alias("identity"), logit.alias("logit"))
        .dropDuplicates(["identity"])
        .select("*", "identity.site.*", _sigmoid(F.col("logit")).alias("text_quality"))
    )
    min_prior, max_prior = map(F.lit, PRIOR_RANGE)
    prior = F.least(F.greatest("path_quality", min_prior), max_prior)
    posterior_logit = F.col("logit") - model.training_logit + F.log(prior / (1 - prior))
    scores_df = site_posteriors(text_scores_df).select(
        "identity",
        "text_quality",
        "host_quality",
        "path_quality",
        _sigmoid(posterior_logit).alias("quality"),
    )
    # ``quality`` temporarily holds the join key, so text is shuffled only if used downstream.
    return join_results(
        docs.withColumn("quality", join_key), scores_df, identity=F.col("quality")
    )


def site_posteriors(text_scores_df: DataFrame) -> DataFrame:
    """Add leave-one-out site posteriors to rows of ``host``, ``path`` and ``text_quality``."""
    text_quality = F.col("text_quality")
    path_stats_df = stored(
        text_scores_df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(text_quality).alias("good"),
            F.sum(text_quality * text_quality).alias("squares"),
        )
    )
    params = estimate_hyperparameters(path_stats_df)
    n, quality_sum = F.col("n"), F.col("good")

    def host_contribution(value: Column, n_docs: Column) -> Column:
        """Downweight a path so it contributes at most ``path_strength`` documents to its host."""
        return value * params.path_strength / (n_docs + params.path_strength)

    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum(host_contribution(n, n)).alias("host_n"),
        F.sum(host_contribution(quality_sum, n)).alias("host_good"),
    )
    site_stats_df = lookup(path_stats_df, host_stats_df, ["host"], nulls_match=True)
    host_n = F.col("host_n") - host_contribution(n, n) + host_contribution(n - 1, n - 1)
    host_sum = (
        F.col("host_good")
        - host_contribution(quality_sum, n)
        + host_contribution(quality_sum - text_quality, n - 1)
    )
    host_quality = _smoothed_mean(
        host_sum, host_n, F.lit(params.mean), params.host_strength
    )
    return lookup(
        text_scores_df, site_stats_df, ["host", "path"], nulls_match=True
    ).select(
        *text_scores_df.columns,
        host_quality.alias("host_quality"),
        _smoothed_mean(
            quality_sum - text_quality, n - 1, host_quality, params.path_strength
        ).alias("path_quality"),
    )


def estimate_hyperparameters(path_stats_df: DataFrame) -> Hyperparameters:
    """Estimate the mean and prior strengths by the method of moments (nested ANOVA).

    ``path_stats_df`` has each path's ``host``, document count ``n``, and the sum (``good``) and
    sum of squares (``squares``) of its quality scores. A level's prior strength is the
    document-level variance divided by that level's variance.
    """
    n, quality_sum = F.col("n"), F.col("good")
    path_terms = {
        "n": n,
        "good": quality_sum,
        "squares": F.col("squares"),
        "n_paths": F.lit(1),
        "path_fit": quality_sum * quality_sum / n,
        "path_sizes": n * n,
    }
    host_terms = {
        **{name: F.col(name) for name in path_terms},
        "n_hosts": F.lit(1),
        "host_fit": quality_sum * quality_sum / n,
        "host_sizes": n * n,
        "nested_sizes": F.col("path_sizes") / n,
    }
    host_stats_df = path_stats_df.groupBy("host").agg(
        *(F.sum(term).alias(name) for name, term in path_terms.items())
    )
    sums = host_stats_df.agg(
        *(F.sum(term).alias(name) for name, term in host_terms.items())
    ).first()
    if sums.n is None:
        return Hyperparameters(0.5, STRENGTH_RANGE[1], STRENGTH_RANGE[1])

    mean = sums.good / sums.n
    doc_var = _variance(
        sums.squares - sums.path_fit + mean * (1 - mean), sums.n - sums.n_paths + 1
    )
    path_var = _variance(
        sums.path_fit - sums.host_fit - (sums.n_paths - sums.n_hosts) * doc_var,
        sums.n - sums.nested_sizes,
    )
    within_host_correction = (sums.n_hosts - 1) * doc_var
    within_host_correction += (sums.nested_sizes - sums.path_sizes / sums.n) * path_var
    host_var = _variance(
        sums.host_fit - sums.good * mean - within_host_correction,
        sums.n - sums.host_sizes / sums.n,
    )
    strengths = (
        doc_var / level_var if level_var else np.inf
        for level_var in (host_var, path_var)
    )
    return Hyperparameters(mean, *np.clip(list(strengths), *STRENGTH_RANGE).tolist())


def _variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_of_squares, 0) / degrees_of_freedom
        if degrees_of_freedom > 1e-9
        else 0.0
    )


def _smoothed_mean(
    quality_sum: Column, n: Column, prior: Column, strength: float
) -> Column:
    return (quality_sum + strength * prior) / (n + strength)


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(0.5 * logit)


def _extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute ``N_FEATURES`` language-independent features per text, without a vocabulary.

    Ratios are smoothed so that very short texts are not outliers, then square-root transformed
    to increase sensitivity to small amounts of noise.
    """
    class_ids_by_text = (text.translate(_KIND_OF_BYTE) for text in texts)
    char_counts = np.array(
        [
            list(map(class_ids.count, range(len(CHARACTER_KINDS))))
            for class_ids in class_ids_by_text
        ]
    )
    n_bytes = np.array([len(text) for text in texts])

    words = TokenisedTexts(texts)
    hashes, (text_indices, positions) = words.hashes(), expand_groups(words.counts)
    repeats_previous = (hashes == np.roll(hashes, 1)) & (positions > 0)
    word_metrics = (
        np.minimum(words.lengths, 30),
        words.lengths <= 3,
        words.lengths > 12,
        repeats_previous,
    )
    metric_sums = [
        np.bincount(text_indices, metric, len(texts)) for metric in word_metrics
    ]
    trigrams, n_trigrams = ngram_hashes(hashes, words.counts, 3)
    trigram_keys = distinct(
        trigrams.view(np.int64) << ROW_BITS | expand_groups(n_trigrams)[0]
    )
    n_duplicate_trigrams = n_trigrams - np.bincount(
        trigram_keys % (1 << ROW_BITS), minlength=len(texts)
    )

    ratios = [
        *char_counts.T / (n_bytes + 100),
        *np.array([*metric_sums, n_duplicate_trigrams]) / (words.counts + 20),
    ]
    return np.column_stack([*np.sqrt(ratios), np.log1p(words.counts)])
