"""A toxicity classifier regularised against identity-term bias.

Abusive texts often name a group, so a plain classifier learns that the name itself is toxic and
flags neutral mentions. To counter this, every labelled sentence with an identity term is paired
with copies that name other groups, and their squared logit difference is added to the loss
(counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on word and word-prefix counts. Its weights are non-negative,
so no word counts as evidence that a text is clean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import (
    distinct,
    expand_groups,
    flatten_lists,
    to_list_array,
    mix64,
    find_in_sorted,
    find_runs,
)
from caretrail.llm.frames import stored, utf8, with_labels
from caretrail.llm.logistic import (
    SparseColumn,
    fit_non_negative,
    sigmoid,
    to_sparse_columns,
)
from caretrail.llm.texts import (
    ROW_BITS,
    TokenisedTexts,
    iter_chunks,
    split_words,
    iter_text_chunks,
)

# Neutral names for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("gay", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

# Prefix lengths in bytes. Prefix features let the inflected forms of a word share weights.
STEM_BYTES = (5, 7)
# Counts are divided by sqrt(word count + DAMPING_WORDS), so that a short passage is still
# detectable in a long text and a single word does not dominate a very short one.
DAMPING_WORDS = 50
# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 3

_ROW_MASK = np.uint64((1 << ROW_BITS) - 1)
# Sentinel term added to every text, so that counting terms also counts the texts.
_ALL_TEXTS_TERM = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and the bias (log odds of a text with no known terms)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = _extract_features(texts, self.terms)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = 10.0,
    lasso: float = 0.003,
    max_training_rows: int = 100_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Train on the texts in ``docs`` labelled 1 or 0 by ``labels`` (``doc_id``, ``label``).

    At most ``max_training_rows`` labels are used, sampled by a hash of the id. Term counts and
    counterfactuals are aggregated on the executors; only the sample's counts of the ``max_terms``
    most informative terms are collected. ``counterfactual_weight`` scales the penalty on a
    sentence's mean squared logit difference; 0 disables it. Identity terms must be single words.

    Null labels and ids are ignored, null text is treated as empty, and duplicate rows are fitted
    once. Unless both classes are present, every text scores the smoothed toxic rate, or 0.5.
    """
    texts = docs.select("doc_id", utf8().alias("text"))
    examples = with_labels(texts, labels, max_training_rows)
    ranked_terms = _select_top_terms(examples, max_terms)
    terms = np.sort(ranked_terms)
    features, targets = _build_design_matrix(examples, terms)
    penalty = counterfactual_penalty(
        examples, terms, identity_terms, counterfactual_weight
    )

    # Fit the most informative terms first, so they gain weight before terms that merely co-occur.
    order = np.searchsorted(terms, ranked_terms)
    features, penalty = (
        [matrix[column] for column in order] for matrix in (features, penalty)
    )
    weights = np.zeros(len(terms))
    weights[order], bias = fit_non_negative(
        features, targets, lasso, _reindex_penalty(penalty, order)
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``toxicity`` score between 0 and 1, without a shuffle.

    Only the text is read, so duplicate rows and rows without an id are scored as usual. Null and
    empty texts get the model's minimum score. An existing ``toxicity`` column is overwritten, and
    an empty input returns no rows.
    """

    def score(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *map(model.scores, iter_text_chunks(column))])
        )

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(utf8()))


def counterfactual_penalty(
    examples: DataFrame,
    terms: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
    weight: float,
) -> list[SparseColumn]:
    """Build the matrix P such that ``w' P w / 2`` is the examples' total counterfactual penalty.

    Each identity term in a sentence is swapped with every other term in its group, and the
    sentence's penalty is ``weight`` times its mean squared logit difference. Features are additive
    over words, so a swap changes them by a multiple of the difference between the two terms. Only
    those multipliers are summed on the executors, so swapped sentences are never materialised.
    """
    groups = ({term.encode().lower() for term in group} for group in identity_terms)
    swaps = [swap for group in groups for swap in permutations(sorted(group), 2)]
    compute_weights = partial(_swap_weights, n_swaps=Counter(term for term, _ in swaps))
    sums = (
        examples.mapInArrow(compute_weights, "term binary, multiple double")
        .groupBy("term")
        .sum()
    )
    multipliers = Counter(
        {bytes(term): multiplier for term, multiplier in sums.collect()}
    )

    entries: Counter[tuple[int, int]] = Counter()
    for term, replacement in swaps:
        is_replacement, columns, values = _extract_features([term, replacement], terms)
        delta = np.bincount(columns, np.where(is_replacement, values, -values))
        for row, column in product(np.flatnonzero(delta), repeat=2):
            entries[row, column] += (
                2 * weight * multipliers[term] * delta[row] * delta[column]
            )
    rows, columns = np.array(list(entries), np.int64).reshape(-1, 2).T
    return to_sparse_columns(
        rows, columns, np.array(list(entries.values()), float), len(terms)
    )


def _reindex_penalty(
    penalty: list[SparseColumn], order: np.ndarray
) -> list[SparseColumn]:
    inverse_order = np.argsort(order)
    return [SparseColumn(inverse_order[rows], values) for rows, values in penalty]


def _extract_terms(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash (low ``ROW_BITS`` bits cleared) of every word and prefix."""
    word_rows, _ = expand_groups(words.counts)
    rows, hashes = [word_rows], [words.hashes()]
    for n_bytes in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= n_bytes)
        rows.append(word_rows[long_words])
        hashes.append(mix64(~words.heads(n_bytes)[long_words]))
    return np.concatenate(rows), np.concatenate(hashes) & ~_ROW_MASK


def _extract_features(
    texts: Sequence[bytes], terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, column and value of each non-zero feature of the texts, sorted by row."""
    words = TokenisedTexts(texts)
    rows, hashes = _extract_terms(words)
    # Nearly all words are out of vocabulary; a high-bit lookup rejects them faster than a search.
    shift = np.uint64(48)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[terms >> shift] = True
    candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
    columns = find_in_sorted(terms, hashes[candidates])
    entries = np.sort((rows[candidates] << 32 | columns)[columns >= 0])
    run_starts, counts = find_runs(entries)
    rows, columns = np.divmod(entries[run_starts], 1 << 32)
    return rows, columns, counts / np.sqrt(words.counts[rows] + DAMPING_WORDS)


def _select_top_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return hashes of the terms most over-represented in toxic texts, most informative first."""
    counts = stored(
        examples.mapInArrow(_count_terms, "term long, n_toxic long, n_texts long")
        .groupBy("term")
        .agg(F.sum("n_toxic").alias("toxic"), F.sum("n_texts").alias("texts"))
        .filter(F.col("toxic") >= 2)
    )
    totals = counts.filter(F.col("term") == _ALL_TEXTS_TERM).first()
    if totals is None or totals.toxic == totals.texts:
        return np.zeros(0, np.uint64)
    toxic_rate = totals.toxic / totals.texts
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    log_likelihood_ratio = sum(
        F.coalesce(
            observed * F.log(observed / (F.col("texts") * expected_rate)), F.lit(0)
        )
        for observed, expected_rate in (
            (n_toxic, toxic_rate),
            (n_clean, 1 - toxic_rate),
        )
    )
    candidates = counts.filter(
        n_toxic / toxic_rate >= MIN_LIFT * n_clean / (1 - toxic_rate)
    )
    top_terms = candidates.orderBy(log_likelihood_ratio.desc(), "term").limit(max_terms)
    return top_terms.toArrow()["term"].to_numpy().astype(np.uint64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_chunks(batches):
        rows, hashes = _extract_terms(TokenisedTexts(texts))
        sentinels = _ALL_TEXTS_TERM + np.arange(len(texts), dtype=np.uint64)
        entries = distinct(np.concatenate([sentinels, hashes | rows.astype(np.uint64)]))
        terms = (entries & ~_ROW_MASK).view(np.int64)
        run_starts, n_texts = find_runs(terms)
        is_toxic = chunk["label"].to_numpy().astype(np.int64)[entries & _ROW_MASK]
        n_toxic = np.add.reduceat(is_toxic, run_starts)
        yield pa.record_batch(
            {"term": terms[run_starts], "n_toxic": n_toxic, "n_texts": n_texts}
        )


def _build_design_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[list[SparseColumn], np.ndarray]:
    """Collect the examples' features, as one sparse column per term, and their labels."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches):
            rows, columns, values = _extract_features(texts, terms)
            sizes = np.bincount(rows, minlength=len(texts))
            yield (
                chunk.select(["doc_id", "label"])
                .append_column(
                    "columns", to_list_array(columns.astype(np.int32), sizes)
                )
                .append_column("values", to_list_array(values, sizes))
            )

    typed_examples = examples.withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = "doc_id long, label int, columns array<int>, values array<double>"
    sample = (
        typed_examples.mapInArrow(vectorise, schema)
        .distinct()
        .toArrow()
        .sort_by("doc_id")
    )
    rows, _ = expand_groups(
        np.asarray(sample["columns"].combine_chunks().value_lengths())
    )
    entries = rows, flatten_lists(sample["columns"]), flatten_lists(sample["values"])
    return to_sparse_columns(*entries, len(terms)), sample["label"].to_numpy()


def _swap_weights(
    batches: Iterator[pa.RecordBatch], n_swaps: Counter[bytes]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-swap weight of each identity term, relative to a text of only that word."""
    sums: Counter[bytes] = Counter()
    for _, texts in iter_chunks(batches):
        matching_texts = (
            text for text in texts if not n_swaps.keys().isdisjoint(split_words(text))
        )
        for words in map(
            split_words, re.split(rb"[.!?\n]+", b"\n".join(matching_texts))
        ):
            term_counts = Counter(word for word in words if word in n_swaps)
            n_variants = sum(n_swaps[term] for term in term_counts)
            length_factor = (1 + DAMPING_WORDS) / (len(words) + DAMPING_WORDS)
            sums.update(
                {
                    term: count**2 * length_factor / n_variants
                    for term, count in term_counts.items()
                }
            )
    if sums:
        yield pa.record_batch({"term": list(sums), "multiple": list(sums.values())})
