"""Probabilistic matching of records that deterministic linkage misses.

Candidate pairs come from blocking keys: field combinations specific enough that records sharing one
are almost always the same person. Each key tolerates a different kind of data error. Records that
no comparison can distinguish are collapsed into one profile, and all profiles that share a key are
compared, with no cap on block size. Pairs are partially aggregated in the tasks that score them, so
the full set is never shuffled or stored.

Pairs are scored with the Fellegi-Sunter (1969) model. Each comparison adds log2(m / u), where m is
the probability of its outcome for a match and u for a non-match. For exact agreement, u is the
frequency of the value, so a 1 January birthday or a placeholder card number carries little weight.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.columns import all_of, any_of, case_when, alias_columns
from caretrail.functions.dates import days_between
from caretrail.operators.components import link_to_smallest
from caretrail.operators.joins import append, lookup
from caretrail.operators.products import full_join_as_structs
from caretrail.scratch import materialize
from caretrail.sinks.output import Output
from caretrail.sources.snapshot import Snapshot
from caretrail.sources.tables import PATIENT_KEY

# Assumed fraction of records that belong to a person with more than one record.
DUPLICATE_RATE = 0.1

# Partial birth dates that each tolerate one error: wrong day, month or year, or day/month swap.
_PARTIAL_BIRTH_DATE_COLUMNS = [
    "birth_but_day",
    "birth_but_month",
    "birth_but_year",
    "birth_unordered",
]

BLOCKING_KEYS = [
    *(["nid", column] for column in _PARTIAL_BIRTH_DATE_COLUMNS),
    ["nid", "hdd"],
    ["nid", "sexo", "provincia"],
    ["nid", "datadiagnostico"],
    ["nid", "datainiciotarv"],
    ["datanasc", "datadiagnostico"],
    ["datanasc", "datainiciotarv"],
    *(
        [column, "sexo", "datainiciotarv", "hdd"]
        for column in _PARTIAL_BIRTH_DATE_COLUMNS
    ),
    *(
        [column, "sexo", "datainiciotarv", "datadiagnostico"]
        for column in _PARTIAL_BIRTH_DATE_COLUMNS
    ),
]

# Agreement on these fields is weighted by the frequency of the shared value.
_FREQUENCY_FIELDS = ["nid", "datanasc", "datadiagnostico", "datainiciotarv", "hdd"]


class _ComparisonLevel(NamedTuple):
    """A comparison outcome with its probability for a match (``m``) and a non-match (``u``)."""

    condition: Column
    m: float
    u: float | Column


def fuzzy_person_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Score candidate record pairs, tolerating new card numbers and mistyped birth dates or sex.

    Writes each record's best pair, plus enough other pairs to connect all probable matches, so a
    person with n records produces about n pairs, not n². Each pair includes the weight of every
    comparison for clerical review. ``probable`` flags pairs whose ``match_probability`` is at least
    ``threshold``.
    """
    records = build_comparison_records(Snapshot(spark, source))
    is_probable = F.col("match_probability") >= threshold
    duplicates = link_to_smallest(records, "id", ["profile"])
    blocks = _blocks(
        records.join(duplicates, F.col("id") == F.col("node"), "left_anti")
    )
    matches = materialize(_find_best_matches_and_anchors(blocks, is_probable))
    best_matches = matches.select(F.col("id").alias("parent"), "best")
    links = [
        matches.select("id", "anchor"),
        _find_best_anchor_links(
            lookup(blocks, matches.select("id", "anchor"), ["id"]), is_probable
        ),
        best_matches,
        duplicates,
        lookup(duplicates, best_matches, ["parent"], "inner").select("node", "best"),
    ]
    keys = {
        f"{name}_{side}": f"{side}.{name}"
        for side in "ab"
        for name in reversed(PATIENT_KEY)
    }
    scored = score_pairs(_join_pair_records(links, records))
    classified = scored.select(
        *alias_columns(**keys), "*", is_probable.alias("probable")
    ).drop("a", "b")
    return Output(spark, output).write("fuzzy_person_matches", classified)


def build_comparison_records(snapshot: Snapshot) -> DataFrame:
    """Return records with their comparison fields and a ``profile`` of values that affect scores."""
    identities = records = materialize(_build_identity_records(snapshot))
    n_others = max(identities.count() - 1, 1)
    for field in _FREQUENCY_FIELDS:
        shared_values = identities.groupBy(field).count().filter(F.col("count") > 1)
        frequency = ((F.col("count") - 1) / n_others).alias(f"{field}_share")
        records = lookup(records, shared_values.select(field, frequency), [field])
    # Null out unique values: except for birth dates, they disagree equally with every other value.
    masked_columns = (
        F.when(F.isnotnull(f"{field}_share"), F.col(field))
        for field in _FREQUENCY_FIELDS
    )
    passthrough_columns = [
        "datanasc",
        "sexo",
        "provincia",
        "first_pickup",
        "last_pickup",
    ]
    profile = F.struct(
        *masked_columns, *map(F.isnotnull, _FREQUENCY_FIELDS), *passthrough_columns
    )
    prior = F.lit(log2(DUPLICATE_RATE / n_others))
    return materialize(records.withColumns({"profile": profile, "prior_weight": prior}))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add per-comparison weights, their sum and a match probability to each ``a``/``b`` pair."""
    weights = {
        f"{name}_weight": _weight(levels)
        for name, levels in _build_comparison_levels().items()
    }
    log_odds = F.col("match_weight") + F.col("a.prior_weight")
    return (
        pairs.withColumns(weights)
        .withColumn("match_weight", sum(map(F.col, weights)))
        .withColumn("match_probability", 1 / (1 + F.pow(2.0, -log_odds)))
    )


def _blocks(records: DataFrame) -> DataFrame:
    """Return one row per record and ``match_key``, dropping single-record blocks."""
    hashes = (
        F.when(all_of(map(F.isnotnull, fields)), F.xxhash64(F.lit(key_index), *fields))
        for key_index, fields in enumerate(BLOCKING_KEYS)
    )
    keyed = records.select(
        "id", F.explode(F.array_compact(F.array(*hashes))).alias("match_key")
    )
    shared_keys = keyed.groupBy("match_key").count().filter(F.col("count") > 1)
    block_members = lookup(keyed, shared_keys, ["match_key"], "left_semi")
    return materialize(block_members.join(records.drop("profile"), "id"))


def _generate_candidate_pairs(blocks: DataFrame) -> DataFrame:
    """Generate and score all pairs within each block, in both directions."""
    pairs = full_join_as_structs({"a": blocks, "b": blocks}, ["match_key"])
    return score_pairs(pairs.filter(F.col("a.id") != F.col("b.id")))


def _find_best_matches_and_anchors(blocks: DataFrame, is_probable: Column) -> DataFrame:
    """Find each record's ``best`` candidate and ``anchor`` (minimum ID of it and its matches)."""
    candidate_id = F.col("b.id")
    return (
        _generate_candidate_pairs(blocks)
        .groupBy("a.id")
        .agg(
            F.min(F.least("a.id", F.when(is_probable, candidate_id))).alias("anchor"),
            F.min_by(
                candidate_id, F.struct(-F.col("match_weight"), candidate_id)
            ).alias("best"),
        )
    )


def _find_best_anchor_links(
    anchored_blocks: DataFrame, is_probable: Column
) -> DataFrame:
    """Find the best probable match per pair of anchors, which is enough to connect their groups."""
    return (
        _generate_candidate_pairs(anchored_blocks)
        .filter(is_probable & (F.col("a.anchor") < F.col("b.anchor")))
        .groupBy("a.anchor", "b.anchor")
        .agg(
            F.max(
                F.struct("match_weight", *alias_columns(one="a.id", other="b.id"))
            ).alias("bridge")
        )
        .select("bridge.one", "bridge.other")
    )


def _join_pair_records(links: list[DataFrame], records: DataFrame) -> DataFrame:
    """Union and deduplicate ID pairs, then join their records, with the smaller ID as ``a``."""
    ordered_ids = alias_columns(
        a_id=F.least("one", "other"), b_id=F.greatest("one", "other")
    )
    pairs = append(link_df.toDF("one", "other") for link_df in links)
    pairs = pairs.filter(F.col("one") != F.col("other")).select(*ordered_ids).distinct()
    for side in "ab":
        details = records.select(
            F.col("id").alias(f"{side}_id"), F.struct("*").alias(side)
        )
        pairs = lookup(pairs, details, [f"{side}_id"], "inner")
    return pairs.select("a", "b")


def _build_comparison_levels() -> dict[str, list[_ComparisonLevel]]:
    """Return each comparison's levels in order of precedence. Null values match no level."""
    treated_at_diagnosis = all_of(
        F.col(side)["datadiagnostico"] == F.col(side)["datainiciotarv"] for side in "ab"
    )
    treated_at_different_sites = (
        ~_field_matches("hdd")
        & F.isnotnull("a.last_pickup")
        & F.isnotnull("b.last_pickup")
    )
    care_gap_days = days_between(
        F.least("a.last_pickup", "b.last_pickup"),
        F.greatest("a.first_pickup", "b.first_pickup"),
    )
    return {
        "card": [_agreement_level("nid", m=0.7), _disagreement_level("nid", m=0.3)],
        "birth": [
            _agreement_level("datanasc", m=0.92),
            _ComparisonLevel(
                any_of(map(_field_matches, _PARTIAL_BIRTH_DATE_COLUMNS)), m=0.07, u=0.01
            ),
            _disagreement_level("datanasc", m=0.01),
        ],
        "sex": [
            _ComparisonLevel(_field_matches("sexo"), m=0.97, u=0.55),
            _ComparisonLevel(~_field_matches("sexo"), m=0.03, u=0.45),
        ],
        "start": [
            _agreement_level("datainiciotarv", m=0.75),
            _disagreement_level("datainiciotarv", m=0.25),
        ],
        "diagnosis": [
            # Zero weight if treatment began on the diagnosis date, to avoid double-counting it.
            _ComparisonLevel(treated_at_diagnosis, m=1.0, u=1.0),
            _agreement_level("datadiagnostico", m=0.95),
            _disagreement_level("datadiagnostico", m=0.05),
        ],
        "place": [
            _agreement_level("hdd", m=0.35),
            _ComparisonLevel(_field_matches("provincia"), m=0.25, u=0.15),
            _ComparisonLevel(~_field_matches("provincia"), m=0.4, u=0.85),
        ],
        # A patient who transfers stops care at one facility before starting at the next.
        "care": [
            _ComparisonLevel(
                treated_at_different_sites & care_gap_days.between(0, 365),
                m=0.75,
                u=0.1,
            ),
            _ComparisonLevel(
                treated_at_different_sites & (care_gap_days < -90), m=0.05, u=0.5
            ),
        ],
    }


def _field_matches(field: str) -> Column:
    return F.col(f"a.{field}") == F.col(f"b.{field}")


def _agreement_level(field: str, m: float) -> _ComparisonLevel:
    return _ComparisonLevel(_field_matches(field), m, u=F.col(f"a.{field}_share"))


def _disagreement_level(field: str, m: float) -> _ComparisonLevel:
    return _ComparisonLevel(~_field_matches(field), m, u=1.0)


def _weight(levels: list[_ComparisonLevel]) -> Column:
    weights = ((level.condition, F.log2(F.lit(level.m) / level.u)) for level in levels)
    return case_when(weights).otherwise(0.0)


def _build_identity_records(snapshot: Snapshot) -> DataFrame:
    """Return each record with an ``id`` and the fields used for blocking and comparison."""
    pickup_ranges = snapshot.pickups.groupBy(*PATIENT_KEY).agg(
        F.min("datatarv").alias("first_pickup"), F.max("datatarv").alias("last_pickup")
    )
    year = F.year("datanasc")
    month = F.month("datanasc")
    day = F.dayofmonth("datanasc")
    derived_columns = alias_columns(
        id=F.struct(*PATIENT_KEY),
        birth_but_day=year * 100 + month,
        birth_but_month=year * 100 + day,
        birth_but_year=month * 100 + day,
        birth_unordered=year * 10000
        + F.least(month, day) * 100
        + F.greatest(month, day),
    )
    return snapshot.with_facility(
        snapshot.patients.join(pickup_ranges, PATIENT_KEY, "left")
    ).select(
        "accessfilepath",
        *_FREQUENCY_FIELDS,
        "sexo",
        "provincia",
        "first_pickup",
        "last_pickup",
        *derived_columns,
    )
