import random
import re
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caretrail.definitions import build_dataset_sql
from caretrail.operators.checks import CheckFailed
from caretrail.plans.identity import merge
from caretrail.plans.identity.linkage import person_linkage, silent_transfer_correction
from caretrail.plans.identity.matching import (
    BLOCKING_KEYS,
    build_comparison_records,
    fuzzy_person_matching,
    score_pairs,
)
from caretrail.plans.identity.merge import person_records_merge
from caretrail.sources.snapshot import Snapshot
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.frames import get_executed_plan, count_rows_per_task
from tests.support.warehouse import OTHER_SITE, SITE

PAIR_COLUMNS = ["nid_a", "accessfilepath_a", "nid_b", "accessfilepath_b"]


def test_linkage_is_transitive_across_sites_and_nids(spark, warehouse):
    for i in range(40):
        site_fields = {"accessfilepath": f"site {i:02d}", "hdd": f"H{i}"}
        warehouse.patient(f"{i:02d}", **site_fields)
        warehouse.patient(f"{i + 1:02d}", **site_fields)
    for site in ("a", "b"):
        warehouse.patient("no birth", datanasc=None, accessfilepath=site)
    persons_df = (
        person_linkage(spark, warehouse.save()).drop("nid", "accessfilepath").distinct()
    )
    assert collect_sorted_rows(persons_df) == [
        ("00", "site 00", 80, 41),
        ("no birth", "a", 1, 1),
        ("no birth", "b", 1, 1),
    ]


def add_patients_with_duplicates(warehouse, people):
    """Add synthetic patients, every fifth with a noisy duplicate; return the duplicate pairs."""
    rng, duplicate_pairs = random.Random(11), set()
    for i in range(30):
        warehouse.facility(f"H{i}", accessfilepath=f"H{i}", provincia=f"P{i % 6}")

    def register_patient(nid, hdd, first_pickup, **fields):
        warehouse.patient(nid, hdd=hdd, accessfilepath=hdd, **fields)
        for offset_days in (0, 200):
            warehouse.pickup(
                nid, first_pickup + timedelta(offset_days), accessfilepath=hdd
            )
        return nid, hdd

    for i in range(people):
        birth_date = date(
            rng.randrange(1955, 2005), rng.randint(1, 12), rng.randint(1, 27)
        )
        start = date(2012, 1, 1) + timedelta(rng.randrange(2500))
        fields = {
            "start": start,
            "datanasc": (
                date(birth_date.year, 1, 1) if rng.random() < 0.15 else birth_date
            ),
            "sexo": rng.choice("FFM"),
            "datadiagnostico": rng.choice(
                [None, start, *[start - timedelta(rng.randrange(400))] * 6]
            ),
        }
        home_site, other_site = (f"H{site}" for site in rng.sample(range(30), 2))
        original_key = register_patient(f"{i}", home_site, start, **fields)
        if i % 5 == 0:
            recorded_birth_date = fields["datanasc"]
            entry_errors = [
                {},
                {"sexo": "M" if fields["sexo"] == "F" else "F"},
                {
                    "datanasc": recorded_birth_date.replace(
                        year=recorded_birth_date.year + 1
                    )
                },
                {"datanasc": recorded_birth_date + timedelta(1)},
            ]
            registrations = [
                (f"{i}", other_site),
                (f"{i}b", other_site),
                (f"{i}b", home_site),
            ]
            nid, hdd = rng.choice(registrations)
            duplicate_key = register_patient(
                nid, hdd, start + timedelta(260), **fields | rng.choice(entry_errors)
            )
            duplicate_pairs.add(frozenset([original_key, duplicate_key]))
    return duplicate_pairs


def test_fuzzy_matching_meets_precision_and_recall_thresholds(spark, warehouse):
    true_pairs = add_patients_with_duplicates(warehouse, people=5000)
    probable_df = fuzzy_person_matching(spark, warehouse.save()).filter("probable")
    pairs = collect_sorted_rows(probable_df, *PAIR_COLUMNS)
    predicted_pairs = {frozenset([pair[:2], pair[2:]]) for pair in pairs}
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) > 0.97
    assert len(predicted_pairs & true_pairs) / len(true_pairs) > 0.85


def test_placeholder_nid_yields_bounded_candidates_and_no_matches(spark, warehouse):
    num_records = 900
    for i in range(num_records):
        day = date(1960, 1, 1) + timedelta(17 * i)
        warehouse.patient("000", day, datanasc=day, hdd=f"H{i}", accessfilepath=f"{i}")
    match_flags = collect_sorted_rows(
        fuzzy_person_matching(spark, warehouse.save()), "probable"
    )
    assert 0 < len(match_flags) < num_records * len(BLOCKING_KEYS)
    assert set(match_flags) == {(False,)}


def brute_force_candidate_pairs(patients):
    blocks = defaultdict(list)
    for patient in patients:
        if dob := patient["datanasc"]:
            patient["birth_but_day"] = dob.year, dob.month
            patient["birth_but_month"] = dob.year, dob.day
            patient["birth_but_year"] = dob.month, dob.day
            patient["birth_unordered"] = dob.year, *sorted([dob.month, dob.day])
        for key_index, fields in enumerate(BLOCKING_KEYS):
            key_values = tuple(map(patient.get, fields))
            if None not in key_values:
                blocks[key_index, key_values].append(
                    (patient["nid"], patient["accessfilepath"])
                )
    return {
        (*a, *b) for block in blocks.values() for a, b in combinations(sorted(block), 2)
    }


def cluster_pairs(pairs):
    components = {}
    for pair in pairs:
        merged = components.get(pair[:2], {pair[:2]}) | components.get(
            pair[2:], {pair[2:]}
        )
        components.update(dict.fromkeys(merged, frozenset(merged)))
    return set(components.values())


def test_links_form_same_clusters_as_brute_force_matching(spark, awkward):
    snapshot = Snapshot(spark, awkward)
    candidates = brute_force_candidate_pairs(snapshot.patients.toArrow().to_pylist())
    records_df = build_comparison_records(snapshot)
    a, b = (records_df.select(F.struct("*").alias(side)) for side in "ab")
    probable_df = score_pairs(a.join(b, F.col("a.id") < F.col("b.id"))).filter(
        "match_probability >= 0.5"
    )
    expected = candidates.intersection(
        collect_sorted_rows(probable_df, "a.id.*", "b.id.*")
    )

    matches_df = fuzzy_person_matching(spark, awkward)
    links = collect_sorted_rows(matches_df.filter("probable"), *PAIR_COLUMNS)
    assert len(set(links)) == len(links) > 0
    assert set(links) <= expected
    assert cluster_pairs(links) == cluster_pairs(expected)
    assert all(
        0 <= prob <= 1
        for (prob,) in collect_sorted_rows(matches_df, "match_probability")
    )


def test_finds_pair_when_smallest_id_in_block_is_a_non_match(spark, warehouse):
    add_patients_with_duplicates(warehouse, people=300)
    shared_fields = {"datanasc": None, "datadiagnostico": "2011-03-03", "hdd": None}
    warehouse.patient(
        "card", "2011-09-09", sexo="M", accessfilepath="a", **shared_fields
    )
    warehouse.patient("card", None, accessfilepath="b", **shared_fields)
    warehouse.patient("card", None, accessfilepath="c", **shared_fields)
    probable_df = fuzzy_person_matching(spark, warehouse.save()).filter(
        "probable AND nid_a = 'card'"
    )
    assert collect_sorted_rows(probable_df, *PAIR_COLUMNS) == [
        ("card", "b", "card", "c")
    ]


def test_large_duplicate_cluster_has_bounded_link_count(spark, warehouse):
    add_patients_with_duplicates(warehouse, people=3000)
    for i in range(60):
        warehouse.patient(f"x{i}", datadiagnostico="2016-12-01")
        warehouse.pickup(f"x{i}", date(2017, 1, 10) + timedelta(i % 40))
    probable_df = fuzzy_person_matching(spark, warehouse.save()).filter(
        "probable AND nid_a LIKE 'x%'"
    )
    links = collect_sorted_rows(probable_df, *PAIR_COLUMNS)
    assert [len(component) for component in cluster_pairs(links)] == [60]
    assert len(links) < 120


def test_empty_input_yields_no_matches(spark, empty):
    assert fuzzy_person_matching(spark, empty).isEmpty()


def test_merges_linked_records_into_one_history(spark, warehouse, output):
    other_site_fields = {"accessfilepath": OTHER_SITE}
    warehouse.patient(
        "1", "2017-02-01", datasaidatarv="2017-03-01", codestado="Transferido para"
    )
    death_fields = {"datasaidatarv": "2017-04-01", "codestado": "Obitou"}
    warehouse.patient("1", None, hdd="BBB002", **death_fields, **other_site_fields)
    warehouse.pickup("1", "2017-01-10", copies=2)
    warehouse.pickup("1", "2017-03-01", "2017-04-01")
    for day in ("2017-03-01", "2017-04-01", "2019-12-22"):
        warehouse.pickup("1", day, **other_site_fields)
    warehouse.consult("1", "2017-03-01")
    warehouse.consult("1", "2017-03-01", "2017-06-01", **other_site_fields)
    warehouse.patient("2", None, datasaidatarv="2018-01-01", codestado="Obitou")
    warehouse.consult("2", "2018-01-02")
    death_date = date(2017, 4, 1)
    assert collect_sorted_rows(
        person_records_merge(spark, warehouse.save(), output)
    ) == [
        (
            "1",
            SITE,
            2,
            "BBB002",
            date(2017, 1, 10),
            death_date,
            death_date,
            "OBITOU",
            3,
            1,
            1,
        ),
        ("2", SITE, 1, "AAA001", None, date(2018, 1, 2), None, None, 0, 1, 0),
    ]
    pickups_df = spark.read.parquet(f"{output}/person_pickups")
    assert collect_sorted_rows(
        pickups_df, "datatarv", "accessfilepath", "n_dropped"
    ) == [
        (date(2017, 1, 10), SITE, 0),
        (date(2017, 3, 1), SITE, 1),
        (death_date, OTHER_SITE, 0),
    ]


def test_merges_visits_in_one_shuffle_and_splits_skewed_key(
    cluster, warehouse, output, monkeypatch
):
    original_materialized = merge.materialized
    captured_dfs = []

    def spy_materialized(df):
        captured_dfs.append(df)
        return original_materialized(df)

    monkeypatch.setattr(merge, "materialized", spy_materialized)
    monkeypatch.setattr(merge, "VISITS_PER_PART", 50)
    warehouse.patient("1")
    for i in range(900):
        warehouse.pickup("1", date(2018, 1, 1) + timedelta(i // 3), copies=2)
    source = warehouse.save()
    persons_df = person_records_merge(cluster, source, output)
    assert_matches_sql(persons_df, build_dataset_sql("person_records_merge"), source)
    pickups_df = cluster.read.parquet(f"{output}/person_pickups")
    assert sorted(collect_sorted_rows(pickups_df, "idtarv", "n_dropped")) == [
        (n, 2) for n in range(3, 901, 3)
    ]

    (daily_df,) = (df for df in captured_dfs if "datatarv" in df.columns)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(daily_df)
    )
    assert [re.sub(r"#\w+", "", key) for key in shuffle_keys] == [
        "nid, accessfilepath, part"
    ] * 2
    assert len(count_rows_per_task(daily_df)) > 1


def test_merge_raises_when_a_visit_is_lost(spark, warehouse, output, monkeypatch):
    original_one_per_day = merge.one_per_day

    def drop_one_visit(visits_df, date_col, *args):
        return original_one_per_day(
            visits_df.filter(F.col(date_col) != "2018-01-01"), date_col, *args
        )

    monkeypatch.setattr(merge, "one_per_day", drop_one_visit)
    warehouse.patient("1")
    for day in ("2018-01-01", "2018-02-01"):
        warehouse.pickup("1", day)
    with pytest.raises(CheckFailed, match="from 2 to 1"):
        person_records_merge(spark, warehouse.save(), output)


def test_reclassifies_ltfu_patients_active_or_dead_in_linked_record(spark, warehouse):
    other_site_fields = {"accessfilepath": OTHER_SITE}
    exits_by_due_date = {
        "2019-11-23": {},
        "2019-11-22": {},
        "2019-06-01": {"datasaidatarv": "2019-07-01", "codestado": "OBITOU"},
    }
    for year, (due_date, exit_fields) in enumerate(
        exits_by_due_date.items(), start=1980
    ):
        warehouse.patient(due_date, datanasc=f"{year}-01-01")
        warehouse.patient(
            due_date, datanasc=f"{year}-01-01", **other_site_fields, **exit_fields
        )
        warehouse.pickup(due_date, "2019-05-01", due_date, **other_site_fields)
    assert collect_sorted_rows(silent_transfer_correction(spark, warehouse.save())) == [
        (None, 1, 0, 0, 1, 1),
        ("Norte", 3, 1, 1, 1, 1),
    ]
