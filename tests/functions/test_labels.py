from functools import partial

import pytest

from caretrail.functions import columns, labels
from tests.support.frames import evaluate

BOUNDARIES = {
    labels.summary_age_band: {
        -1: None,
        0: "0-4",
        5: "5-9",
        49: "45-49",
        50: None,
        51: "50+",
    },
    labels.ageing_band: {
        -1: None,
        0: "0-11 mths",
        1: "1-4",
        5: "5-9",
        39: "35-39",
        40: "40+",
    },
    labels.age_group: {14: "Peds", 15: "Adults", None: "Adults"},
    labels.treatment_time_category: {
        0: "LT_1_Year_ART",
        2: "1_3_Years_ART",
        3: "3_5_Years_ART",
        5: None,
        6: "GT_5_Years_ART",
    },
    labels.suppression_class: {999: "SUPPRESSED", 1000: "NOT SUPPRESSED", None: None},
    labels.failure_class: {
        -200: "NOT FAILED",
        999: "NOT FAILED",
        1000: "FAILED",
        None: None,
    },
    labels.pickup_type: {
        **dict.fromkeys([None, 20, 36, 82, 98, 172, 188], "Other"),
        **{21: "1M", 35: "1M", 83: "3M", 97: "3M", 173: "6M", 187: "6M"},
    },
}


@pytest.mark.parametrize("label", BOUNDARIES)
def test_labels_at_boundary_values(spark, label):
    assert evaluate(spark, label, "int", BOUNDARIES[label]) == BOUNDARIES[label]


def test_cd4_severity_is_null_between_bands(spark):
    counts = [199.9, 200.0, 349.0, 349.5, 350.0, 499.5, 500.0]
    severities = evaluate(spark, labels.cd4_severity, "double", counts)
    first_words = [
        severities[count] and severities[count].split()[0] for count in counts
    ]
    assert first_words == ["SEVERE", "ADVANCED", "ADVANCED", None, "MILD", None, "NOT"]


def test_recode_treats_special_characters_as_literals(spark):
    mapping = {"d'água": "it's", "a\\b": "c\\", None: "none"}
    recode = partial(columns.recode, labels=mapping)
    assert evaluate(spark, recode, "string", [*mapping, "other"]) == {
        **mapping,
        "other": None,
    }
