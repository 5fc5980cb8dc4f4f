"""Clinical and programme categories.

Label spellings and the gaps between some bands follow the published reports. Dashboards match on
these exact labels, so they must not change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions.columns import ColumnOrName, as_column

# Inclusive lower bounds, in copies/mL, for a high viral load and for a data entry error.
HIGH_VIRAL_LOAD = 1000
IMPLAUSIBLE_VIRAL_LOAD = 10_000_000

# CD4 count, in cells per microlitre, below which immunosuppression is severe.
SEVERE_CD4 = 200

# Suppression indicator labels for high and suppressed viral loads, respectively.
FAILED = "FAILED"
NOT_FAILED = "NOT FAILED"

# Minimum days supplied that count as a three-month supply.
LONG_SUPPLY_DAYS = 83

# Absence reasons recorded by tracing teams, mapped to their English report labels.
ABSENCE_REASONS = {
    "DISTANCIA/DINHEIRO TRANSPORTE": "Distance/Transportation Cost",
    "ESTA ACAMADO EM CASA": "Bedridden at Home",
    "PROBLEMAS FAMILIARES": "Family Issues",
    "INSATISFACCAO COM SERVICO NO HDD": "Unsatisfied with HF Services",
    "DESMOTIVACAO": "No Motivation",
    "TRATAMENTO TRADICIONAL": "Taking Traditional Medication",
    "ESQUECEU A DATA": "Forgot the Date",
    "PROBLEMAS DE ALIMENTACAO": "Lack of Food",
    "EFEITOS SECUNDARIOS ARV": "Side Effects of ARVs",
    "TRABALHO": "Work",
    "OUTRO": "Other",
    "VIAJOU": "Travel",
    None: "No reason Specified",
}


def summary_age_band(age: ColumnOrName) -> Column:
    """Bin ages into five-year bands ``0-4`` to ``45-49``, or ``50+``. Exactly 50 returns null."""
    years = as_column(age)
    return F.when(years > 50, "50+").when(years.between(0, 49), _five_year_band(years))


def ageing_band(age: ColumnOrName) -> Column:
    """Bin ages into infants, ``1-4``, five-year bands up to ``35-39``, and ``40+``."""
    years = as_column(age)
    return (
        F.when(years >= 40, "40+")
        .when(years >= 5, _five_year_band(years))
        .when(years >= 1, "1-4")
        .when(years == 0, "0-11 mths")
    )


def age_group(age: ColumnOrName) -> Column:
    """Return ``Peds`` for ages under 15 and ``Adults`` otherwise, including for null ages."""
    return F.when(as_column(age) < 15, "Peds").otherwise("Adults")


def treatment_time_category(years_on_treatment: ColumnOrName) -> Column:
    """Bin calendar years on treatment into bands. Exactly five years returns null."""
    years = as_column(years_on_treatment)
    return (
        F.when(years < 1, "LT_1_Year_ART")
        .when(years < 3, "1_3_Years_ART")
        .when(years < 5, "3_5_Years_ART")
        .when(years > 5, "GT_5_Years_ART")
    )


def suppression_class(viral_load: ColumnOrName) -> Column:
    """Classify a viral load using the summary view labels."""
    return _classify_viral_load(viral_load, low="SUPPRESSED", high="NOT SUPPRESSED")


def failure_class(viral_load: ColumnOrName) -> Column:
    """Classify a viral load using the suppression indicator labels."""
    return _classify_viral_load(viral_load, low=NOT_FAILED, high=FAILED)


def cd4_severity(cd4_count: ColumnOrName) -> Column:
    """Classify immunosuppression by CD4 count. Fractional counts between bands return null."""
    cd4 = as_column(cd4_count)
    return (
        F.when(cd4 < SEVERE_CD4, "SEVERE IMMUNOSUPPRESION")
        .when(cd4.between(SEVERE_CD4, 349), "ADVANCED IMMUNOSUPPRESION")
        .when(cd4.between(350, 499), "MILD IMMUNOSUPPRESION")
        .when(cd4 >= 500, "NOT SIGNIFICANT IMMUNOSUPPRESION")
    )


def is_advanced_stage(clinical_stage: ColumnOrName) -> Column:
    """Return whether the clinical stage is III or IV, ignoring any suffix."""
    stage = as_column(clinical_stage)
    return stage.startswith("III") | stage.startswith("IV")


def pickup_type(days_supplied: ColumnOrName) -> Column:
    """Classify a drug supply as one, three or six months, or ``Other`` if unmatched or null."""
    days = as_column(days_supplied)
    return (
        F.when(days.between(21, 35), "1M")
        .when(days.between(83, 97), "3M")
        .when(days.between(173, 187), "6M")
        .otherwise("Other")
    )


def _five_year_band(years: Column) -> Column:
    lower_bound = years - years % 5
    return F.concat_ws("-", lower_bound, lower_bound + 4)


def _classify_viral_load(viral_load: ColumnOrName, low: str, high: str) -> Column:
    copies_per_ml = as_column(viral_load)
    return F.when(copies_per_ml < HIGH_VIRAL_LOAD, low).when(
        copies_per_ml >= HIGH_VIRAL_LOAD, high
    )
