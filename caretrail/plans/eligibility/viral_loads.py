"""Selection of the viral load result used to assess eligibility."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.operators.ranking import latest_rows_with_ties
from caretrail.sources.tables import PATIENT_KEY, RESULT_ORDER


def get_current_viral_loads(viral_loads: DataFrame, before: date) -> DataFrame:
    """Return ``vl_date`` and ``vl_value`` for the patient keys with the latest test per ``nid``.

    A patient key is dropped as stale if its ``nid`` has a more recent test in another site file.
    """
    latest = F.max(F.struct(*RESULT_ORDER))
    latest_per_key = (
        viral_loads.filter(F.col("dataresultado") < before)
        .groupBy(*PATIENT_KEY)
        .agg(
            latest["dataresultado"].alias("vl_date"),
            latest["resultado"].alias("vl_value"),
        )
    )
    return latest_rows_with_ties(latest_per_key, ["nid"], "vl_date")
