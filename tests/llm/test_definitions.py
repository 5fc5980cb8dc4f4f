"""Check that reports expressible in SQL match their SQL definitions on the sample corpus."""

import pytest
from pyspark.sql import functions as F

from caretrail.definitions import build_dataset_sql
from caretrail.llm.queries import benchmark_decontamination, line_dedup, url_filter
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("report", [line_dedup, benchmark_decontamination])
def test_report_matches_sql(spark, sample, report):
    assert assert_matches_sql(
        report(spark, sample), build_dataset_sql(report.__name__), sample
    )


def test_url_rule_verdicts_match_sql(spark, sample):
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict")).alias("verdict")
    verdicts = url_filter(spark, sample).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert assert_matches_sql(verdicts, build_dataset_sql("url_rule_verdicts"), sample)
