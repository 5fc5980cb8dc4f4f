"""Production settings shared by the reports and the corpus pipeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm.lines import drop_repeated_lines
from caretrail.llm.mixing import MixtureLevel, mix_sources
from caretrail.llm.tables import read_labels
from caretrail.llm.toxicity import score_toxicity, train_toxicity
from caretrail.llm.urls import ALLOW, BLOCK

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

TOXIC_FROM = 0.7
QUALITY_THRESHOLD = 0.5

# Sources in each curated domain. All other sources default to "web".
DOMAIN_SOURCES = {
    "news": ("src10", "src11", "src12", "src13", "src14"),
    "books": ("src15", "src16", "src17", "src18", "src19"),
}
MIXTURE = (
    MixtureLevel("domain", {"web": 0.5, "news": 0.2, "books": 0.3}),
    MixtureLevel("lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, others=0.02),
    MixtureLevel("source"),
)
MAX_EPOCHS = 3

# Lines that appear in at least three documents are kept only in the newest one.
drop_boilerplate = partial(
    drop_repeated_lines, min_chars=20, min_documents=3, keep="last"
)


def pipeline_settings() -> str:
    """Serialise the settings that affect pipeline output, for comparison across runs."""
    return repr(
        [TOXIC_FROM, drop_boilerplate.keywords, DOMAIN_SOURCES, MIXTURE, MAX_EPOCHS]
    )


def held_out() -> Column:
    """Return a predicate for the third of documents held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def with_toxicity(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Train on the toxicity labels in ``source``, excluding the holdout, and score all ``docs``."""
    train_labels_df = read_labels(spark, source, "toxic").filter(~held_out())
    return score_toxicity(docs, train_toxicity(docs, train_labels_df))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` to the ``MIXTURE`` weights, using their total token count as the budget."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    with_domain_df = docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))
    return mix_sources(with_domain_df, MIXTURE, max_epochs=MAX_EPOCHS)
