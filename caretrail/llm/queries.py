"""Reports that run each operator with production settings on a full table in a corpus directory.

Text and list outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm import recipe
from caretrail.llm.decontamination import find_benchmark_leaks
from caretrail.llm.embeddings import embedding_classes
from caretrail.llm.frames import utf8
from caretrail.llm.jaccard import near_duplicate_classes
from caretrail.llm.quality import score_quality, train_quality
from caretrail.llm.secret_scan import BASE_RULES, find_secrets
from caretrail.llm.substrings import remove_repeated_passages
from caretrail.llm.tables import read_labels, read_table
from caretrail.llm.urls import filter_urls


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each page is blocked by a URL rule, directly or through an alias."""
    rules_df = spark.createDataFrame(
        recipe.URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = filter_urls(read_table(spark, source, "pages"), rules_df)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_class", "blocked_by"
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document removals of substrings (50+ bytes) found in an earlier document."""
    n_bytes = F.length(utf8()).cast("long")
    return remove_repeated_passages(
        read_table(spark, source, "documents"), min_bytes=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document removals of lines found in 3+ documents and kept only in the newest."""
    return recipe.drop_boilerplate(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality. There are no URLs, so source and language serve as host and path."""
    docs = read_table(spark, source, "documents")
    model = train_quality(
        docs, read_labels(spark, source, "quality").filter(~recipe.held_out())
    )
    return score_quality(docs, model, host=F.col("source"), path=F.col("lang")).select(
        "doc_id",
        "text_quality",
        "host_quality",
        "path_quality",
        F.col("quality").alias("score"),
        (F.col("quality") >= recipe.QUALITY_THRESHOLD).alias("kept"),
    )


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report each vector's link count and cluster within its label at cosine similarity 0.93."""
    clusters_df = embedding_classes(
        read_table(spark, source, "embeddings"), 0.93, within="label"
    )
    return clusters_df.select("vec_id", "n_links", "component_id", "kept")


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams and the matched items."""
    docs, benchmark_df = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    n_matched_words = F.aggregate(
        "leaks.spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return find_benchmark_leaks(
        docs.select("doc_id", "text"), benchmark_df, window=10
    ).select(
        "doc_id",
        "leaks.n_words",
        n_matched_words.alias("n_hit"),
        F.size("leaks.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixture_df = recipe.sample_mixture(read_table(spark, source, "documents"))
    return mixture_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "draw"
    )


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's link count and cluster at Jaccard similarity 0.8 on word 5-grams."""
    clusters_df = near_duplicate_classes(
        read_table(spark, source, "documents"), 0.8, ngram=5
    )
    return clusters_df.select("doc_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's toxicity probability and whether it was held out from training."""
    return recipe.with_toxicity(
        spark, read_table(spark, source, "documents"), source
    ).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= recipe.TOXIC_FROM).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
