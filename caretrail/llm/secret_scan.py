"""Scan documents for passwords, keys and tokens.

Each rule runs only on candidate documents from a trigram index (:mod:`caretrail.llm.trigrams`).
Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from caretrail.llm.frames import join_results, stored, utf8
from caretrail.llm.trigrams import (
    MATCH_ALL,
    build_trigram_index,
    search_index,
    build_trigram_query,
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A Python regular expression, run in ASCII mode, that captures a secret in ``group``.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_chars`` are dropped.
    The reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Assignments to common secret names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Additional credential types with documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``start`` and ``end`` (exclusive) in code points.

    Spans are sorted by start offset, then by rule order; spans from different rules may overlap.
    ``index`` is a materialised ``build_trigram_index`` result for the same documents. If omitted,
    an index is built for the trigrams that the rules require.

    Null and empty texts have no secrets. Rows with a null id cannot be indexed and are checked
    against all rules. Rows with the same id share candidate rules, but each is verified against
    its own text. An existing ``secrets`` column is overwritten. Empty input returns no rows.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_trigram_index(
            docs, set().union(*(query.trigrams for query in queries))
        )
    candidates_df = stored(search_index(index, queries)).withColumnRenamed(
        "numbers", "secrets"
    )
    full_scan_rule_ids = [
        rule_id for rule_id, query in enumerate(queries) if query == MATCH_ALL
    ]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    span_groups = [0 if rule.whole_match else rule.group for rule in rules]

    def find_spans(text: str, rule_ids: list[int] | None) -> list[tuple[str, int, int]]:
        matches = sorted(
            (
                match.start(span_groups[rule_id]),
                rule_id,
                match.end(span_groups[rule_id]),
            )
            for rule_id in {*full_scan_rule_ids, *(rule_ids or ())}
            for match in patterns[rule_id].finditer(text)
            if len(match[rules[rule_id].group] or "") >= rules[rule_id].min_chars
        )
        return [(rules[rule_id].kind, start, end) for start, rule_id, end in matches]

    def verify_candidates(texts: pa.Array, candidate_rule_ids: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(
            map(find_spans, decoded, candidate_rule_ids.to_pylist()), _SPANS_TYPE
        )

    all_rule_ids = F.lit(list(range(len(rules)))).cast("array<int>")
    rule_ids_to_verify = F.when(F.isnull("doc_id"), all_rule_ids).otherwise(
        F.col("secrets")
    )
    secrets = F.arrow_udf(verify_candidates, from_arrow_type(_SPANS_TYPE))(
        utf8(), rule_ids_to_verify
    )
    return join_results(docs, candidates_df).withColumn("secrets", secrets)
