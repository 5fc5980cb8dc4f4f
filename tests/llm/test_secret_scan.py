"""Tests for secret scanning. All credentials here are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretrail.llm.queries import secret_spans
from caretrail.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, find_secrets
from caretrail.llm.tables import read_table
from caretrail.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_trigram_index,
    search_index,
    build_trigram_query,
)
from tests.llm.support import (
    collect_by_id,
    run_with_conflicting_columns,
    documents,
    random_text,
)
from tests.support.compare import collect_sorted_rows

ACCESS_KEY, HEX = "AKIA" + "X7" * 8, "0f" * 12
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    *(rule.pattern for rule in BASE_RULES + FORMAT_RULES),
    *(
        r"abc(def)?ghi",
        r"(abc|d)ef+",
        r"(?:abc){0,3}x",
        r"a[^b]cde",
        r"ab[c-e]{2}f",
        r"(abc)+\1d",
    ),
    *(
        r"^ab\b cd$",
        r"(?i:Stra[ßs]e)語",
        r"abc|",
        r"(?iu:kelvin)",
        r"a.c*?def",
        r"x{2,20}yz",
    ),
]


def matches_trigram_query(text, query):
    if isinstance(query, TrigramQuery):
        return (all if query.needs_all else any)(
            matches_trigram_query(text, part) for part in query.parts
        )
    return query.to_bytes(3, "little") in text.encode(errors="surrogatepass").lower()


def brute_force_scan(text):
    """Compute base rule match counts and the span digest using regex scans and length filters."""
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        *counts,
        sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_trigram_query(text, build_trigram_query(pattern))


def test_trigram_queries_are_as_selective_as_regex_allows():
    query = build_trigram_query(ASSIGNMENT_PATTERN)
    assert matches_trigram_query("my APIKEY", query) and matches_trigram_query(
        "api_key", query
    )
    assert not matches_trigram_query("pass the word, api key", query)
    rules = BASE_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_persisted_index_supports_new_rules(spark, tmp_path):
    docs = documents(
        spark, [(1, "PIN 1234"), (2, "spin it in place"), (3, "pi"), (4, "n 1234")]
    )
    build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"PIN (\d+)", 1)
    assert collect_by_id(
        search_index(index, [build_trigram_query(rule.pattern)]), "numbers"
    ) == {1: [0], 2: [0]}
    actual = collect_by_id(find_secrets(docs, [rule], index), "secrets")
    assert actual == {1: [("pin", 4, 8)], 2: [], 3: [], 4: []}


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    result = find_secrets(
        documents(spark, [(1, "é 12")]), [SecretRule("digits", r"\d+")]
    )
    assert collect_by_id(result, "secrets") == {1: [("digits", 2, 4)]}


def test_detects_known_credential_formats(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n",
        "github": "ghp_" + "z" * 36,
        "slack": "xoxb-" + "0" * 10,
        "stripe": "sk_live_" + "z" * 16,
        "jwt": f"eyJ{'z' * 8}.eyJ{'z' * 8}.zz",
        "bearer": "Authorization: Bearer " + "z" * 20,
        "url_password": "https://me:zzz@host.test/",
    }
    result = find_secrets(documents(spark, list(enumerate(secrets.values()))))
    assert collect_by_id(result, "secrets.kind") == {
        n: [kind] for n, kind in enumerate(secrets)
    }


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    rows = [(1, f'😀 token = "{HEX}"'), (2, "password=12345"), (3, "PASSWD:123456")]
    assert collect_by_id(find_secrets(documents(spark, rows)), "secrets") == {
        1: [("assign", 2, 35), ("hex", 11, 35)],
        2: [],
        3: [("assign", 0, 13)],
    }


def test_edge_case_rows(spark):
    long_text = random_text(1, 200_000) + " "
    rows = [
        (1, ACCESS_KEY),
        (1, ACCESS_KEY),
        (1, "other"),
        (None, ACCESS_KEY),
        (2, None),
        (3, ""),
    ]
    rows += [(4, long_text + ACCESS_KEY)]
    result = run_with_conflicting_columns(
        find_secrets, documents(spark, rows), ["secrets"]
    )
    assert collect_sorted_rows(result, "doc_id", "secrets.start") == [
        *[
            (None, [0]),
            (1, []),
            (1, [0]),
            (1, [0]),
            (2, []),
            (3, []),
            (4, [len(long_text)]),
        ]
    ]
    assert find_secrets(documents(spark, [])).count() == 0


def test_report_matches_brute_force_scan(spark, sample, tmp_path):
    injected_texts = [
        f'😀 Token = "{HEX}", PASSWD\':{ACCESS_KEY} apikey=12345 api_key: 123456',
        f"token:token: abcdefg to\u212aen=abcdefg {ACCESS_KEY[:-1]} {HEX[:-1]} {HEX.upper()}",
        f"{ACCESS_KEY}{ACCESS_KEY} {HEX}{HEX} secret=secret=abcdef",
        None,
    ]
    docs = read_table(spark, sample, "documents").select("doc_id", "text")
    docs = docs.union(documents(spark, list(enumerate(injected_texts, start=-9))))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_spans(spark, str(tmp_path))
    expected = {doc_id: brute_force_scan(text) for doc_id, text in docs.collect()}
    assert (
        collect_by_id(report, "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
