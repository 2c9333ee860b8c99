"""All credentials in this module are synthetic test data."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from marketlake.llm.queries import secret_findings
from marketlake.llm.secret_scan import (
    CHARACTER_CLASSES,
    ScannerConfig,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    make_document_rows,
    get_executed_plan,
    sha256,
    read_stored_rows,
    with_colliding_columns,
    write_tables,
)

FAKE_SECRET = "q7Zp2LmX9vKd4RtB8wYc1NfH6sJg3"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def expected_findings(doc_id, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), pattern_id, f"{kind}:{match.start()}:{match.end()}")
        for pattern_id, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    pattern_ids = [pattern_id for _, pattern_id, _ in findings]
    return (
        doc_id,
        *map(pattern_ids.count, range(3)),
        sha256(",".join(serialized for *_, serialized in findings)),
    )


def scan_texts(
    spark, texts: list[str], config: ScannerConfig = ScannerConfig()
) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(make_documents_df(spark, enumerate(texts)), config).collect()
    )
    return [
        [(span.kind, texts[doc_id][span.value_start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]


def test_finding_spans_full_match_and_includes_value_offset(spark):
    (row,) = find_secrets(
        make_documents_df(spark, [(1, f"😀 token = '{'0a1b2c' * 4}'")])
    ).collect()
    assert list(map(tuple, row.spans)) == [("assign", 2, 35, 11), ("hex", 11, 35, 11)]


def test_pattern_findings_match_reference_on_random_and_edge_case_texts(
    spark, tmp_path
):
    rng = random.Random(8)
    fragments = [
        "Token",
        "api_KEY",
        "ſecret",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "0A1B2C3D",
        "0a1b2c3d4e5f",
        "x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(10, 600)
    ] + EDGE_CASE_ROWS
    result = secret_findings(
        spark, write_tables(tmp_path, documents=make_document_rows(rows))
    )
    assert sort_rows(result.drop("spans")) == sort_rows(
        expected_findings(*row) for row in rows
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    window_size = characters.window

    def entropy(window: str) -> float:
        return -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )

    values = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 64)], k=window_size + extra_length
            )
        )
        for extra_length in range(60)
    ]
    rows = (
        make_documents_df(spark, enumerate(values))
        .select("text", max_window_entropy(col("text"), characters))
        .collect()
    )
    for value, max_entropy in rows:
        assert max_entropy == pytest.approx(
            max(
                entropy(value[start : start + window_size])
                for start in range(len(value) - window_size + 1)
            ),
            abs=1e-9,
        )


def test_detects_random_keys_by_character_class(spark):
    rng = random.Random(5)
    alphabets = {
        "hex": "0123456789ABCDEF",
        "base32": CHARACTER_CLASSES[1].alphabet,
        "base64": string.ascii_letters + string.digits,
    }
    for name, alphabet in alphabets.items():
        keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
        findings = scan_texts(spark, [f"é {key}." for key in keys])
        assert (
            sum((f"entropy_{name}", key) in spans for key, spans in zip(keys, findings))
            >= 196
        )


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    padded = "A" * 300 + FAKE_SECRET + "A" * 300
    assert scan_texts(spark, [padded, "A1b" * 200]) == [
        [("entropy_base64", padded)],
        [],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/QuickHTTPZebra_with_2_foxes",
        "sphinx_of_black_quartz_judge_my_vow",
        "123e4567-f89b-4cda-a056-8b66d4c7f9e0",
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
    ]
    assert all(scan_texts(spark, false_positives, ScannerConfig(allow_list=())))
    assert not any(scan_texts(spark, false_positives))
    assert scan_texts(spark, ["password=changeme"]) == [[("assign", "changeme")]]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    redacted_by_text = {
        f'😀 token = "{"0a1b2c" * 5}" and {FAKE_SECRET}': '😀 token = "[REDACTED]" and [REDACTED]',
        f"{FAKE_SECRET} é": "[REDACTED] é",
        "secret:hunter22 " * 20_000: "secret:[REDACTED] " * 20_000,
    }
    docs = with_colliding_columns(
        make_documents_df(spark, [*enumerate(redacted_by_text, 20), *EDGE_CASE_ROWS])
    )
    expected = [
        (row.doc_id, redacted_by_text.get(row.text, row.text), *row[2:])
        for row in docs.collect()
    ]
    assert redact_secrets(docs).dtypes == docs.dtypes
    assert sort_rows(redact_secrets(docs)) == sort_rows(expected)


def test_length_is_recomputed_only_for_redacted_texts(spark):
    docs = make_documents_df(
        spark, [(1, FAKE_SECRET), (2, "plain"), (3, None)]
    ).withColumn("n_chars", lit(-1))
    assert sort_rows(
        redact_secrets(docs, length_column="n_chars").select("doc_id", "n_chars")
    ) == [(1, 10), (2, -1), (3, -1)]


def test_empty_input_returns_no_findings(spark):
    assert (
        scan_texts(spark, []) == []
        and redact_secrets(make_documents_df(spark, [])).collect() == []
    )


def test_scans_generated_documents_without_python_udfs_or_shuffle(spark, data_dir):
    result = secret_findings(spark, f"{data_dir}/sf0.01")
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)
    rows = read_stored_rows(f"{data_dir}/sf0.01", "documents", "doc_id", "text")
    assert sort_rows(result.drop("spans")) == sort_rows(
        expected_findings(*row) for row in rows
    )
