"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re

from pyspark.sql import functions as F

from gleaner.llm import queries
from gleaner.llm.secret_scan import RULES, SECRET, find_secrets, redact_secrets
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, collect_ids_and_texts
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_sorted_rows,
    read_stored_rows,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
KEY = "Made/Up+" * 5
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    ACCESS_ID,
    "AKIASHORT",
    KEY,
    HEX,
    HEX[1:],
    "Password = 'made-up-1'",
    "token=abcd",
    "token=",
    "API_KEY:",
    'secret":"',
    "pwd=1234",
    "user: someone",
    "host=db.example",
    "https://a.example/",
    "\n\n",
    "\n \r\n",
    "\n",
    " ",
    " ",
    " ",
    "😀é",
    "ſecret=12345678",
    "some words in between ",
]


def expected_findings(text, max_distance, with_labels=False):
    text, candidates = text or "", []
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f"{rule.label}({rule.value})", text, re.ASCII):
            is_strong, is_weak = (
                min_length is not None and len(match[1]) >= min_length
                for min_length in rule[-2:]
            )
            if is_strong or is_weak:
                paragraph = sum(offset < match.start(1) for offset in paragraph_breaks)
                reported_start = match.start(0 if is_strong and with_labels else 1)
                candidates.append(
                    (
                        reported_start,
                        rule_index,
                        *match.span(1),
                        rule,
                        is_strong,
                        paragraph,
                    )
                )
    findings = []
    for reported_start, _, start, end, rule, is_strong, paragraph in sorted(candidates):
        nearby_rules = (
            r
            for *_, s, e, r, _, p in candidates
            if p == paragraph and max(s - end, start - e) <= max_distance
        )
        if is_strong or any(
            (rule.role == SECRET) != (other.role == SECRET) for other in nearby_rules
        ):
            kind = rule.kind if is_strong else f"linked_{rule.kind}"
            findings.append((reported_start, end, kind, rule.role, is_strong))
    return findings


def test_findings_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(400)]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (1, f"{HEX} " * 20_000),
        *EDGE_CASE_DOCS,
    ]
    actual = find_secrets(make_docs_df(spark, docs), reach=12).collect()
    expected = [(doc_id, expected_findings(text, 12)) for doc_id, text in docs]
    assert_same_rows(
        [(doc_id, list(map(tuple, findings))) for doc_id, findings in actual], expected
    )
    assert (
        len({finding[2] for _, findings in expected for finding in findings})
        == len(RULES) + 1
    )


def test_weak_matches_are_redacted_only_near_complementary_match(spark):
    padding = " " * 201
    cases = {
        KEY: KEY,
        "user=someone https://a.example": "user=someone https://a.example",
        f"😀 {ACCESS_ID}\n{KEY} é": "😀 #\n# é",
        f"{ACCESS_ID}\n\n{KEY}": f"#\n\n{KEY}",
        f"{ACCESS_ID}{padding}{KEY}": f"#{padding}#",
        f"{ACCESS_ID}{padding[1:]}{KEY}": f"#{padding[1:]}#",
        "host=db.example;pwd=1234;": "host=#;pwd=#;",
        f"\N{BOM}token = '{HEX}'{HEX}\N{BOM}": "\N{BOM}token = '#'#\N{BOM}",
        f"{HEX} " * 20_000: "# " * 20_000,
    }
    redacted_df = redact_secrets(
        make_docs_df(spark, [*enumerate(cases), *EDGE_CASE_DOCS]), mask="#"
    )
    assert_same_rows(
        collect_ids_and_texts(redacted_df),
        [*enumerate(cases.values()), *EDGE_CASE_DOCS],
    )


def test_matches_are_linked_across_whole_paragraph_by_default(spark):
    # Fake credential block for this test.
    template = (
        '{{"SecretAccessKey": "{}",\n"SessionToken": "{}",\n"AccessKeyId": "{}"}}'
    )
    rng, texts = random.Random(1), [template.format(KEY, "made-up." * 100, ACCESS_ID)]
    redacted_df = redact_secrets(make_docs_df(spark, enumerate(texts)), mask="#")
    assert collect_ids_and_texts(redacted_df) == [(0, template.format("#", "#", "#"))]

    texts += ["".join(rng.choices([*FRAGMENTS, " " * 5000], k=25)) for _ in range(200)]
    actual = find_secrets(make_docs_df(spark, enumerate(texts))).collect()
    expected = [(i, expected_findings(text, math.inf)) for i, text in enumerate(texts)]
    assert_same_rows(
        [(doc_id, list(map(tuple, findings))) for doc_id, findings in actual], expected
    )


def test_max_link_distance_boundary_is_exact(spark):
    padding = " " * 201
    docs_df = make_docs_df(
        spark,
        [(0, f"{ACCESS_ID}{padding}{KEY}"), (1, f"{ACCESS_ID}{padding[1:]}{KEY}")],
    )
    redacted_df = redact_secrets(docs_df, mask="#", reach=200)
    assert_same_rows(
        collect_ids_and_texts(redacted_df),
        [(0, f"#{padding}{KEY}"), (1, f"#{padding[1:]}#")],
    )


def test_updates_n_chars_only_for_redacted_text(spark):
    docs_df = make_docs_df(spark, [(1, HEX), (2, "clean")]).withColumn(
        "n_chars", F.lit(99).cast("long")
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df.select("text", "n_chars")) == [
        ("[REDACTED]", 10),
        ("clean", 99),
    ]


def test_empty_input(spark):
    assert find_secrets(make_docs_df(spark, [])).collect() == []


def test_findings_report_on_generated_data(spark):
    expected = []
    for row in read_stored_rows(data_dir("sf0.01"), "documents"):
        findings = expected_findings(row["text"], math.inf, with_labels=True)
        spans = [f"{kind}:{start}:{end}" for start, end, kind, *_ in findings]
        counts = (
            sum(finding[2] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        )
        strong_spans = ",".join(span for span in spans if not span.startswith("linked"))
        expected.append(
            (row["doc_id"], *counts, sha256(strong_spans.encode()), ",".join(spans))
        )
    assert_same_rows(
        collect_sorted_rows(queries.secret_findings(spark, data_dir("sf0.01"))),
        expected,
    )


def test_report_starts_strong_assignment_span_at_keyword(spark, tmp_path):
    docs = [(0, f'😀 Token = "{HEX}"'), (1, "user=someone token=abcd")]
    make_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    strong_spans = "assign:2:43,hex:11:43"
    assert collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (0, 1, 0, 1, sha256(strong_spans.encode()), strong_spans),
        (1, 0, 0, 0, sha256(b""), "linked_account:5:12,linked_assign:19:23"),
    ]
