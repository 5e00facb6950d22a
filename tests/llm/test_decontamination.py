"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from gleaner.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    redact_contaminated,
)
from tests.llm.brute_force import find_true_spans
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [
    (1, random_text(1, 30)),
    (10, random_text(1, 12)),
    (2, "Who's there?"),
    (2, "É, 42"),
    (3, None),
    (4, "?!"),
    (5, "solo"),
    (5, "solo"),
    (None, "no id here"),
    (6, random_text(905, 14)),
]
DOCS = [
    (1, f"Intro: {random_text(1, 30).upper().replace(' ', ',\n')}. Outro"),
    (2, random_text(1, 9)),
    (3, f"{random_text(1, 10)} gap {random_text(1, 10)}"),
    (4, " - who_s THERE, who's there! Nobody. É 42 but not é 42"),
    (5, "solo"),
    (5, "solo"),
    (None, "soloist solo"),
    (6, "No ID here, who's"),
    (7, "solo x " * 30_000),
    *EDGE_CASE_DOCS,
]


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_report(items):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 10], set()).add(item_id)
    for doc_id, text in DOCS:
        tokens, matched_ids = words(text), set()
        match_flags = [False] * len(tokens)
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tokens[start : start + length]):
                    match_flags[start : start + length] = [True] * length
                    matched_ids |= ids - {None}
        yield doc_id, len(tokens), sum(match_flags), find_true_spans(
            match_flags
        ), sorted(matched_ids)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS phrase"
    )


@pytest.mark.parametrize(
    ("items", "at_once"),
    [(BENCHMARK_ITEMS, 1000), (BENCHMARK_ITEMS[:2], 15), ([], 1000)],
)
def test_matches_brute_force_with_single_or_multiple_broadcasts(spark, items, at_once):
    report = detect_contamination(
        make_docs_df(spark, DOCS), benchmark(spark, items), broadcast_windows=at_once
    )
    actual = [
        (*row[:3], list(map(tuple, row.spans)), row.item_ids)
        for row in report.collect()
    ]
    assert_same_rows(actual, expected_report(items))


def test_drops_contaminated_documents(spark):
    clean_docs = [
        doc for doc, row in zip(DOCS, expected_report(BENCHMARK_ITEMS)) if not row[2]
    ]
    assert_same_rows(
        collect_ids_and_texts(
            drop_contaminated(make_docs_df(spark, DOCS), benchmark(spark))
        ),
        clean_docs,
    )


def test_redacts_only_matched_words(spark):
    expected_texts = [
        "Intro: Outro",
        random_text(1, 9),
        "gap ",
        " - Nobody. but not é 42",
        "",
        "",
        "soloist ",
    ]
    expected_texts += [
        "who's",
        "x " * 30_000,
        *(text for _, text in EDGE_CASE_DOCS[:-1]),
    ]
    expected_texts.append(
        EDGE_CASE_DOCS[-1][1].removeprefix(random_text(905, 14) + " ")
    )
    actual = collect_ids_and_texts(
        redact_contaminated(make_docs_df(spark, DOCS), benchmark(spark))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, text)
            for (doc_id, _), text in zip(DOCS, expected_texts, strict=True)
        ],
    )


def test_handles_empty_input(spark):
    assert (
        detect_contamination(make_docs_df(spark, []), benchmark(spark)).collect() == []
    )
