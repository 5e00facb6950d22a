"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from gleaner.llm import near_dedup
from gleaner.llm.chosen_path import Forest, candidate_groups
from gleaner.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.brute_force import shingle_set, similar_pairs, min_connected_ids
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_random_words,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    shuffled_bytes,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def expected_groups(
    docs: list[tuple], shingle_words: int, threshold: str
) -> list[tuple]:
    doc_ids = [i for i, _ in docs]
    shingle_sets = [shingle_set(text, shingle_words) for _, text in docs]
    min_ids = min_connected_ids(doc_ids, similar_pairs(shingle_sets, threshold))
    return [
        (i, len(shingles), min_id, i == min_id)
        for i, shingles, min_id in zip(doc_ids, shingle_sets, min_ids)
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Build pairs above and below the threshold, a transitive chain, short texts and case variants."""
    texts = [
        replace_random_words(random_text(seed, 200), seed, n)
        for seed in range(60)
        for n in (0, 3 + seed % 4)
    ]
    texts.append(random_text(100, 200))
    for seed in range(40):
        texts.append(replace_random_words(texts[-1], seed, 3))
    texts += ["a b", "A\tB", "b a", "É", "é", "x " * 9, "x " * 5, "x " * 4]
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", random_text(901, 70)]
    return [*enumerate(reversed(texts)), *EDGE_CASE_DOCS]


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_docs()
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(make_docs_df(spark, docs))),
        expected_groups(docs, 5, "0.8"),
    )


def test_clusters_exceeding_leaf_size_stay_connected(spark, monkeypatch):
    """Cover a dense cluster, a star linked only via its original, and pairs within a sparse cluster."""
    texts = [replace_random_words(random_text(1, 150), seed, 1) for seed in range(150)]
    texts += [
        replace_random_words(random_text(2, 150), seed, 3) for seed in range(150)
    ] + [random_text(2, 150)]
    sparse_texts = [
        replace_random_words(random_text(3, 150), seed, 5) for seed in range(100)
    ]
    texts += sparse_texts + [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(sparse_texts[:40])
    ]
    docs = list(enumerate(texts + [random_text(4, 50)] * 200))

    def size_checked_groups(sets_df, forest):
        groups_df = candidate_groups(sets_df, forest)
        assert groups_df.groupBy("group").count().agg(F.max("count")).first()[0] <= 40
        return groups_df

    monkeypatch.setattr(near_dedup, "candidate_groups", size_checked_groups)
    result_df = find_near_duplicates(make_docs_df(spark, docs), leaf_size=16)
    assert_same_rows(collect_sorted_rows(result_df), expected_groups(docs, 5, "0.8"))


def test_finds_match_with_single_cluster_member(spark):
    """Edited copies have Jaccard similarity 0.860 to the page, but 0.848 to each copy with a footer."""
    page = random_text(5, 400)
    texts = [f"{page} {random_text(1000 + seed, 6)}" for seed in range(300)] + [page]
    for offset in range(3, 36, 3):
        words = enumerate(page.split())
        texts.append(
            " ".join(f"new{i}" if i % 40 == offset else word for i, word in words)
        )
    docs = list(enumerate(texts))
    expected = expected_groups(docs, 3, "0.85")
    assert {component for _, _, component, _ in expected} == {0}
    assert_same_rows(
        collect_sorted_rows(
            find_near_duplicates(make_docs_df(spark, docs), 3, 0.85, leaf_size=8)
        ),
        expected,
    )


def test_intra_cluster_join_is_exact_without_candidate_groups(spark, monkeypatch):
    def single_cluster(sets_df, forest):
        centre_df = sets_df.filter("first.key.doc_id = 0").selectExpr("set_id AS crowd")
        return centre_df.crossJoin(sets_df.select("set_id"))

    def empty_candidate_groups(sets_df, forest):
        return sets_df.selectExpr("set_id AS group", "set_id").limit(0)

    monkeypatch.setattr(near_dedup, "crowds", single_cluster)
    monkeypatch.setattr(near_dedup, "candidate_groups", empty_candidate_groups)
    rng = random.Random(0)
    texts = [random_text(6, 40)]
    for seed in range(400):
        words = replace_random_words(
            rng.choice(texts), seed % 5, rng.randrange(3)
        ).split()
        texts.append(
            " ".join(
                words[rng.randrange(3) :] + random_text(seed, rng.randrange(3)).split()
            )
        )
    docs = list(enumerate(texts))
    result_df = find_near_duplicates(make_docs_df(spark, docs), 3)
    assert_same_rows(collect_sorted_rows(result_df), expected_groups(docs, 3, "0.8"))


def test_text_is_shuffled_to_groups_once_despite_duplicate_rows(spark, monkeypatch):
    texts = [
        replace_random_words(random_text(seed, 2000), seed, n)
        for seed in range(20)
        for n in (0, 3)
    ]
    docs = [*enumerate(texts), (0, texts[2]), (None, None), (40, "")]
    docs += [(1, texts[1]), (None, replace_random_words(texts[4], 1, 2))] * 3
    original_confirmed_links = near_dedup._confirmed_links
    shuffle_sizes = []

    def confirmed_links_spy(candidates_df, *args):
        rows = []
        shuffle_sizes.append(
            shuffled_bytes(spark, lambda: rows.extend(candidates_df.collect()))
        )
        assert len(rows) == len({(row.group, row.set_id) for row in rows})
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    with settings(spark, NO_BROADCASTS):
        actual = collect_sorted_rows(find_near_duplicates(make_docs_df(spark, docs)))
    assert_same_rows(actual, expected_groups(docs, 5, "0.8"))
    assert shuffle_sizes[0] < 1.5 * shuffled_bytes(
        spark, make_docs_df(spark, docs).repartition("text").collect
    )


def test_deeper_levels_do_not_shuffle_unclustered_sets(spark):
    rng = random.Random(0)
    forest = Forest.for_recall(0.8, 0.9, 8)
    isolated_signatures = [rng.randbytes(2 * forest.coordinates) for _ in range(5000)]
    cluster_signatures = [
        bytes(2 * forest.coordinates - 8) + rng.randbytes(8) for _ in range(20)
    ]

    def measure_shuffle(signatures):
        rows = [(i, 100, signature) for i, signature in enumerate(signatures)]
        sets_df = spark.createDataFrame(
            rows, "set_id long, size long, signature binary"
        )
        return shuffled_bytes(
            spark, lambda: candidate_groups(sets_df, forest).collect()
        )

    with settings(spark, NO_BROADCASTS):
        assert measure_shuffle(
            isolated_signatures + cluster_signatures
        ) < 1.2 * measure_shuffle(isolated_signatures)


def test_keeps_one_row_per_group(spark):
    docs = make_near_duplicate_docs()
    expected = {
        doc for doc, row in zip(docs, expected_groups(docs, 5, "0.8")) if row[-1]
    }
    assert_same_rows(
        collect_ids_and_texts(drop_near_duplicates(make_docs_df(spark, docs))), expected
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        Forest.for_recall(0.8, 0.9, 64).trees < Forest.for_recall(0.8, 0.999, 64).trees
    )
    assert Forest.for_recall(1.0, 0.999, 64).trees == 1
    with pytest.raises(ValueError, match="recall"):
        Forest.for_recall(0.8, 1.0, 64)
