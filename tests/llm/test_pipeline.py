"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from gleaner.llm.corpus import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_random_words,
    make_docs_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

CLEAN_DOCS = [(i, random_text(i, 60)) for i in range(100)]
TOXIC_DOCS = [(i, f"{random_text(i, 60)} you idiot") for i in range(100, 140)]
DUPLICATE_DOCS = [
    (140, CLEAN_DOCS[0][1].upper()),
    (141, replace_random_words(CLEAN_DOCS[1][1], 0, 1)),
    (-4, random_text(902, 70)),
]
CONTAMINATED_DOCS = [(142, f"{random_text(142, 60)} {random_text(500, 12)}")]
# The password is fake.
WITH_SECRET = (143, "my password=made-up-1 here")
MASKED = (143, "my password=[REDACTED] here")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    retained_docs = CLEAN_DOCS + list(set(EDGE_CASE_DOCS))
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    tables = {
        "documents": make_docs_df(
            spark,
            [
                *retained_docs,
                *TOXIC_DOCS,
                *DUPLICATE_DOCS,
                *CONTAMINATED_DOCS,
                WITH_SECRET,
            ],
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, random_text(500, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    original_materialize = corpus_pipeline.materialize_and_release
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_and_release", materialize_spy)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    extra_docs_by_stage = [
        [*DUPLICATE_DOCS, *CONTAMINATED_DOCS, WITH_SECRET],
        [*CONTAMINATED_DOCS, WITH_SECRET],
        [WITH_SECRET],
        [MASKED],
    ]
    for stage_df, extra_docs in zip(
        stage_outputs[:-1], extra_docs_by_stage, strict=True
    ):
        assert (
            stage_df.dtypes
            == read_corpus_table(spark, str(tmp_path), "documents").dtypes
        )
        assert_same_rows(collect_ids_and_texts(stage_df), retained_docs + extra_docs)
    packed_doc_ids = collect_sorted_rows(
        packed_df.filter("piece = 0 AND sequence_id >= 0").select("doc_id")
    )
    assert_same_rows(
        packed_doc_ids, [(doc_id,) for doc_id, _ in [*retained_docs, MASKED]]
    )


def test_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string",
        "labels": "doc_id long, toxic int",
    }
    for name, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
