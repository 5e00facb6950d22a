"""Test the word count jobs that read text files and write counts to an output directory."""

import pytest

from gleaner.plans.text import jobs
from gleaner.sources.delimited import read_lines
from tests.support import read_output_lines, collect_sorted_rows


@pytest.fixture
def corpus(tmp_path):
    corpus_dir = tmp_path / "corpus"
    (corpus_dir / "more").mkdir(parents=True)
    (corpus_dir / "a+b c.txt").write_bytes(b'a b a\r\n\r\n"Romeo," said\\JULIA2\n')
    (corpus_dir / "more" / "d.txt").write_bytes(b"\tJuliaRomeo a")
    return corpus_dir


def test_lines_are_read_with_their_file_names(spark, corpus):
    assert collect_sorted_rows(read_lines(spark, str(corpus))) == [
        ("a+b c.txt", ""),
        ("a+b c.txt", '"Romeo," said\\JULIA2'),
        ("a+b c.txt", "a b a"),
        ("d.txt", "\tJuliaRomeo a"),
    ]


def test_jobs_write_unquoted_counts_and_overwrite_output(spark, corpus, tmp_path):
    output = tmp_path / "counts"
    jobs.write_word_counts(spark, str(corpus), str(output))
    expected_lines = ['"Romeo,"\t1', "JuliaRomeo\t1", "a\t3", "b\t1", "said\\JULIA2\t1"]
    assert sorted(read_output_lines(output)) == expected_lines
    totals = jobs.sum_stored_keyword_counts(spark, str(output))
    assert collect_sorted_rows(totals) == [("julia", 2, 2), ("romeo", 2, 2)]

    jobs.write_keyword_counts(spark, str(corpus), str(output))
    assert sorted(read_output_lines(output)) == ["julia\t1", "romeo\t2"]


def test_stored_and_direct_counts_match_when_no_word_contains_both_keywords(
    spark, tmp_path
):
    variant_counts = {"JULIA.": 107, "Julia": 34, "Julia's": 12}
    variant_counts |= {"ROMEO.": 163, "Romeo": 115, "Romeo!": 35}
    (tmp_path / "play.txt").write_text(
        "".join(f"{w} and\n" * n for w, n in variant_counts.items())
    )
    text_path, counts_path, keywords_path = (
        str(tmp_path / name) for name in ("play.txt", "counts", "keywords")
    )
    jobs.write_word_counts(spark, text_path, counts_path)
    expected = [("julia", 153), ("romeo", 313)]
    assert (
        collect_sorted_rows(
            jobs.sum_stored_keyword_counts(spark, counts_path).drop("n_variants")
        )
        == expected
    )
    assert (
        collect_sorted_rows(jobs.write_keyword_counts(spark, text_path, keywords_path))
        == expected
    )


def test_rejects_output_dir_containing_input(spark, corpus):
    with pytest.raises(ValueError, match="lies inside the output"):
        jobs.write_word_counts(spark, str(corpus), f"file:{corpus.parent}/")
    assert (corpus / "more" / "d.txt").exists()
