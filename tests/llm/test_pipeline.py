"""Test the corpus pipeline stages in sequence, including edge cases and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hpcledger.llm.tables import read_table, materialise_parquet
from tests.llm.corpora import table, with_clashing_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_only_expected_data(spark, data_dir, tmp_path):
    labelled = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    clean_docs = labelled.filter(
        "quality = 1 AND n_chars BETWEEN 1500 AND 2500 AND text NOT RLIKE '[0-9]'"
    )
    clean_docs = corpus_pipeline.drop_benchmark_copies(spark, clean_docs, data_dir)
    text_a, text_b, text_c = (row.text for row in clean_docs.orderBy("doc_id").take(3))
    benchmark_text = max(
        (row.text for row in read_table(spark, data_dir, "benchmark").collect()),
        key=len,
    )
    # The low-quality text and the email address are synthetic test data.
    texts = [
        text_a,
        text_a,
        f"{text_a} more",
        "!! ".join(text_b.upper().split()),
        f"{text_b} {benchmark_text}",
        f"{text_c} kim@example.org",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (6, None, None, None, None), (7, "", "en", "web", 0)]

    docs = with_clashing_columns(table(spark, rows, SCHEMA))
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise_parquet(stage(spark, docs, data_dir), str(tmp_path / name))
        stage_outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
        assert docs.dtypes == input_dtypes + [("copy", "bigint")] * (name == "mixing")

    assert [row.doc_id for row in stage_outputs["quality"]] == [0, 0, 1, 2, 4, 5, 6, 7]
    assert [row.doc_id for row in stage_outputs["near_dedup"]] == [0, 4, 5, 6, 7]
    assert [row.doc_id for row in stage_outputs["decontamination"]] == [0, 5, 6, 7]
    redacted = [(row.text, row.n_chars) for row in stage_outputs["pii"]]
    assert redacted == [
        (text_a, len(text_a)),
        (f"{text_c} [EMAIL]", len(text_c) + 8),
        (None, None),
        ("", 0),
    ]
    copies = Counter(row.doc_id for row in stage_outputs["mixing"])
    assert sorted([copies[0], copies[5]]) == [1, 2]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    materialise_parquet(
        table(spark, [(1, "a", "en", "web", 1)], SCHEMA),
        str(tmp_path / "documents.parquet"),
    )

    def run_with_suffixes(first, second):
        def make_stage(suffix):
            return lambda _, docs, __: docs.withColumn("text", F.concat("text", suffix))

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", make_stage(first)), ("second", make_stage(second))],
        )
        return corpus_pipeline.run(
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )

    with pytest.raises(Exception, match="broke off"):
        run_with_suffixes(F.lit("b"), F.raise_error(F.lit("broke off")))
    assert [
        row.text for row in run_with_suffixes(F.lit("not again"), F.lit("c")).collect()
    ] == ["abc"]

    table(spark, [(2, "z", "en", "web", 1)], SCHEMA).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(
        row.text for row in run_with_suffixes(F.lit("1"), F.lit("2")).collect()
    ) == ["a12", "z12"]


def test_stages_handle_long_text_duplicate_ids_and_existing_copy_column(
    spark, data_dir, tmp_path
):
    labelled = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    clean_docs = labelled.filter(
        "quality = 1 AND lang = 'en' AND text NOT RLIKE '[0-9@]'"
    )
    long_text = "\n".join(sorted(row.text for row in clean_docs.collect()) * 3)
    rows = [(1, f"{long_text} {suffix}", "en", "web", 0) for suffix in ("b", "a", "c")]
    docs = table(spark, rows, SCHEMA).withColumn("copy", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise_parquet(stage(spark, docs, data_dir), str(tmp_path / name))
    assert len(long_text) > 200_000 and {row[:-1] for row in docs.collect()} == {
        (*rows[1], "own")
    }


def test_empty_input_returns_empty_output(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], SCHEMA), data_dir).collect() == []
