"""End-to-end tests for the corpus pipeline stages. The abusive texts are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from campusworks.llm.pieces import load_piece_model
from campusworks.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows, apply_random_edits, random_text
from tests.support.compare import rows
from tests.support.data import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected string, n_hit string"


def write_tables(spark, data_dir, corpus, labels, benchmark_items):
    document_rows = [
        (doc_id, text, None, "web", None if text is None else len(text), "mine", "mine")
        for doc_id, text in corpus
    ]
    make_df(spark, DOCUMENTS_SCHEMA, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    repeated_block = "\n".join(random_text(500 + line, 6) for line in range(30))
    question = random_text(600, 20)
    corpus = [
        (doc_id, random_text(doc_id, 25) + " moron" * (doc_id % 4 == 0))
        for doc_id in range(80)
    ]
    corpus += [
        (100, repeated_block),
        (101, repeated_block),
        (102, f"{random_text(700, 90)}\n{repeated_block}"),
    ]
    corpus += [
        (110, random_text(800, 200)),
        (111, apply_random_edits(random_text(800, 200), 0, 2)),
        (120, f"{random_text(900, 50)} {question}"),
    ]
    corpus += [(121, f"{random_text(901, 500)} {question}"), *EDGE_CASE_ROWS]
    write_tables(
        spark,
        data_dir,
        corpus,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(60)],
        [(1, question)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [doc_id for doc_id, _ in corpus]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 80, 4), [101], [111, 9005], [120]]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        output_rows = rows(docs_df)
        assert docs_df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes[:5]
        assert sort_rows(row[0] for row in output_rows) == sort_rows(remaining_ids)
        assert all(
            n_chars == (None if text is None else len(text))
            for _, text, _, _, n_chars in output_rows
        )

    assert [row[0] for row in output_rows if row[:2] not in corpus] == [102]
    encoded = corpus_pipeline.encode(spark, docs_df, data_dir).toArrow()
    decoded = load_piece_model().decode(pa.concat_arrays(encoded["token_ids"].chunks))
    assert sort_rows(decoded.to_pylist()) == sort_rows(
        row[1] for row in output_rows
    ) and all(encoded["round_trip"].to_pylist())


def test_full_run_keeps_and_encodes_duplicate_with_smallest_id(spark, data_dir):
    corpus = [
        (3, random_text(1, 60)),
        (2, random_text(1, 60)),
        (4, random_text(2, 60)),
        (5, None),
    ]
    write_tables(spark, data_dir, corpus, [], [(1, random_text(2, 13))])
    assert sort_rows(
        rows(corpus_pipeline.run(spark, data_dir).select("doc_id", "round_trip"))
    ) == [(2, True), (5, True)]


def test_missing_tokenizer_fails_before_any_stage_runs(spark, data_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", data_dir)
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, data_dir)


def test_pipeline_handles_empty_tables(spark, data_dir):
    write_tables(spark, data_dir, [], [], [])
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.count() == 0 and "token_ids" in result_df.columns
