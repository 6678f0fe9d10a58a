"""Tests for each pipeline stage and for recovery from interrupted runs and executor loss."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_sorted_rows, stop_during_write
from tests.llm import corpora
from tests.llm.corpora import make_lines, make_prose, with_clashing_columns
from tests.test_lost_executors import lose_executor_before_each_action

PASSAGE = make_lines("passage", 5, 20)
ARTICLE = make_prose("article", 200)
QUESTION = make_prose("question", 25)
# Synthetic documents. Apart from the clean ones, each targets a specific stage.
TEXTS = {
    **{n: make_prose(n, 40) for n in range(20)},
    30: "1234 5678",
    31: "\n".join([make_prose(31, 30), *PASSAGE]),
    32: "\n".join([make_prose(32, 30), *PASSAGE, make_prose(-32, 30)]),
    33: ARTICLE,
    34: ARTICLE,
    35: f"{ARTICLE} Updated today.",
    36: f"{make_prose(36, 30)} {QUESTION}",
}


def read_stage_output(run_dir, stage):
    (success_marker,) = (run_dir / stage).rglob("_SUCCESS")
    return pd.read_parquet(success_marker.parent).set_index("doc_id")


def test_stage_outputs_are_correct_after_interruption_and_executor_loss(
    spark, encoding, tmp_path, monkeypatch
):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in TEXTS.items()]
    rows += [(n, make_prose(n, 40, "fr"), "fr", "web", 0) for n in range(40, 60)]
    data_dir = corpora.write(tmp_path, rows, [(1, QUESTION)])
    run_dir = tmp_path / "run"
    with stop_during_write(2):
        corpus_pipeline.run(spark, data_dir, str(run_dir))
    lose_executor_before_each_action(spark, monkeypatch)
    result_df = corpus_pipeline.run(spark, data_dir, str(run_dir))

    expected_ids = {row[0] for row in rows}
    for (stage, _), dropped_id in zip(
        corpus_pipeline.STAGES, [30, 34, 35, 36, None], strict=True
    ):
        expected_ids -= {dropped_id}
        assert sorted(read_stage_output(run_dir, stage).index) == sorted(expected_ids)
    deduped_doc = read_stage_output(run_dir, "line_dedup").loc[32]
    assert deduped_doc["text"] == f"{make_prose(32, 30)}\n{make_prose(-32, 30)}"
    assert deduped_doc["n_chars"] == len(deduped_doc["text"])
    for row in result_df.collect():
        assert row.round_trip and row.token_ids == encoding.encode_ordinary(row.text)
        assert row.doc_id == 32 or row[:5] in rows


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_known_languages, {100, 101, 102, 103}),
        (corpus_pipeline.remove_repeated_lines, set()),
        (corpus_pipeline.drop_near_duplicates, set()),
        (corpus_pipeline.drop_benchmark_leaks, {202}),
        (corpus_pipeline.encode_tokens, set()),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_dir, stage, dropped
):
    docs_df = with_clashing_columns(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    result_df = stage(spark, docs_df, odd_dir)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    ids = [row[0] for row in collect_sorted_rows(result_df.select("doc_id"))]
    # Language detection on the edge-case fragments is model-dependent, so allow either outcome.
    ambiguous_ids = (
        set(range(104, 109)) if stage is corpus_pipeline.keep_known_languages else set()
    )
    assert {row[0] for row in corpora.EDGE_CASE_ROWS} - set(
        ids
    ) - ambiguous_ids == dropped
    n_copies = 1 if stage is corpus_pipeline.drop_near_duplicates else 2
    assert (ids.count(200), ids.count(201)) == (n_copies, 2)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert_same_rows(corpus_pipeline.run(spark, corpora.write(tmp_path, [], [])), [])
