"""Test every operator on nulls, duplicate rows, long texts, empty input and extra columns."""

import pickle
from collections import Counter
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe,
    decontamination,
    jaccard,
    language_id,
    licenses,
    line_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)
from shelfwise.llm.tables import read_table
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_ROWS, with_clashing_columns

OPERATORS = {
    "language": lambda docs, _: language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    ),
    "lines": lambda docs, _: line_dedup.remove_repeated_chunks(docs),
    "leaks": lambda docs, read: decontamination.flag_contamination(
        docs, read("benchmark")
    ),
    "bpe": lambda docs, _: bpe.decode(
        bpe.encode(docs, bpe.load_encoding()), bpe.load_encoding()
    ),
    "rules": lambda docs, _: quality_rules.apply_quality_rules(
        docs, quality_rules.language_references(docs)
    ),
    "counts": lambda docs, _: token_counts.count_section_tokens(
        docs, bpe.load_encoding()
    ),
    "classifier": lambda docs, read: quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_classifier(docs, read("labels"))
    ),
    "jaccard": lambda docs, _: jaccard.group_near_duplicates(docs),
    "licenses": lambda docs, _: licenses.scan_licenses(docs),
    "shards": lambda docs, _: sharding.assign_shards(
        docs,
        sharding.fit_kd_tree(docs, ["lang", "n_chars"], F.length("text"), max_shards=4),
    ),
}
REPLACED_COLUMNS = {
    "language": {"lang_pred"},
    "leaks": {"N_WORDS"},
    "bpe": {"n_tokens"},
    "rules": {"N_WORDS", "kept"},
    "counts": {"n_tokens"},
    "jaccard": {"component_id"},
    "licenses": {"license"},
    "shards": {"shard"},
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, odd_dir, name):
    def read(table):
        return with_clashing_columns(read_table(spark, odd_dir, table))

    result = OPERATORS[name](read("documents"), read).toArrow()
    rows = [tuple(row.values()) for row in result.select(range(5)).to_pylist()]
    assert Counter(rows) == Counter(EDGE_CASE_ROWS)
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    preserved = {
        column for column in result.column_names if result[column][0].as_py() == "mine"
    }
    assert preserved == set(CLASHING_NAMES) - REPLACED_COLUMNS.get(name, set())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, odd_dir, name):
    def read(table):
        return read_table(spark, odd_dir, table).where("xxhash64(*) = 0")

    assert OPERATORS[name](read("documents"), read).collect() == []


@pytest.mark.parametrize("name", ["language", "bpe", "counts", "classifier"])
def test_broadcasts_do_not_require_package_on_executors(spark, odd_dir, name):
    context = spark.sparkContext
    read = partial(read_table, spark, odd_dir)
    with mock.patch.object(context, "broadcast", wraps=context.broadcast) as spy:
        OPERATORS[name](read("documents"), read)
    values = [call.args[0] for call in spy.call_args_list]
    assert all(
        isinstance(v, bytes) or b"shelfwise" not in pickle.dumps(v) for v in values
    )


@pytest.mark.parametrize("name", ["leaks", "rules", "shards"])
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, odd_dir, monkeypatch, name
):
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    for action in "checkpoint", "collect":
        monkeypatch.setattr(df_class, action, capture_plan(getattr(df_class, action)))
    docs = read_table(spark, odd_dir, "documents").where("doc_id < 100")
    OPERATORS[name](docs, lambda table: read_table(spark, odd_dir, table)).collect()
    for node in "Python", "Pandas", "Arrow", "Cartesian", "NestedLoop":
        assert node not in "".join(plans)
