"""Test features against hand-computed values, and restarts of the jobs that write them."""

import pytest

from shelfwise.plans import preparation, preparation_sql, quality, quality_sql
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    write_input_files,
    collect_sorted_rows,
    run_duckdb,
    stop_during_write,
    table_rows,
    write_tables,
)

# Synthetic surveys, small enough to score by hand.
SURVEYS = {
    "101": {
        "발림성": {"좋음": 70, "보통": 30, "좋지않음": 0},
        "피부타입": {"건성": 20, "지성": 80},
        "자극도": {"순함": 100},
        "끈적임": {"없음": 0, "적당함": 60, "심함": 40},
        "향": {"좋음": 50, "보통": 50},
        "발색력": {"좋음": 100},
    },
    "102": {
        "발림성": {"좋지않음": 100},
        "피부타입": {"민감성": 100},
        "자극도": {"적당함": 100},
        "끈적임": {"없음": 100},
        "향": {"모름": 40, "보통": 60},
    },
    "103": {
        "피부타입": {"복합성": 100},
        "자극도": {"순함": 100},
        "끈적임": {"없음": 100},
        "향": {"좋음": 100},
    },
    "999": {"발림성": {"좋음": 100}},
}
PRICES = [
    ("101", 30_000),
    ("102", 20_000),
    ("102", 25_000),
    ("103", 45_000),
    ("104", 9_000),
]


@pytest.fixture
def worked_dir(tmp_path):
    answers = [
        (pdt_id, question, response, float(percent))
        for pdt_id, survey in SURVEYS.items()
        for question, percentages in survey.items()
        for response, percent in percentages.items()
    ]
    return write_tables(
        tmp_path,
        products=[
            (pdt_id, "name", "brand", price, 0, timestamp_at(0))
            for pdt_id, price in PRICES
        ],
        review_detail=[
            (*answer, pos, timestamp_at(0)) for pos, answer in enumerate(answers)
        ],
    )


def test_product_features_use_first_valid_answer(spark, worked_dir):
    assert collect_sorted_rows(preparation.product_features(spark, worked_dir)) == [
        ("101", 140, 200, 60, 100, 30_000.0, 1, 0, 0, 0),
        ("102", 0, 100, 200, 60, 22_500.0, 0, 0, 0, 1),
    ]


def test_feature_totals_weight_each_answer_once(spark, worked_dir):
    assert collect_sorted_rows(
        preparation.product_features_total(spark, worked_dir)
    ) == [
        ("101", 170, 200, 60, 150, 30_000.0, 0, 1, 0, 0),
        ("102", 0, 100, 200, 60, 22_500.0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("job", "sql", "n_writes"),
    [
        (preparation.refresh_features, preparation_sql.REFRESH_FEATURES_SQL, 5),
        (quality.compact_surveys, quality_sql.COMPACT_SURVEYS_SQL, 2),
    ],
    ids=["refresh_features", "compact_surveys"],
)
def test_restarts_and_reruns_are_idempotent(
    spark, awkward_dir, tmp_path, job, sql, n_writes
):
    expected = run_duckdb(awkward_dir, sql)
    for write_number in range(1, n_writes + 1):
        output_dir = str(tmp_path / str(write_number))
        with stop_during_write(write_number):
            job(spark, awkward_dir, output_dir)
        assert_same_rows(job(spark, awkward_dir, output_dir), expected)
    assert_same_rows(job(spark, awkward_dir, output_dir), expected)


def test_refresh_handles_overlapping_date_ranges(spark, awkward_dir, tmp_path):
    tables = {
        name: table_rows(awkward_dir, name) for name in ("products", "review_detail")
    }
    for now, since in [(-25, -30), (1, -168), (1_000, 24)]:
        snapshot = {
            name: [
                row.values() for row in rows if row["crawled_at"] < timestamp_at(now)
            ]
            for name, rows in tables.items()
        }
        snapshot_dir = write_tables(tmp_path / f"at {now}", **snapshot)
        result_df = preparation.refresh_features(
            spark, snapshot_dir, str(tmp_path), timestamp_at(since).date()
        )
        expected = run_duckdb(snapshot_dir, preparation_sql.PRODUCT_FEATURES_SQL)
        assert_same_rows(result_df.drop("outcome"), expected)


def test_late_arriving_rows_upsert_only_affected_products(spark, worked_dir, tmp_path):
    table_names = ("products", "review_detail")
    input_dir = tmp_path / "arriving"
    initial_tables = {
        n: [(*[*r.values()][:-1], timestamp_at(-99)) for r in table_rows(worked_dir, n)]
        for n in table_names
    }
    preparation.refresh_features(
        spark, write_input_files(input_dir, "first", **initial_tables), str(tmp_path)
    )
    data_dir = write_input_files(
        input_dir,
        "late",
        products=[("101", "name", "brand", 10_000, 0, timestamp_at(-100))],
        review_detail=[("103", "발림성", "보통", 25.0, 0, timestamp_at(-900))],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            preparation.refresh_features(spark, data_dir, str(tmp_path))
        ) == [
            ("101", 140, 200, 60, 100, 20_000.0, 1, 0, 0, 0, "refreshed"),
            ("102", 0, 100, 200, 60, 22_500.0, 0, 0, 0, 1, "kept"),
            ("103", 25, 200, 200, 200, 45_000.0, 0, 0, 1, 0, "inserted"),
        ]
    written_df = spark.read.parquet(str(max((tmp_path / "current_features").iterdir())))
    assert collect_sorted_rows(written_df.select("pdt_id")) == [("101",), ("103",)]
