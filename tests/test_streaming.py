"""Test that streams match batch results regardless of arrival order, batching or restarts."""

import shutil
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.plans import recommendation
from shelfwise.plans.preparation_sql import PRODUCT_FEATURES_SQL
from shelfwise.sources.tables import StoredTable
from shelfwise.streaming import catalog, shoppers
from shelfwise.streaming.runner import Pace
from shelfwise.streaming.shoppers_sql import HOURLY_DEMAND_SQL
from tests import slow_pages
from tests.helpers import assert_same_rows, run_duckdb, stop_during_write, table_rows


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Return a runner that streams shuffled rows as four files, with one mid-batch failure."""

    def run(job, table_name, fail_at):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        shutil.copytree(
            awkward_dir,
            data_dir,
            ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
        )
        (data_dir / f"{table_name}.parquet").mkdir()
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        indices_by_file = np.array_split(
            np.random.default_rng(0).permutation(len(source_table)), 4
        )

        def add_files_and_run(*file_ids):
            for file_id in file_ids:
                path = data_dir / f"{table_name}.parquet" / f"{file_id}.parquet"
                pq.write_table(source_table.take(indices_by_file[file_id]), path)
            return job(spark, str(data_dir), output_dir, Pace(files_per_batch=1))

        add_files_and_run(0)
        with stop_during_write(fail_at):
            add_files_and_run(1, 2)
        add_files_and_run(3)
        return add_files_and_run()

    return run


def read_quarantine(spark, tmp_path, table_name, schema):
    return StoredTable(spark, f"{tmp_path}/output/{table_name}", schema).read()


def expected_catalog(data_dir):
    cards_by_product = defaultdict(list)
    for card in slow_pages.all_cards(data_dir):
        cards_by_product[card[2]].append(card)
    return [
        (*cards[-1][2:-1], cards[0][-1], cards[-1][-1], len(cards))
        for cards in cards_by_product.values()
    ]


def expected_surveys(data_dir):
    return [
        (pdt_id, pos, *answer, fetch_id, crawled_at)
        for answers in slow_pages.get_latest_surveys(data_dir).values()
        for fetch_id, pos, pdt_id, *answer, crawled_at in answers
    ]


def expected_health(data_dir):
    counts_by_window = defaultdict(Counter)
    for fetch in table_rows(data_dir, "product_pages"):
        reason, answers = slow_pages.parse_survey_fetch(fetch)
        status = {"no_html": "failed", None: "good" if answers else "empty"}.get(
            reason, "rejected"
        )
        hour = fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)
        for start in hour, hour - timedelta(hours=1):
            counts_by_window[start][status] += 1
    return [
        (
            start,
            counts.total(),
            counts["failed"],
            counts["rejected"],
            counts["empty"],
            n_errors / counts.total(),
        )
        for start, counts in counts_by_window.items()
        for n_errors in [counts["failed"] + counts["rejected"]]
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (catalog.stream_current_catalog, expected_catalog),
        (catalog.stream_current_surveys, expected_surveys),
        (catalog.stream_crawl_health, expected_health),
    ],
)
def test_page_streams_in_one_batch(spark, any_dir, job, expected):
    assert_same_rows(job(spark, any_dir), expected(any_dir))


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_dir):
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            catalog.stream_crawl_health, spark, awkward_dir, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        was_running = not future.done()
        query.stop()
    assert was_running
    assert_same_rows(future.result(), expected_health(awkward_dir))


def test_current_catalog(run_roughly, awkward_dir):
    result_df = run_roughly(catalog.stream_current_catalog, "listing_pages", fail_at=2)
    assert_same_rows(result_df, expected_catalog(awkward_dir))


def test_current_surveys(spark, run_roughly, awkward_dir, tmp_path):
    result_df = run_roughly(catalog.stream_current_surveys, "product_pages", fail_at=2)
    assert_same_rows(result_df, expected_surveys(awkward_dir))
    fetches = table_rows(awkward_dir, "product_pages")
    rejection_reasons = [
        (fetch["fetch_id"], slow_pages.parse_survey_fetch(fetch)[0])
        for fetch in fetches
    ]
    rejected_df = read_quarantine(
        spark, tmp_path, "live_rejected_pages", "fetch_id bigint, reason string"
    )
    assert_same_rows(rejected_df, [row for row in rejection_reasons if row[1]])


def test_product_features(run_roughly, awkward_dir):
    result_df = run_roughly(catalog.stream_product_features, "review_detail", fail_at=1)
    assert_same_rows(result_df, run_duckdb(awkward_dir, PRODUCT_FEATURES_SQL))


def test_crawl_health(run_roughly, awkward_dir):
    result_df = run_roughly(catalog.stream_crawl_health, "product_pages", fail_at=2)
    assert_same_rows(result_df, expected_health(awkward_dir))


def test_hourly_demand(run_roughly, awkward_dir):
    result_df = run_roughly(
        shoppers.stream_hourly_demand, "shopper_requests", fail_at=2
    )
    assert_same_rows(result_df, run_duckdb(awkward_dir, HOURLY_DEMAND_SQL))


def test_recommendations(spark, run_roughly, awkward_dir, tmp_path):
    result_df = run_roughly(
        shoppers.stream_recommendations, "shopper_requests", fail_at=2
    )
    batch_df = recommendation.recommend_products(spark, awkward_dir)
    valid_df = batch_df.filter("valid").drop("valid")
    assert_same_rows(result_df.drop("shopper_id", "requested_at"), valid_df)
    invalid_df = read_quarantine(
        spark, tmp_path, "invalid_requests", "request_id bigint"
    )
    assert_same_rows(invalid_df, batch_df.filter("NOT valid").select("request_id"))
    assert len(list(tmp_path.glob("output/live_ensemble/examples-*"))) == 1
