"""Test running jobs by name from the command line."""

from pathlib import Path

import pytest

from shelfwise.__main__ import discover_jobs, main


def test_passes_options_to_job(spark, awkward_dir, tmp_path):
    options = [
        "--offset",
        "7",
        "--output-dir",
        str(tmp_path),
        "--result",
        f"{tmp_path}/result",
    ]
    main(["resume_product_crawl", awkward_dir, *options])
    assert spark.read.parquet(f"{tmp_path}/result").filter("NOT pending").count() == 7
    assert (tmp_path / "pending_urls").is_dir()


def test_prints_result_by_default(spark, awkward_dir, capsys):
    main(
        ["sql_query", awkward_dir, "--sql", "SELECT max(pdt_id) FROM labeled_products"]
    )
    assert "luxury" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch(spark, awkward_dir, capsys):
    main(["stream_crawl_health", awkward_dir, "--files-per-batch", "2"])
    assert "bad_share" in capsys.readouterr().out


def test_parses_settings_as_json(spark, awkward_dir, tmp_path):
    options = ["--settings", '{"tree_depth": 1}', "--result", f"{tmp_path}/result"]
    main(["decision_tree_rules", awkward_dir, *options])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_prints_default_output_dir(spark, awkward_dir, capsys):
    main(["product_features", awkward_dir])
    output_dir = capsys.readouterr().err.partition("--output-dir ")[2].split()[0]
    assert Path(output_dir, "features").is_dir()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
    assert {"load_listings", "stream_recommendations"} <= set(discover_jobs())


@pytest.mark.parametrize("document", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in text] == []
