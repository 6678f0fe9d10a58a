"""Test running the corpus reports from the CLI with report-specific options."""

import pandas as pd
import pytest

from shelfwise.__main__ import discover_jobs, main
from shelfwise.llm import queries
from tests.llm import corpora


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], [queries])
    assert len(discover_jobs([queries]).keys() & capsys.readouterr().out.split()) == 10


def test_parses_json_options(spark, tmp_path):
    first = corpora.make_prose(1, 12)
    second = corpora.make_prose(2, 12)
    passage = corpora.make_prose(3, 96)
    rows = [
        (n, f"{prefix} {passage}", "en", "web", 0)
        for n, prefix in enumerate([first, second])
    ]
    options = ["--chunking", '{"sentences": true}', "--result", f"{tmp_path}/result"]
    main(["deduplicated_lines", corpora.write(tmp_path, rows, []), *options], [queries])
    result = pd.read_parquet(tmp_path / "result").sort_values("doc_id")
    assert list(result["text"]) == [f"{first} {passage}", second]


@pytest.mark.parametrize("bound", ["--texts-per-label", "--blocks-per-text"])
def test_rejects_zero_training_sample_size(spark, odd_dir, bound):
    with pytest.raises(ValueError, match="must be positive"):
        main(["quality_scores", odd_dir, bound, "0"], [queries])
