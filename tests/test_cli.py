"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from stargauge import cli
from stargauge.registry import get_all_jobs


def test_runs_job_with_options_and_writes_result(spark, awkward_data, tmp_path, capsys):
    table_arg = f"word_vectors={awkward_data}/word_vectors.parquet"
    cli.main(
        [
            "nearest_words",
            "--table",
            table_arg,
            "--word",
            "dog",
            "--top",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    assert "twin" in capsys.readouterr().out
    assert [
        row.word
        for row in spark.read.parquet(f"{tmp_path}/results/nearest_words").collect()
    ] == ["twin"]


def test_parser_infers_list_options_and_defaults_from_job_signature():
    options = cli.build_parser().parse_args(
        ["tfidf_linear_sweep", "--steps", "1", "2.5"]
    )
    assert (options.steps, options.max_iterations, options.output) == (
        [1.0, 2.5],
        1000,
        None,
    )


@pytest.mark.parametrize(
    "table", ["reviews", "revues=somewhere", "stop_words=somewhere"]
)
@pytest.mark.usefixtures("spark")
def test_invalid_or_missing_input_exits_with_usage_error(table):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["temporal_split", "--table", table])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert get_all_jobs().keys() <= set(re.findall(r"`(\w+)`", readme))
