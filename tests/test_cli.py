from pathlib import Path

import pytest

from coursecast import cli
from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.plans import sql
from tests.made_up import write_tables
from tests.support import rows, make_view_events


def test_help_and_readme_list_every_job():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert set(sql.names()) < set(cli.discover_jobs())
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        {
            "train_events": make_view_events(
                SECONDS_PER_DAY, 4 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY
            )
        },
    )
    options = ["--window-days", "3", "--cohort-cutoff", "1970-01-02"]
    options += ["--save", f"{tmp_path}/result"]
    cli.main(["cohort_filter", "--data-dir", data_dir, *options])
    assert "min_timestamp" in capsys.readouterr().out
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "viewed") == [(2,)]


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit):
        cli.main(["action_domain", "--data-dir", "logs", "--max-trials", "3"])


def test_job_accepts_job_specific_options_and_recipe_name(spark, odd_dir, tmp_path):
    options = [
        "--recipe",
        "base_forest",
        "--parameter",
        "num_trees",
        "--values",
        "1",
        "3",
    ]
    options += ["--num-folds", "2", "--save", f"{tmp_path}/curve"]
    cli.main(["validation_curve", "--data-dir", odd_dir, *options])
    assert rows(spark.read.parquet(f"{tmp_path}/curve"), "num_trees") == [(1,), (3,)]
