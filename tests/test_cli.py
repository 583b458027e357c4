import pytest

from reelmart.cli import all_jobs, main
from tests.deliveries import archive_bytes, land
from tests.helpers import assert_same_rows
from tests.worked_example import MOVIES, THEME_GROUPS, THEMES, YEAR_THEME_MART


def test_workflows_run_individually_and_rerun_end_to_end(spark, tmp_path):
    lookup_csv = "\n".join(
        map(",".join, [("THEME", "THEME_GROUP"), *THEME_GROUPS])
    ).encode()
    land(
        tmp_path,
        {
            "landing/archive.zip": archive_bytes(movies=MOVIES, themes=THEMES),
            "lookup": lookup_csv,
        },
    )

    def run_cli(command, *path_options):
        return main(
            [command, *[f"--{name}={tmp_path}/{name}" for name in path_options]]
        )

    assert [
        run_cli("ingest", "landing", "lake"),
        run_cli("publish", "lake", "warehouse"),
        run_cli("build", "warehouse", "lookup"),
    ] == [0] * 3
    assert_same_rows(spark.table("main.movies_by_year_theme"), YEAR_THEME_MART)

    land(
        tmp_path,
        {
            "landing/archive.zip": archive_bytes(
                movies=MOVIES[:4], themes=THEMES, actors=[(None, "Ann")]
            )
        },
    )
    assert run_cli("run", "landing", "lake", "warehouse", "lookup") == 1
    assert_same_rows(spark.table("main.movies_by_year_theme"), YEAR_THEME_MART[:3])
    assert (
        main(
            [
                "sql",
                f"--warehouse={tmp_path}/warehouse",
                f"--save={tmp_path}/themes",
                "TABLE raw.themes",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/themes"), THEMES)


def test_job_runs_with_parameters_and_saves_result(spark, catalogue, tmp_path):
    data_dir = catalogue(movies=MOVIES, themes=THEMES, theme_groups=THEME_GROUPS)
    assert (
        main(
            [
                "job",
                "movies_by_year_theme",
                f"--data-dir={data_dir}",
                "--set=max_year=2020",
                f"--save={tmp_path}/mart",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/mart"), YEAR_THEME_MART[:3])


def test_unknown_parameter_error_lists_valid_parameters(capsys):
    with pytest.raises(SystemExit):
        main(["job", "release_waves", "--data-dir=unused", "--set=gap=3"])
    assert "it has: gap_days" in capsys.readouterr().err


def test_lists_every_job_with_its_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs()) and all(
        line.endswith(".") for line in lines
    )
