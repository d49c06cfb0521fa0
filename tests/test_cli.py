import pytest

from casewise import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_runs_job_with_cli_options(spark, odd, tmp_path):
    output_args = [
        "--output-dir",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "result"),
    ]

    cli.main(["naive_bayes_job", odd, "--class-limit", "3", *output_args])

    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert spark.read.parquet(str(tmp_path / "out" / "metrics")).count() == 1


def test_prints_result_without_save_option(odd, capsys):
    cli.main(["label_index", odd])
    assert "with, comma" in capsys.readouterr().out


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


@pytest.mark.parametrize("option", ["--train-percent=120", "--smoothing=0", "--top=0"])
def test_invalid_option_exits_with_usage_error(odd, capsys, option):
    with pytest.raises(SystemExit):
        cli.main(["chi_square_selection", odd, option])
    assert "must" in capsys.readouterr().err
