import pytest
from pyspark.errors import AnalysisException

from tabulearn.__main__ import main
from tabulearn.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tabulearn.__main__.create_session", lambda _: spark)


def test_list_prints_all_jobs_and_options(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line for line in lines if not line.startswith(" ")] == list(JOBS)
    assert "    options: country='USA'" in lines


def test_run_applies_options_and_previews_result(awkward_dir, capsys):
    main(["run", "people_in_country", awkward_dir, "--set", "country=XAD"])
    assert "Fay Roe" in capsys.readouterr().out


def test_output_is_partitioned_and_never_overwritten(awkward_dir, tmp_path):
    output_dir = tmp_path / "shards"
    command = [
        "run",
        "range_shards",
        awkward_dir,
        "--set",
        "shards=2",
        "--output",
        str(output_dir),
    ]
    main([*command, "--partition-by", "shard"])
    assert sorted(path.name for path in output_dir.glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_rejects_unknown_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "class_counts", awkward_dir, "--set", "k=3"])
    assert "class_counts has no option k" in capsys.readouterr().err


def test_reports_missing_required_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "score_with_model", awkward_dir])
    assert "score_with_model needs --set model=" in capsys.readouterr().err
