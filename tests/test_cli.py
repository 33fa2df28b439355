"""Tests for the command-line interface."""

import pytest

from rosterpost.cli import main
from rosterpost.queries.catalog import QUERIES
from tests.support import bag


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(QUERIES)


def test_run_applies_options_and_saves_output(spark, small, tmp_path):
    main(
        [
            "run",
            "sampled_contacts",
            small,
            "--set",
            "n=7",
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "rows")).select("row_no").distinct().count()
        == 7
    )


def test_run_rejects_unsupported_query_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "member_roles", "anywhere", "--set", "seed=1"])
    assert "member_roles does not take seed" in capsys.readouterr().err


def test_gather_output_can_be_validated(spark, tmp_path):
    input_dir = tmp_path / "inbox" / "member_enrolments"
    input_dir.mkdir(parents=True)
    (input_dir / "7.csv").write_text("Short #,Program Active\n1,TRUE\n")
    # Synthetic file containing invalid UTF-8.
    (input_dir / "8.csv").write_bytes(b"Short #,\xff\n")
    (input_dir / "9.csv").touch()
    main(["gather", str(tmp_path / "inbox"), str(tmp_path / "tables")])
    validation_df = QUERIES["export_file_check"](
        spark, str(tmp_path / "tables")
    ).select("file_id", "export_name", "status")
    statuses = {7: "ok", 8: "missing_columns", 9: "empty"}
    assert bag(validation_df) == bag(
        (file_id, "member_enrolments", status) for file_id, status in statuses.items()
    )


def test_current_prints_active_or_superseded_releases(spark, small, tmp_path, capsys):
    for _ in range(2):
        QUERIES["suppression_list"](spark, small, str(tmp_path))
    main(["current", str(tmp_path), "--superseded"])
    main(["current", str(tmp_path)])
    assert capsys.readouterr().out.split() == sorted(map(str, tmp_path.glob("0*")))
