from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows, write_csv_delivery, write_shop
from tillhouse.cli import discover_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, tmp_path, layer):
    raw_dir = write_shop(
        tmp_path / "raw",
        shop_orders=[{"order_id": 1, "user_id": 7, "created_at": "2030-01-01"}],
    )
    assert (
        main(
            [
                "inactive_customers",
                raw_dir,
                "--as-of",
                "2030-01-11",
                "--days",
                "5",
                "--save",
                layer.path,
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(
        layer.read("inactive_customers"), "user_id", "days_inactive"
    ) == [(7, 10)]


def test_loaded_files_can_be_queried(spark, tmp_path, layer, capsys):
    source_dir = write_csv_delivery(
        tmp_path / "in", distribution_centers=["1,North Yard,,"]
    )
    assert (
        main(
            ["load_files", source_dir, "distribution_centers", "--output", layer.path],
            spark,
        )
        == 0
    )
    assert (
        main(["sql", layer.path, "SELECT upper(name) FROM distribution_centers"], spark)
        == 0
    )
    assert "NORTH YARD" in capsys.readouterr().out


def test_invalid_input_exits_nonzero_with_error_message(spark, tmp_path, capsys):
    assert main(["audit_files", str(tmp_path / "absent"), "--strict"], spark) == 1
    assert "no files for absent/distribution_centers" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["dead_stock", "stream_traffic"])
def test_fails_on_missing_input_directory(spark, tmp_path, capsys, job):
    assert main([job, str(tmp_path / "absent")], spark) == 1
    assert "absent" in capsys.readouterr().err
