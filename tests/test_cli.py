"""The command line lists and runs jobs."""

from __future__ import annotations

from pricelens.__main__ import jobs, main


def test_every_job_is_documented():
    found = jobs()
    assert "best_offers" in found and "order_session" in found and "streaming_best_offers" in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_list_and_run(spark, data_root, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "supplier_totals" in capsys.readouterr().out
    out = tmp_path / "totals"
    assert main(["supplier_totals", f"{data_root}/sf0.001", "--out", str(out)]) == 0
    assert spark.read.parquet(str(out / "result")).count() > 0
