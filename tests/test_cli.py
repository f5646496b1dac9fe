"""The command line finds every job and runs one."""

from __future__ import annotations

from aerostar.__main__ import main


def test_list_and_run(spark, tiny_dir, capsys):
    assert main(["list"]) == 0
    assert "fact_crashes" in capsys.readouterr().out
    assert main(["run", "severity_by_year", tiny_dir, "--show", "2"]) == 0
    assert "crash_severity" in capsys.readouterr().out
