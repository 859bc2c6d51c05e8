import os

from visitmart.__main__ import REPORTS, main, parse
from tests.conftest import data_dir


def test_commands_parse():
    a = parse(["range", "--inputs", "in", "--target", "t", "--start", "2024-02-01", "--end", "2024-02-29"])
    assert (a.command, a.start, a.end) == ("range", "2024-02-01", "2024-02-29")
    assert "monthly_channel_conversions" in REPORTS and "conversion_mart_rows" in REPORTS


def test_build_and_report_run(spark, scratch):
    folder = data_dir("sf0.001")
    target = os.path.join(scratch, "mart")
    assert main(["build", "--inputs", folder, "--target", target]) == 0
    out = os.path.join(scratch, "report")
    assert main(["report", "--inputs", folder, "--name", "monthly_channel_conversions", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(os.path.join(target, "month=202401"))
