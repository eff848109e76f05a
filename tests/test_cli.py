"""The command line lists queries, prints a result and writes one with --out."""

from cinestat.__main__ import main
from cinestat.session import new_work_dir
from tests.conftest import data_dir


def test_prints_and_writes_a_result(spark, capsys):
    assert main(["row_count", data_dir("sf0.001")]) == 0
    assert "rows" in capsys.readouterr().out
    out = new_work_dir(spark, "cli") + "/top_rated"
    assert main(["top_rated", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() <= 10
