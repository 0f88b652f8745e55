"""The command line lists jobs and runs one into a new folder."""

import pytest

from keyledger.__main__ import main
from tests.conftest import data


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "orders_revenue:" in out and "words_snapshot:" in out


def test_run_writes_a_new_folder_once(spark, tmp_dir):
    out = f"{tmp_dir}/counts"
    assert main(["run", "orders_count", "--data", data("odd"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "orders_count", "--data", data("odd"), "--out", out])


def test_unknown_job():
    assert main(["run", "no_such_job", "--data", "/nowhere"]) == 2
