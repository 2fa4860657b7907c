"""The command line build exits 0 without FAIL and 1 with one."""

import os

from test_pipeline import write_inputs

from pixaudit import cli


def test_build_exit_codes(spark, tmp_path):
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.mkdir()
    bad.mkdir()
    write_inputs(str(good))
    write_inputs(str(bad), label_seven=True)
    assert cli.main(["build", str(good), str(tmp_path / "out-good"), "--expected", "train=20,val=6"]) == 0
    assert os.path.exists(tmp_path / "out-good" / "reports")
    assert cli.main(["build", str(bad), str(tmp_path / "out-bad"), "--expected", "train=20,val=6"]) == 1
    assert not os.path.exists(tmp_path / "out-bad" / "reports")
