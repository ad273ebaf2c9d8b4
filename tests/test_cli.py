"""The command-line runner."""

import os
import tempfile

from tidelog.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "activity_interval_report:" in out and "word_list_publish:" in out


def test_run_writes_the_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tidelog-cli-"), "totals")
    assert main(["run", "event_type_totals", sf_small, out]) == 0
    got = {r.event_type: r.events for r in spark.read.parquet(out).collect()}
    assert set(got) == {"page_view", "click", "purchase"}


def test_unknown_job_is_an_error():
    assert main(["run", "no_such_job", "/nowhere", "/nowhere"]) == 2
