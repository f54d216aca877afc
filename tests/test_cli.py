"""The command line and the per-session shared parts."""

from __future__ import annotations

import pytest

from panelspark.__main__ import run
from panelspark.plans import jobs
from panelspark.sources.exports import EXPORT_HEADER_LINE


def test_command_line_writes_outputs(spark, tiny_dir, scratch):
    run(spark, ["--tables", tiny_dir, "--out", f"{scratch}/out", "--questions", "rater_stats"])
    assert spark.read.parquet(f"{scratch}/out/processed").count() > 0
    assert spark.read.parquet(f"{scratch}/out/rater_stats").count() > 0


def test_command_line_cleans_a_folder(spark, scratch):
    # A made-up semicolon file with one record.
    header = EXPORT_HEADER_LINE.replace(",", ";")
    with open(f"{scratch}/m.csv", "w", encoding="utf-8") as f:
        f.write(f"{header}\n7;A;B{';' * 21}\n")
    run(spark, ["--messy", scratch, "--out", f"{scratch}-clean"])
    with open(f"{scratch}-clean/m.csv", encoding="utf-8") as f:
        assert f.read() == f'{EXPORT_HEADER_LINE}\n"7","A","B"{"," * 21}\n'


def test_command_line_rejects_unknown_question(spark, tiny_dir, scratch):
    with pytest.raises(SystemExit):
        run(spark, ["--tables", tiny_dir, "--out", f"{scratch}/out", "--questions", "no_such_question"])


def test_forget_rebuilds_shared_parts(spark, tiny_dir):
    first = jobs.batch_result(spark, tiny_dir)
    assert jobs.batch_result(spark, tiny_dir) is first
    jobs.forget(spark, tiny_dir)
    assert jobs.batch_result(spark, tiny_dir) is not first
