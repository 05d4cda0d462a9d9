"""The command line runs the batch jobs in the current session."""

from __future__ import annotations

import json
import os

from engagelens.__main__ import main


def test_report_and_validate(spark, data_root, scratch, capsys):
    source = f"{data_root}/sf0.001/video_snapshots.parquet"
    assert main(["report", "--source", source, "--out", f"{scratch}/report"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["top_videos"] == 100 and counts["cleaned"] > 0
    assert "trending_keywords.csv" in os.listdir(f"{scratch}/report")
    assert main(["validate", "--source", source, "--out", f"{scratch}/val"]) == 0
    figures = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    total = spark.read.parquet(source).count()
    assert figures["valid_rows"] + figures["quarantined_rows"] == total
