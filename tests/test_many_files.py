"""Feeds of many small files, made up for the tests."""

from __future__ import annotations

import os
from marquee.streaming import ratings_ingest


def _land(root, files):
    for i in range(files):
        folder = root / str(2010 + i % 2)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"part {i}+%41.csv").write_text(f"Title,Year\nT{i},2000\n")


def test_stream_takes_many_files_at_a_time(spark, tmp_path):
    _land(tmp_path / "in", 40)
    usual = spark.conf.get(ratings_ingest.LISTING)
    ratings_ingest.start_ratings_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "log")).awaitTermination()
    assert len([name for name in os.listdir(tmp_path / "out") if "=" in name]) == 1
    assert spark.conf.get(ratings_ingest.LISTING) == usual
    assert ratings_ingest.ingested_ratings(spark, str(tmp_path / "out")).select("title").distinct().count() == 40
