"""Session helpers and source readers."""

from __future__ import annotations

import os

from pagetally.session import fresh_dir, path_exists, shared_dir
from pagetally.sources.files import read_daily_files, read_hourly_dumps
from tests.dumps import write_dump_folder, write_gzip_lines


def test_shared_folder_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
    assert not path_exists(spark, a)


def test_readers_pick_their_files_by_name(spark, tmp_path):
    root = write_dump_folder(str(tmp_path / "dumps"))
    names = {os.path.basename(r.path) for r in read_hourly_dumps(spark, root).select("path").distinct().collect()}
    assert names == {
        "pageviews-20240101-000000.gz",
        "pageviews-20240101-010000.gz",
        "pageviews-20240102-000000.gz",
        "pageviews-20240103-000000.gz",
    }
    daily = str(tmp_path / "daily")
    write_gzip_lines(os.path.join(daily, "aggregateviews-20240101.gz"), ["en A 3"])
    os.makedirs(daily, exist_ok=True)
    with open(os.path.join(daily, "rate_file.csv"), "w") as out:
        out.write("file,rows\n")
    lines = read_daily_files(spark, daily).collect()
    assert [(os.path.basename(r.path), r.line) for r in lines] == [("aggregateviews-20240101.gz", "en A 3")]
