"""Line numbers of text files that are split over many tasks."""

import io
import os
import random

import pytest

from tallyframe.cli import main
from tallyframe.plans.landing_table import land_text_files
from tallyframe.sources.text_files import read_numbered_lines


def files(rng):
    """Made-up files of lines with all three line ends."""
    text = lambda n, end: "".join("é,"[: rng.randint(0, 2)] * rng.randint(0, 30) + rng.choice(end) for _ in range(n))
    return {
        "2013/q1/a.csv": text(3000, ["\n"]), "2013/q1/b 1+1%.csv": text(700, ["\r\n"]), "c.csv": text(500, ["\r"]), "mixed.csv": text(900, ["\n", "\r\n"]),
        "bom.csv": "﻿first\nsecond", "empty.csv": "", "blank.csv": "\n\n\n", "no_end.csv": "only",
    }


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_numbers_have_no_gaps(spark, tmp_path, small_blocks):
    made = files(random.Random(6))
    for name, text in made.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (1_400_000_000, 1_400_000_000))
    lines = read_numbered_lines(spark, str(tmp_path / "in"))
    found = {}
    for row in sorted(lines.collect(), key=lambda r: (r.file_name, r.line_no)):
        found.setdefault(row.file_name, []).append((row.line_no, row.line))
        assert row.arrived_at.timestamp() == 1_400_000_000
    expected = {n: [x.rstrip("\n") for x in io.StringIO(t.removeprefix("﻿"), newline=None)] for n, t in made.items()}
    assert found == {n: list(enumerate(lines, 1)) for n, lines in expected.items() if lines}


def test_landing_a_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("one\ntwo\n")
    table = str(tmp_path / "table")
    assert main(["land_text_files", str(tmp_path / "in"), table]) == 0
    again = land_text_files(spark, f"file://{tmp_path}/in/", table, replace=True)
    assert sorted((r.file_name, r.line_no, r.line) for r in again.collect()) == [("a.csv", 1, "one"), ("a.csv", 2, "two")]
