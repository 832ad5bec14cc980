"""Report jobs over text files, from the command line to the report's lines."""

import pytest

from tallyframe.cli import main
from tallyframe.plans.current_sales import current_sales
from tallyframe.plans.landing_table import merge_landing_into_sales_job
from tallyframe.plans.merged_table import create_merged_table, read_merged_table
from tallyframe.sources.landing import SALES_HEADER
from tallyframe.sources.tables import read_table

# Made-up lines for these tests.
SALES = [
    SALES_HEADER,
    'Chile,Web,Outdoors,Camping,Tents,"Star, ""Lite""",2012,Q1 2012,10.50,2,0.3',
    "Chile,Web,Outdoors,Camping,Tents,Dome,2013,Q1 2013,30,4,0.3",
    "Peru,Web,Outdoors,Camping,Tents,Dome,2013,Q1 2013,5,bad,0.3",
    "short,line",
]
CALLS = ["id,age,month,day,duration", "1,30,'may',mon,12", "2,30,'may',mon,-3", "3,30,jun,mon,7"]


def _report(path):
    return [line for part in sorted(path.glob("part-*")) for line in part.read_text().splitlines()]


@pytest.mark.parametrize("job, good, bad", [("column_min_max_double", "1,2", "1,x")])
def test_strict_leaves_the_old_report(spark, tmp_path, job, good, bad):
    source, out = tmp_path / "in.txt", tmp_path / "out"
    source.write_text(good)
    command = [job, str(source), str(out), "--from-text", "--strict"]
    main(command)
    before = _report(out)
    with pytest.raises(Exception, match="(?i)exists"):
        main(command)
    source.write_text(f"{good}\n{bad}\n")
    with pytest.raises(ValueError, match=bad):
        main([*command, "--replace"])
    assert _report(out) == before
    main([*command[:-1], "--replace"])
    assert _report(out) == before


def test_stream_from_the_command_line(spark, sf001, tmp_path):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.read.parquet(f"{sf001}/campaign_lines.parquet").write.parquet(source)
    assert main(["stream_campaign_duration_range", source, out, "--checkpoint", str(tmp_path / "state")]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["stream_campaign_duration_range", source, out])


def test_merge_from_the_command_line(spark, sf001, tmp_path):
    table = str(tmp_path / "merged")
    create_merged_table(current_sales(read_table(spark, sf001, "retail_sales")), table)
    assert main(["merge_into_table", sf001, table]) == 0
    merged = merge_landing_into_sales_job(spark, sf001)
    assert read_merged_table(spark, table).count() == merged.count()


def test_one_sorted_report_file(spark, tmp_path):
    (tmp_path / "in.txt").write_text("\n".join(f"w{i * 7919 % 5000}" for i in range(5000)))
    assert main(["word_frequencies", str(tmp_path / "in.txt"), str(tmp_path / "out"), "--from-text", "--single-file"]) == 0
    part, = (tmp_path / "out").glob("part-*")
    assert part.read_text().splitlines() == sorted(f"w{i}\t1" for i in range(5000))


def test_fields_of_text_lines_as_typed_columns(spark, tmp_path):
    (tmp_path / "calls.csv").write_text("\n".join(CALLS))
    assert main(["project_fields", str(tmp_path / "calls.csv"), str(tmp_path / "out"), "--fields", "month=3:string,duration=5:int"]) == 0
    found = spark.read.parquet(str(tmp_path / "out"))
    assert found.dtypes == [("month", "string"), ("duration", "int")]
    assert sorted(map(tuple, found.collect()), key=str) == [("'may'", -3), ("'may'", 12), ("jun", 7), ("month", None)]
