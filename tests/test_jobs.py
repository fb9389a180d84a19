"""The standalone jobs: what they write, and that a strict job writes nothing when it fails."""

import os

import pytest

from tallyrig.plans import jobs, text
from tallyrig.sources.tables import SCHEMAS
from tallyrig.streaming.common import read_current
from tests.compare import assert_same_rows
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def test_word_count_job(spark, tmp_path):
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, BASE, out)
    table = spark.read.parquet(f"{out}/word_count")
    assert_same_rows(table.collect(), text.word_count(spark, BASE).collect())
    lines = [r.value for r in jobs.sinks.read_ordered_text(spark, f"{out}/word_count_text").collect()]
    want = [f"({r.word},{r['count']})" for r in text.word_count(spark, BASE).collect()]
    assert lines == want


def test_strict_point_job_writes_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # made-up point lines; the last one is deliberately malformed
    rows = [(1, "p.txt", "1 2"), (2, "p.txt", "3 4"), (3, "p.txt", "5,6")]
    spark.createDataFrame(rows, SCHEMAS["point_lines"]).write.parquet(f"{landing}/point_lines.parquet")
    out = str(tmp_path / "out")
    with pytest.raises(Exception, match="malformed point line 3"):
        jobs.point_sum_histogram_job(spark, landing, out)
    target = f"{out}/point_sum_histogram"
    assert not os.path.exists(target) or not [f for f in os.listdir(target) if f.startswith("part-")]


def test_estate_report_job_and_cli(spark, tmp_path):
    out = str(tmp_path / "estate")
    assert jobs.main(["estate_report", "--input", BASE, "--output", out]) == 0
    counts = spark.read.parquet(f"{out}/counts").first()
    assert counts.nearby_pair_count == spark.read.parquet(f"{out}/nearby_properties").count()
    assert counts.row_count == spark.read.parquet(f"{out}/estate_typed").count()


def test_streaming_job_from_the_command_line(spark, tmp_path):
    landing = tmp_path / "landing"
    # made-up point lines; "x y" is deliberately malformed
    rows = [(1, "a.txt", "1 2"), (2, "a.txt", "2 1"), (3, "a.txt", "x y"), (4, "a.txt", "5 -5")]
    spark.createDataFrame(rows, SCHEMAS["point_lines"]).write.parquet(str(landing))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    args = ["point_sum_histogram_streaming", "--input", str(landing), "--output", out, "--checkpoint", ck]
    assert jobs.main(args) == 0
    assert jobs.main(args) == 0  # a rerun with nothing new changes nothing
    got = sorted(tuple(r) for r in read_current(spark, f"{out}/result").select("point_sum", "count").collect())
    assert got == [(0, 1), (3, 2)]
    assert [r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]


def test_any_named_query_as_a_job(spark, tmp_path):
    out = str(tmp_path / "q")
    assert jobs.main(["query", "--query", "top_words", "--input", BASE, "--output", out]) == 0
    assert_same_rows(spark.read.parquet(f"{out}/top_words").collect(), text.top_words(spark, BASE).collect())
    with pytest.raises(ValueError, match="no named query"):
        jobs.named_query_job(spark, BASE, out, "no_such_query")
