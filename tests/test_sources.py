"""Raw files through the readers and sinks: the same answers as from the landing tables."""

import pytest
from pyspark.sql import functions as F
from tallyrig.sources import sinks, tables
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def test_ordered_text_keeps_order_across_files(spark, tmp_path):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("count"))
    ordered = df.repartition(7).orderBy("count", "k")
    out = str(tmp_path / "ordered")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sinks.write_ordered_text(ordered, sinks.pair_line("k", "count"), out)
    finally:
        spark.conf.set(key, before)
    assert len([p for p in (tmp_path / "ordered").iterdir() if p.name.startswith("part-")]) > 1
    got = [r.value for r in sinks.read_ordered_text(spark, out).collect()]
    want = [f"({r.k},{r['count']})" for r in df.orderBy("count", "k").collect()]
    assert got == want


# made-up exports: other column orders, a further column, a quoted line break, and records with too many or too few cells
EXPORTS = {
    "one.csv": 'Name,City,Size\n"Ann ""A""","San\nJose",1\nBob,,2\nCut,Rome,3,surplus\nEnd,Rome,4,\nShort,Rome\n',
    "two.csv": "size,note,name,city\n5, x ,Cid, Oslo \n",
}
