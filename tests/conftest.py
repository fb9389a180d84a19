import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallyrig-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrig-test-ckpt-"))
    yield session


TABLES = ("text_lines", "stop_lists", "point_lines", "sales_records", "estate_records")


def duck_for_folder(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_for_frames(frames: dict):
    """DuckDB views over small pandas frames built by a test."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, pdf in frames.items():
        con.register(f"_{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con
