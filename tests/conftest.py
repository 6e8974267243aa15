import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from streamlens.session import apply_job_conf


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("streamlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    apply_job_conf(session)
    sc = session.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def rows_of(df) -> list:
    """Sorted rows of a Spark or pandas frame, with values made comparable."""
    import math

    import pandas as pd
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()

    def norm(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, (bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, pd.Timestamp):
            return v.tz_localize(None) if v.tzinfo else v
        if isinstance(v, datetime.date):
            return pd.Timestamp(v)
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, float) and v.is_integer():
            return int(v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)
