"""The command-line runner writes a job's result under the output folder."""

import pyarrow.parquet as pq

from basketry.__main__ import main
from basketry.runtime import SCALE_CONF
from tests.conftest import data_dir


def test_cli_writes_non_publishing_job_as_table(spark, scratch):
    saved = {k: spark.conf.get(k, None) for k in list(SCALE_CONF) + ["spark.basketry.output.dir"]}
    try:
        main(["category_breadth", data_dir("sf0.001"), "--output", scratch, "--param", "as_of=2018-07-01"])
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert pq.read_table(f"{scratch}/category_breadth").num_rows > 0
