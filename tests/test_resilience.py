"""A layer write survives a task that fails part way and is retried."""

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

# Runs in its own process: a local master with task retries, and a layer
# whose first attempt at one task fails after reading part of its rows.
SCRIPT = textwrap.dedent(
    """
    import json, sys
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from strata.plans import Layer, refresh_layers

    spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    @F.pandas_udf("bigint")
    def flaky(ids: pd.Series) -> pd.Series:
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")
        return ids

    layers = [
        Layer("bronze", lambda src: src.withColumn("id", flaky("id"))),
        Layer("silver", lambda b: b.withColumn("double_id", F.col("id") * 2)),
    ]
    stored = refresh_layers(spark, spark.range(0, 10000, 1, 4), layers, sys.argv[1])
    silver = stored["silver"]
    print(json.dumps({"rows": silver.count(), "ids": silver.select("id").distinct().count(),
                      "bad": silver.where("double_id != id * 2").count()}))
    """
)


def test_layer_write_survives_a_retried_task(tmp_path):
    env = {**os.environ, "PYTHONPATH": str(REPO) + os.pathsep + os.environ.get("PYTHONPATH", ""), "TZ": "UTC"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(tmp_path / "root")],
        env=env, capture_output=True, text=True, timeout=600, check=True,
    )
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result == {"rows": 10000, "ids": 10000, "bad": 0}
