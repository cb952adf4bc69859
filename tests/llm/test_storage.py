"""What intermediate results of corpus jobs leave on disk."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from restock.llm.storage import passing_steps, stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_stored_result_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert rows.agg(F.sum("count")).first()[0] == 1000


def test_passing_steps_keep_only_lasting_results(spark):
    earlier = stored(spark.range(2), "earlier")
    with passing_steps(spark):
        step = stored(spark.range(3), "step")
        result = stored(step.selectExpr("id * 2 AS id"), "result", lasting=True)
        folders = [Path(df.inputFiles()[0].removeprefix("file:")).parent for df in (earlier, step, result)]
    assert [f.exists() for f in folders] == [True, False, True]
    assert sorted(r.id for r in result.collect()) == [0, 2, 4]
