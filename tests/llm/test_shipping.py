"""Operators work on executors that don't have the package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from importlib.util import find_spec
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
assert not any(spark.sparkContext.parallelize([0]).map(lambda x: find_spec("fuelgrid") is not None).collect())
sys.path.insert(0, sys.argv[1])
from fuelgrid.llm import bpe, negatives, quality
docs = spark.range(40).withColumn("text", F.concat(F.lit("some words "), "id"))
net = quality.train(docs.withColumnRenamed("id", "doc_id"), docs.selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality"))
assert quality.score_quality(docs, net).count() == 40
vectors = docs.selectExpr("id AS vec_id", "cast(id % 2 AS int) AS label", "array(1.0f, cast(id AS float)) AS embedding")
assert negatives.mine(vectors, F.col("vec_id") == 10).count() > 0
if len(sys.argv) > 2:
    assert bpe.encode_and_decode(docs, sys.argv[2]).where("size(ids) > 2").count() == 40
"""


def test_workers_need_no_copy_of_the_package(tmp_path):
    script = tmp_path / "run.py"
    script.write_text(SCRIPT)
    args = [str(Path(__file__).parents[2])]
    if "TOKENIZER_DIR" in os.environ:
        args.append(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script), *args], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
