"""Test that Python worker memory in the news job stays bounded regardless of article count and length."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from sparkrefine.functions.decoding import _WEB_TEXT
from sparkrefine.plans.news import run_news_job
from sparkrefine.sources.outputs import VersionedOutputs
from tests.support.batches import enforce_max_batch_bytes, make_large_scrapes
from tests.support.frames import assert_rows

STANDALONE_DECODE_SCRIPT = """
import pickle, sys
decode, texts = pickle.load(sys.stdin.buffer)
print(decode(texts).to_pylist(), "pandas" in sys.modules)
"""


def test_job_limits_arrow_batch_size_for_long_articles(spark, tmp_path):
    with enforce_max_batch_bytes(2 * 2**20):
        run_news_job(spark, make_large_scrapes(spark), str(tmp_path), "newsroom")
    clean_df = VersionedOutputs(spark, str(tmp_path)).read("clean")
    assert_rows(clean_df.groupBy("text").count(), [("&" + " word" * 10000, 100)])
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_worker_decodes_without_importing_pandas():
    payload = cloudpickle.dumps((_WEB_TEXT, pa.array(["%41&amp;", None, ""])))
    result = subprocess.run(
        [sys.executable, "-c", STANDALONE_DECODE_SCRIPT],
        input=payload,
        capture_output=True,
        check=True,
    )
    assert result.stdout.decode().strip() == "['A&', None, ''] False"
