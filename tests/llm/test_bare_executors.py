"""The library may not be installed on executors, so operators must run on workers that cannot import it."""

import os
import subprocess
import sys
from pathlib import Path

import tieout

SCRIPT = """
import sys

library, corpus = sys.argv[1:]
sys.path.insert(0, library)
from tieout import start_session
from tieout.llm import queries
from tieout.llm.decontamination import decontaminate
from tieout.parallel import run_concurrently

spark = start_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.ui.enabled": "false"})
docs, items, turns = (queries.read_table(spark, corpus, name) for name in ("documents", "benchmark", "conversations"))
results = run_concurrently(
    spark,
    lambda: queries.lexical_search(spark, corpus).collect(),
    lambda: queries.warc_round_trip(spark, corpus).collect(),
    lambda: queries.substring_dedup(spark, corpus).collect(),
    lambda: queries.html_extraction(spark, corpus).collect(),
    lambda: queries.lm_scoring(spark, corpus).collect(),
    lambda: queries.shared_prefixes(turns).collect(),
    lambda: decontaminate(docs, items, block_bytes=1000).collect(),
)
assert all(results)
"""


def test_operators_run_on_workers_that_cannot_import_the_library(sample_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(tieout.__file__).parents[1]),
        sample_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]
