"""Operators on workers that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys

import wardline

# Only the starting process finds the package; its workers start in an empty folder.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from wardline.llm import language, topk, toxicity
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
def found():
    try:
        import wardline
    except ImportError:
        return "absent"
    return "present"
def probe(batches):
    for batch in batches:
        yield batch.assign(state=found())
found.__module__ = probe.__module__ = "__main__"
assert {r.state for r in spark.range(4).mapInPandas(probe, "id long, state string").collect()} == {"absent"}
rows = spark.createDataFrame([(i, ("nasty " if i % 2 else "kind ") + "word " * (i % 5), "ab"[i % 2], i % 2) for i in range(40)],
                             "doc_id long, text string, lang string, toxic int")
assert language.identify(rows, language.fit(rows)).where("lang_pred = lang").count() == 40
assert toxicity.score(rows, toxicity.fit(rows)).where("(toxicity >= 0.5) = (toxic = 1)").count() == 40
vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "vec_id long, embedding array<double>")
assert topk.search(vectors, vectors.vec_id == 0).count() == 5
"""


def test_workers_need_no_package(tmp_path):
    script, shared = tmp_path / "run.py", tmp_path / "shared"
    script.write_text(SCRIPT)
    home = tmp_path / "empty"
    home.mkdir()
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(wardline.__file__)))
    done = subprocess.run([sys.executable, str(script), root, str(shared)], cwd=home, env=environment, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
