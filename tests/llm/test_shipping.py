import os
import subprocess
import sys
from pathlib import Path

import trusswork

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])

from pyspark.sql import functions as F
from trusswork.llm import decontamination, hard_negatives, language_id, vector_search, whitening
from trusswork.session import build_session

settings = {"spark.master": "local[2]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = build_session(settings=settings)
rows = spark.range(4).selectExpr(
    "id AS doc_id", "id AS item_id", "id AS vec_id", "'some words' AS text", "'en' AS lang",
    "array(id + 1, id * id) AS embedding", "id % 2 AS label",
)
results = [
    language_id.LanguageModel.fit(rows).predict(rows),
    decontamination.find_contamination(rows, rows),
    vector_search.PivotIndex.build(rows).search(rows, 1),
    hard_negatives.mine_hard_negatives(rows, F.lit(True)),
    whitening.Whitening.fit(rows, 2).transform(rows),
]
assert all(result.collect() for result in results)
"""


def test_operators_run_without_package_installed_on_workers(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(trusswork.__file__).parents[1]),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
