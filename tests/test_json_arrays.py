"""Test splitting JSON arrays into elements in parallel. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import subprocess
import sys
from pathlib import Path

import pytest
from creelhouse.sources.schemas import CAPTURES, DATASETS

INVALID_JSON_ARRAYS = """{} 1 [ ] { [1 1] [1,] [,1] [1,,2] [1]] [[1] x[1] [1],[2] []{ [1]{ [1]{{ {[1] ["a]
    [{"a":1}],"x":1 [{"a":[1}],2]""".split() + [
    " ",
    "[1 2]",
]

SMALL_HEAP_LOAD_SCRIPT = """
import sys
from creelhouse.plans.refresh import Refresh, Site, run_refresh
from creelhouse.session import open_session

spark = open_session({"spark.master": "local[2]", "spark.driver.memory": "512m",
                      "spark.sql.shuffle.partitions": "2", "spark.buffer.pageSize": "1m"})
site = Site(spark, sys.argv[1] + "/site")
run_refresh(site, Refresh("json", sys.argv[1], until="ods")).raise_on_failure()
print(*site["ods"].require()["load_summary"].where("table_name = 'capture_peche'").first())
"""


def random_value(rng, depth=0):
    text = "".join(rng.choices('{}[],"\\ é🐟a', k=rng.choice([0, 3, 9, 400])))
    children = range(rng.randint(0, 4) if depth < 3 else 0)
    return rng.choice(
        [
            lambda: rng.choice([None, 1.5, text, text]),
            lambda: [random_value(rng, depth + 1) for _ in children],
            lambda: {f"{text[:5]}{n}": random_value(rng, depth + 1) for n in children},
        ]
    )()


def test_loads_single_array_larger_than_heap(tmp_path):
    for dataset in DATASETS:
        (tmp_path / f"{dataset.name}.json").write_text("[]")
    large_path = tmp_path / f"{CAPTURES.name}.json"
    remark = "x" * 6000
    with large_path.open("w") as file:
        file.write('[{"capture_id": "0"}')
        file.writelines(
            f',{{"capture_id": "{n}", "remark": "{remark}"}}' for n in range(100_000)
        )
        file.write("]")
    assert large_path.stat().st_size > 512 << 20
    command = [sys.executable, "-c", SMALL_HEAP_LOAD_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command, capture_output=True, text=True, cwd=Path(__file__).parents[1]
    )
    large_path.unlink()
    assert result.stdout.split() == [
        CAPTURES.name,
        "100001",
        "100000",
        "1",
    ], result.stderr[-3000:]
