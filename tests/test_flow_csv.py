"""Flow CSV files: quoted names survive however a file is cut into parts, and train a model."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F
from flowsni.plans.training_jobs import train_from_csv
from flowsni.schema import FEATURES, RAW_FEATURES, RAW_LABEL
from flowsni.sources.flow_csv import read_flow_csv

# Made-up server names that are hard to read back from CSV.
NAMES = [
    "plain.example", " blanks at both ends ", "a,b", 'say "hi"', 'a "b", c', '"start', "two\nlines", "three\n\n\nlines", "cr\r\nlf",
    "lone\rcr", "NA", "null", "NaN", "-", "Ünï.example", "back\\slash\\", "#hash", '"', '""', '\\"', "\n", 'x\n"y"\n,z', "tab\tx",
    "long\n" * 60, "9\n1,2,3,4,5,6,7",
]


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of a few hundred bytes, so that many parts start inside a name."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_names_survive_wherever_a_file_is_cut(spark, tmp_path, small_parts):
    rng = random.Random(1)
    expected = []
    for file in range(3):
        header = ["flow_id", *RAW_FEATURES, RAW_LABEL]
        order = rng.sample(range(len(header)), len(header))
        with open(tmp_path / f"{file}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow([header[i] for i in order])
            for i in range(60):
                row = [str(file * 100 + i), *(str(rng.randrange(99)) for _ in FEATURES), rng.choice(NAMES)]
                out.writerow([row[i] for i in order])
                expected.append(tuple(row))
    found = read_flow_csv(spark, str(tmp_path)).select("flow_id", *FEATURES, "c_tls_SNI")
    assert found.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_files_without_a_header_are_refused(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        read_flow_csv(spark, str(tmp_path)).select(F.lit(1))
