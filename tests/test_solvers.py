"""Iterative solvers against dense solutions, on small made-up graphs with two components."""

import math

import numpy as np
import pytest
from touchline.operators.ranking import rank_by_measure


def test_ranks_across_slices_keep_ties(spark):
    values = [float(v % 50) for v in range(120)]
    rows = rank_by_measure(spark.createDataFrame([(v,) for v in values], "v double"), "v", slices=7).collect()
    assert len(rows) == 120 and all(r["rank"] == 1 + sum(v > r.v for v in values) for r in rows)
