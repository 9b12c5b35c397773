"""Jobs on empty, constant and tiny inputs, and on texts with odd edges."""

from __future__ import annotations

import math

import pytest

from gridlens.functions.parse import hour_period
from gridlens.models import prepare


def profiles(spark, rows):
    return spark.createDataFrame(rows, "region string, " + ", ".join(f"{c} double" for c in prepare.PROFILE_INPUTS))


def test_an_hour_followed_by_a_newline_is_malformed(spark):
    got = spark.createDataFrame([("2024-01-01T05",), ("2024-01-01T05\n",)], "p string").select(hour_period("p").alias("t")).collect()
    assert got[0].t is not None and got[1].t is None
