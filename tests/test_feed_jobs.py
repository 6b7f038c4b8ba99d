"""Feed checks against a row-by-row brute-force Python version on the whole feed."""

from __future__ import annotations

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from feedloom.functions import json_doc as J
from feedloom.operators import feed as FD
from tests import bruteforce as BF


@pytest.fixture(scope="module")
def lines(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet")).select("seq", "value").collect()
    return {r.seq: r.value for r in rows}


def test_numbers_beyond_64_bits_keep_their_digits(spark):
    digits = "123456789012345678901234567890123456789012345"
    doc = f'{{"id": 1e400, "retweet_count": {digits}, "favorite_count": 1.50, "lang": null, "x": {{"id": 7}}}}'
    df = FD.parse(spark.createDataFrame([(doc,)], "value string"))
    got = df.select(FD.project_fields(F.col(FD.DOC), F.col("value"), BF.POST)).first()[0]
    assert got == f'{{"id":1e400,"retweet_count":{digits},"favorite_count":1.50,"lang":null}}'


def test_letters_that_share_an_upper_case_stay_apart(spark):
    """Made-up spellings: with a long s, which is an upper-case S too, and with a capital S."""
    df = spark.createDataFrame([("#conoviru\u017f",), ("#CONOVIRUS",), ("a#conovirus",)], "text string")
    got = [r[0] for r in df.select(J.mentions_any(F.col("text"), ["#conovirus"])).collect()]
    assert got == [False, True, False]


def test_strict_mode_fails_on_a_refused_line(spark):
    from pyspark.errors import PySparkException

    from feedloom.operators import feed as FD

    # Made-up lines: one good document, one that is not JSON.
    good = json.dumps({k: None for k in BF.POST})
    df = FD.parse(spark.createDataFrame([(1, good), (2, "{oops")], "seq long, value string"))
    assert FD.require_fields(df, BF.POST, strict=True).where("seq = 1").select("ok").first().ok
    with pytest.raises(PySparkException, match="not_json"):
        FD.require_fields(df, BF.POST, strict=True).collect()
