"""Key search and its Bloom filter return exact results while shuffling few rows."""

import pytest

from orderloom.operators import key_filter
from orderloom.operators.key_filter import KeyBloomFilter, bloom_anti_join
from tests.builders import make_df
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("words", [4, key_filter.FILTER_WORDS])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(300).selectExpr("id", "nullif(id, 0) AS k")
    excluded_keys_df = spark.range(100).selectExpr("int(nullif(id * 3, 0)) AS k")
    assert collect_sorted_rows(bloom_anti_join(df, excluded_keys_df, ["k"])) == [
        (0, None),
        *((k, k) for k in range(300) if k % 3),
    ]


def test_bloom_filter_matches_null_nan_and_negative_zero_like_group_by(spark):
    keys_df = make_df(spark, [(0.0,), (None,), (float("nan"),)], "k double")
    df = make_df(
        spark, list(enumerate([-0.0, None, -float("nan"), 1.0])), "id int, k double"
    )
    assert collect_sorted_rows(KeyBloomFilter(keys_df, ["k"]).candidates(df), "id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(KeyBloomFilter(keys_df, ["k"]).others(df), "id") == [
        (3,)
    ]
