"""Compare the generic operators with plain Python, using random rows with a hot key spanning several partitions."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.errors import ConstraintViolation
from orderloom.operators.components import connected_components
from orderloom.operators.constraints import (
    find_duplicate_keys,
    enforce_constraints,
    find_orphan_rows,
)
from orderloom.operators.history import build_value_history
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.latest import latest_per_key
from orderloom.operators.numbering import (
    number_rows,
    rank_within,
    running_totals,
    top_k_per_group,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

few_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
key_value_pairs = st.lists(
    st.tuples(
        st.sampled_from([None, "", "hot", "hot", "hot", "z"]),
        st.sampled_from([1, 1, 1, 2, None]),
    ),
    min_size=30,
    max_size=80,
)


def make_indexed_df(spark, pairs):
    return make_df(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "at bigint, k string, v int",
    ).repartition(3)


def group_by_key(pairs):
    groups = defaultdict(list)
    for index, (key, value) in enumerate(pairs):
        groups[key].append((index, value))
    return groups


@few_examples
@given(key_value_pairs)
def test_latest_per_key_takes_all_values_from_latest_row(spark, pairs):
    latest_df = latest_per_key(
        make_indexed_df(spark, pairs), ["k"], "at", F.count("*").alias("n")
    )
    assert set(latest_df.collect()) == {
        (key, rows[-1][1], len(rows)) for key, rows in group_by_key(pairs).items()
    }


@few_examples
@given(key_value_pairs)
def test_group_aggregates_join_to_each_row_once(spark, pairs):
    group_sizes = Counter(key for key, _ in pairs)
    result_df = with_group_aggregates(
        make_indexed_df(spark, pairs),
        ["k"],
        {"n": F.count("*")},
        ["at"],
        F.col("n") > 5,
    )
    assert collect_sorted_rows(result_df, "at", "n") == [
        (index, group_sizes[key])
        for index, (key, _) in enumerate(pairs)
        if group_sizes[key] > 5
    ]


@few_examples
@given(key_value_pairs)
def test_rank_within_continues_across_partitions(spark, pairs):
    ranked_df = rank_within(
        make_indexed_df(spark, pairs), ["k"], [F.desc("at")], "rank"
    )
    expected = [
        (index, rank)
        for rows in group_by_key(pairs).values()
        for rank, (index, _) in enumerate(rows[::-1], start=1)
    ]
    assert collect_sorted_rows(ranked_df, "at", "rank") == sorted(expected)


@few_examples
@given(key_value_pairs)
@example([("hot", None)] * 40)
@example([("hot", 1), ("hot", 2)] * 20)
def test_value_history_merges_runs_split_across_partitions(spark, pairs):
    expected = set()
    for key, rows in group_by_key(pairs).items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        run_ends = [run[0][0] for run in runs[1:]] + [None]
        expected |= {
            (key, n + 1, run[0][1], run[0][0], run_ends[n], len(run))
            for n, run in enumerate(runs)
        }
    history = build_value_history(
        make_indexed_df(spark, pairs), ["k"], ["v"], "at"
    ).collect()
    assert len(history) == len(expected) and set(history) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_row_numbers_do_not_depend_on_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    numbered_df = number_rows(
        spark.range(500).repartition(5), "n", [F.desc("id")], start=2**40
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_id, 2**40 + 499 - row_id) for row_id in range(500)
    ]


def test_unordered_row_numbers_are_consecutive_for_matching_rows(spark):
    df = spark.range(0, 1000, numPartitions=10).filter("id < 150 OR id >= 800")
    numbered_df = number_rows(df, "n", start=11, where=F.col("id") % 2 == 1)
    assert collect_sorted_rows(numbered_df.filter("id % 2 = 1"), "n") == [
        (n,) for n in range(11, 11 + 175)
    ]
    assert numbered_df.filter("id % 2 = 0 AND n IS NULL").count() == 175


def test_running_totals(spark):
    totals_df = running_totals(
        spark.range(100).repartition(3), ["id"], {"sum": F.col("id"), "n": F.lit(1)}
    )
    assert collect_sorted_rows(totals_df) == list(
        zip(range(100), accumulate(range(100)), range(1, 101))
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_with_small_and_large_k(spark, k):
    top_k_df = top_k_per_group(
        spark.range(3000).withColumn("g", F.col("id") % 2), ["g"], ["id"], k, "place"
    )
    assert collect_sorted_rows(top_k_df, "id", "place") == [
        (row_id, row_id // 2 + 1) for row_id in range(2 * k)
    ]


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    labels_df = connected_components(
        make_df(spark, [*chain, *star, *cycle, (5000, 5000)], "a int, b int")
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(components_df) == [
        (0, 300, 301),
        (1000, 1299, 300),
        (2000, 2002, 3),
    ]


def test_constraints_ignore_null_keys_and_report_violations_by_name(spark):
    child_df = make_df(spark, [(None,), (None,), ("a",), ("a",), ("b",)], "k string")
    parent_df = make_df(spark, [("a",), (None,)], "k string")
    assert collect_sorted_rows(find_duplicate_keys(child_df, ["k"])) == [("a", 2)]
    assert collect_sorted_rows(find_orphan_rows(child_df, parent_df, "k")) == [("b",)]
    with pytest.raises(ConstraintViolation, match="^has a parent: 1 offending$"):
        enforce_constraints(
            {
                "unique": find_duplicate_keys(parent_df, ["k"]),
                "has a parent": find_orphan_rows(child_df, parent_df, "k"),
            }
        )
