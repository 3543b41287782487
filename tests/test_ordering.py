"""Compare sliced window operations with plain Python, using groups that span many slices."""

import math
import statistics

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from panelbook.operators import ordering
from tests.builders import make_df, settings
from tests.compare import get_physical_plan, collect_rows

GROUPS = st.sampled_from(["hot", "hot", "hot", "cold", None])
VALUES = st.sampled_from([-2.5, -0.0, 0.0, 1.0, 1.0, 1.0, 7.0, 8.0, math.inf])
MEMBERS = st.lists(st.tuples(GROUPS, GROUPS, VALUES), min_size=30, max_size=80)
ALL_TIED = [("hot", "hot", 1.0)] * 40
few_examples = hypothesis_settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
# These thresholds slice every group, only the hot group, and no group, respectively.
parametrize_task_rows = pytest.mark.parametrize(
    "task_rows", [1, 20, ordering.ROWS_PER_TASK]
)


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        yield


def make_member_rows(spark, members):
    rows = [(member, *fields) for member, fields in enumerate(members)]
    return rows, make_df(
        spark, rows, "member int, group string, part string, value double"
    )


@few_examples
@given(members=MEMBERS)
@example(members=[])
def test_row_numbers_are_consecutive(spark, members):
    rows, df = make_member_rows(spark, members)
    result_df = ordering.number_rows(
        df, ["value", "member"], "nr", ["group"], group_size="size"
    )
    expected = []
    for member, group, _, value in rows:
        sort_keys = [(row[3], row[0]) for row in rows if row[1] == group]
        expected.append(
            (member, sorted(sort_keys).index((value, member)) + 1, len(sort_keys))
        )
    assert sorted(collect_rows(result_df, "member", "nr", "size")) == expected


@parametrize_task_rows
@few_examples
@given(members=MEMBERS)
@example(members=ALL_TIED)
def test_ties_share_a_rank_across_slices(spark, task_rows, members):
    rows, df = make_member_rows(spark, members)
    rank_specs = {"overall": [], "in_part": ["part"]}
    result_df = ordering.rank_descending(
        df, "value", ["group"], "member", rank_specs, task_rows
    )
    expected = []
    for member, group, part, value in rows:
        higher_rows = [row for row in rows if row[1] == group and row[3] > value]
        expected.append(
            (
                member,
                len(higher_rows) + 1,
                sum(row[2] == part for row in higher_rows) + 1,
            )
        )
    assert sorted(collect_rows(result_df, "member", "overall", "in_part")) == expected


@few_examples
@given(members=MEMBERS)
@example(members=ALL_TIED)
def test_medians_are_exact(spark, members):
    rows, df = make_member_rows(spark, members)
    result_df = ordering.with_median(df, "value", "median", ["group"], "member")
    expected = [
        (member, statistics.median(row[3] for row in rows if row[1] == group))
        for member, group, *_ in rows
    ]
    assert sorted(collect_rows(result_df, "member", "median")) == expected


@parametrize_task_rows
@few_examples
@given(
    members=st.lists(
        st.tuples(GROUPS, GROUPS, st.none() | VALUES), min_size=30, max_size=80
    )
)
@example(
    members=[("hot", None, 3.0)]
    + [("hot", None, None)] * 40
    + [("later", None, None)] * 9
)
def test_previous_non_null_propagates_across_slices_but_not_groups(
    spark, task_rows, members
):
    rows, df = make_member_rows(spark, members)
    result_df = ordering.with_previous_non_null(
        df, "value", "carried", ["group"], ["member"], task_rows
    )
    expected, last_by_group = [], {}
    for member, group, _, value in rows:
        expected.append((member, last_by_group.get(group)))
        if value is not None:
            last_by_group[group] = value
    assert sorted(collect_rows(result_df, "member", "carried")) == expected


def test_small_groups_shuffle_once_and_only_hot_group_is_sliced(spark):
    def build_lagged_df(group_expr: str):
        df = spark.range(360_000).selectExpr("id", f"{group_expr} AS group")
        return ordering.with_previous_non_null(df, "id", "previous", ["group"], ["id"])

    assert get_physical_plan(build_lagged_df("id div 9")).count("partitioning(") == 1
    skewed_df = build_lagged_df("if(id % 3 = 0, -1, id div 9)")
    slice_files = [path for path in skewed_df.inputFiles() if "/carrying-" in path]
    slice_sizes_df = spark.read.parquet(*slice_files).groupBy("group", "_slice").count()
    assert all(
        group == -1 and count < 20_000
        for group, _, count in collect_rows(slice_sizes_df)
    )
    assert skewed_df.filter("group = -1 AND previous = id - 3").count() == 119_999
