"""Tests for the general-purpose DataFrame operators."""

import math
import random
from collections import Counter

import pytest

from marksdue.errors import ConfigurationError, SchemaError
from marksdue.operators import columns, filters, grouping, joins
from marksdue.operators.ordering import number_rows
from marksdue.operators.routing import Routes
from marksdue.runtime import create_small_df
from tests.samples import LAST_WEEK, TODAY
from tests.support import settings, make_text_df, collect_tuples


@pytest.fixture
def rows(spark):
    return create_small_df(
        spark,
        [("a", None, None), ("b", 2, None), (None, None, None)],
        "name string, size int, note string",
    )


@pytest.mark.parametrize("operator", [columns.select_columns, columns.drop_columns])
def test_schema_error_reports_unknown_column(rows, operator):
    with pytest.raises(SchemaError, match="nmae"):
        operator(rows, ["nmae"])


def test_converts_column_names_between_title_and_snake_case(rows):
    renamed_df = columns.rename_columns_with(
        rows.toDF("start_time", "a.b", "id"), columns.title_spaced
    )
    assert renamed_df.columns == ["Start Time", "A.B", "Id"]
    assert collect_tuples(columns.select_columns(renamed_df, ["A.B"])) == [
        (None,),
        (2,),
        (None,),
    ]
    assert columns.rename_columns_with(renamed_df, columns.snake_case).columns == [
        "start_time",
        "a_b",
        "id",
    ]


def test_rename_columns_allows_swaps_and_rejects_collisions(rows):
    swapped_df = columns.rename_columns(rows, {"name": "note", "note": "name"})
    assert swapped_df.columns == ["note", "size", "name"]
    with pytest.raises(SchemaError, match="size"):
        columns.rename_columns(rows, {"name": "Size"})


def test_drops_all_null_columns_unless_protected(rows):
    assert columns.drop_null_columns(rows).columns == ["name", "size"]
    assert columns.drop_null_columns(rows.limit(0), protected=["note"]).columns == [
        "note"
    ]


def test_union_aligns_columns_by_name_and_keeps_duplicates(rows):
    union_df = columns.union_by_name(
        rows.select("name"), rows.select("size", "name"), rows
    )
    assert Counter(collect_tuples(union_df.filter("name = 'b'"), "size")) == {
        (None,): 1,
        (2,): 2,
    }


def test_filter_null_semantics(rows):
    def collect_names(df):
        return [name for (name,) in collect_tuples(df, "name")]

    assert collect_names(filters.filter_not_equal(rows, "name", "a")) == ["b", None]
    assert collect_names(filters.filter_equal(rows, "name", None)) == [None]
    assert collect_names(filters.filter_in(rows, "name", [])) == []
    assert collect_names(filters.drop_null_keys(rows, "name", "size")) == ["b"]
    assert collect_names(filters.drop_blank_rows(rows, rows.columns)) == ["a", "b"]


def test_nulls_and_duplicates_in_lookup_list_are_ignored(spark, rows):
    lookup_df = make_text_df(spark, ["a", "a", "B", None]).toDF("name")
    assert Counter(
        collect_tuples(joins.exclude_listed(rows, "name", lookup_df), "name")
    ) == {
        ("b",): 1,
        (None,): 1,
    }
    flagged_df = joins.flag_listed(rows, "name", lookup_df, "listed").orderBy("name")
    assert collect_tuples(flagged_df, "name", "listed") == [
        (None, False),
        ("a", True),
        ("b", False),
    ]
    assert joins.exclude_listed(rows, "name", None).count() == 3


def test_aliases_match_full_names_without_chaining(spark):
    aliases_df = create_small_df(
        spark, [("Al", "Bo"), ("Bo", "Cy")], "alias_name string, canonical_name string"
    )
    cleaned_df = joins.with_clean_names(
        make_text_df(spark, ["AL (x)", "Al Lane"]).toDF("teacher"), aliases_df
    )
    assert sorted(collect_tuples(cleaned_df, "teacher", "aliased")) == [
        ("Al Lane", False),
        ("Bo", True),
    ]


def test_normalized_join_is_null_safe_and_fans_out_on_duplicate_keys(spark):
    lookup_df = create_small_df(
        spark, [("ADA ", 1), ("ada", 2), (None, 3)], "text string, branch int"
    )
    joined_df = joins.join_normalized_key(
        make_text_df(spark, [" aDa", None, "bo", "bo"]), lookup_df, "text"
    )
    assert Counter(collect_tuples(joined_df)) == {
        ("Ada", 1): 1,
        ("Ada", 2): 1,
        (None, 3): 1,
        ("Bo", None): 2,
    }


@pytest.mark.parametrize("ranges", [1, 7])
def test_row_numbers_continue_across_partitions_and_restart_per_snapshot(spark, ranges):
    rng = random.Random(ranges)
    values = {day: rng.choices([*range(50), None], k=300) for day in (LAST_WEEK, TODAY)}
    pairs = [(day, value) for day in values for value in values[day]]
    df = create_small_df(
        spark, rng.sample(pairs, len(pairs)), "snapshot_date date, value int"
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": ranges,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, partition_conf):
        numbered_df = number_rows(df, ["value"], "number", start=1)
    assert numbered_df.rdd.getNumPartitions() == ranges
    assert collect_tuples(numbered_df) == [
        (day, value, row_number)
        for day in values
        for row_number, value in enumerate(
            sorted(values[day], key=lambda v: (v is None, v)), 1
        )
    ]


def test_histogram_percentiles_are_exact(spark):
    rng = random.Random(1)
    groups = {size: sorted(rng.choices(range(20), k=size)) for size in range(1, 40)}
    pairs = [(size, value) for size in groups for value in [*groups[size], None]]
    df = create_small_df(spark, pairs, "size int, value int")
    histogram_df = grouping.count_by(df, ["size", "value"], "times")
    cumulative_df = grouping.with_running_counts(
        histogram_df, ["size"], "value", "times"
    )
    percentiles = [25, 50, 90]
    result_df = cumulative_df.groupBy("size").agg(
        *[grouping.percentile("value", p) for p in percentiles]
    )
    assert sorted(collect_tuples(result_df)) == [
        (size, *[groups[size][math.ceil(p * size / 100) - 1] for p in percentiles])
        for size in groups
    ]


def test_routes_match_exactly_with_no_default_bucket(spark):
    routes = Routes({"Web": "Online", "Lab": "Online", "Other": "Other"})
    routed_df = routes.route(
        make_text_df(spark, ["Lab", "lab", "Elsewhere", None]), "text"
    )
    assert routes.buckets == ["Online", "Other"]
    assert collect_tuples(routed_df, "bucket_name") == [
        ("Online",),
        (None,),
        (None,),
        (None,),
    ]


def test_routes_reject_duplicate_labels(spark):
    routes_df = create_small_df(
        spark,
        [("a", "A", 1), ("a", "B", 2)],
        "label string, bucket_name string, bucket_no int",
    )
    with pytest.raises(ConfigurationError, match="more than once"):
        Routes.from_table(routes_df, "label")
