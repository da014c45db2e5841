"""Tests for upsert, ordered groups and connected components, using plain Python references where simpler."""

import random
from itertools import groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from billfold.operators.components import connected_components
from billfold.operators.ordered import (
    OrderedGroups,
    count_if_agg,
    max_agg,
    nearest_non_null_agg,
)
from billfold.operators.upsert import upsert
from billfold.operators.versions import drop_consecutive_duplicates, get_latest_costs
from billfold.plans.maintenance import adopt_clean, to_conform_schema
from tests.building import RUN_TIME, at, cost, make_costs_df, make_df, may_date, values


def test_selects_latest_version_and_breaks_ties_by_lowest_values(spark):
    versions = [
        cost(1, 5),
        cost(1, None, updated_at=at(9)),
        cost(2, 1, end_date=None),
        cost(2, 2, tags=None),
        cost(2, None, tags="a"),
        cost(2, 4, tags="a"),
        cost(3, 6, region="region"),
        cost(3, 7, region=None, updated_at=at(9)),
        cost(4, 8, resource_group=None),
    ]
    assert values(
        get_latest_costs(make_costs_df(spark, versions)),
        "start_date",
        "amount",
        "versions",
    ) == [
        (may_date(1), None, 2),
        (may_date(2), 4, 4),
        (may_date(3), 7, 2),
    ]


def test_upsert_updates_only_amount_and_audit_columns_of_matched_rows(spark, zones):
    adopt_clean(
        make_costs_df(spark, [cost(1, 1, tags="old"), cost(2, 2), cost(3, 3)]), zones
    )
    changes = [
        cost(1, 10, tags="new", end_date=may_date(9)),
        cost(2, None),
        cost(4, 4, tags="new"),
    ]
    updates_df = to_conform_schema(make_costs_df(spark, changes))
    merged_df = upsert(zones.clean.read(), updates_df, RUN_TIME)
    columns = (
        "start_date",
        "end_date",
        "tags",
        "amount",
        "previous_amount",
        "created_at",
        "updated_at",
    )
    assert values(merged_df, *columns, "last_action") == [
        (may_date(1), may_date(2), "old", 10, 1, at(2), RUN_TIME, "updated"),
        (may_date(2), may_date(3), None, None, 2, at(3), RUN_TIME, "updated"),
        (may_date(3), may_date(4), None, 3, None, at(4), at(4), None),
        (may_date(4), may_date(5), "new", 4, None, RUN_TIME, RUN_TIME, "inserted"),
    ]
    ids = [row_id for _, row_id in values(merged_df, "start_date", "id")]
    assert ids[:3] == ["1", "2", "3"] and len(set(ids)) == 4
    assert values(upsert(merged_df, updates_df, RUN_TIME), "*") == values(
        merged_df, "*"
    )


@pytest.mark.parametrize("rows", [[cost(1, 1), cost(1, 2)], [cost(1, 1, region=None)]])
def test_upsert_rejects_duplicate_or_null_keys(spark, zones, rows):
    with pytest.raises(PySparkException, match="clean key is null or repeated"):
        upsert(
            zones.clean.empty(), to_conform_schema(make_costs_df(spark, rows)), RUN_TIME
        ).collect()


@pytest.fixture
def skewed_rows():
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot"] * 4 + [None, f"cold {position // 3}"]),
            "position": position,
            "amount": rng.choice([None, 1, 2, 3]) if position % 150 < 20 else None,
            "updated_at": at(1, position),
        }
        for position in range(400)
    ]


SKEWED_SCHEMA = "key string, position int, amount int, updated_at timestamp"


@pytest.mark.parametrize("sliced", [False, True])
def test_ordered_group_aggregates_match_python_reference(
    spark, skewed_rows, sliced, request
):
    if sliced:
        request.getfixturevalue("tiny_hot_groups")
    amount_col = col("amount")
    groups = OrderedGroups.of(
        make_df(spark, SKEWED_SCHEMA, skewed_rows), ["key"], ["position"]
    )
    aggregated = groups.look_back(
        last=nearest_non_null_agg(amount_col),
        most=max_agg(amount_col),
        known=count_if_agg(amount_col > 0),
    )
    expected = []
    for row in skewed_rows:
        non_null_rows = [
            other
            for other in skewed_rows
            if other["key"] == row["key"] and other["amount"]
        ]
        preceding = [
            other["amount"]
            for other in non_null_rows
            if other["position"] < row["position"]
        ]
        following = [
            other["amount"]
            for other in non_null_rows
            if other["position"] > row["position"]
        ]
        previous_amount = (preceding or [None])[-1]
        next_amount = (following or [None])[0]
        expected.append(
            (
                row["position"],
                previous_amount,
                max(preceding, default=None),
                len(preceding),
                next_amount,
            )
        )
    actual_df = aggregated.look_ahead(following=nearest_non_null_agg(amount_col)).rows()
    assert (
        values(actual_df, "position", "last", "most", "known", "following") == expected
    )


def test_skewed_group_is_split_into_slices(spark, skewed_rows, tiny_hot_groups):
    groups = OrderedGroups.of(
        make_df(spark, SKEWED_SCHEMA, skewed_rows), ["key"], ["position"]
    )
    assert groups.sliced.where("key = 'hot'").select("_slice").distinct().count() >= 4
    assert groups.ordinary.where("key = 'hot'").isEmpty()


def test_all_skewed_groups_are_sliced_regardless_of_group_count(spark, tiny_hot_groups):
    df = spark.range(1_200 * 6).withColumn("key", col("id") % 1_200)
    groups = OrderedGroups.of(df, ["key"], ["id"]).look_back(
        earlier=count_if_agg(lit(True))
    )
    assert (
        groups.ordinary.isEmpty()
        and groups.rows().where("earlier = id div 1200").count() == 7_200
    )


def test_drops_consecutive_duplicates_across_slice_boundaries(
    spark, skewed_rows, tiny_hot_groups
):
    expected = []
    for key in {row["key"] for row in skewed_rows}:
        for _, run in groupby(
            (row for row in skewed_rows if row["key"] == key), lambda row: row["amount"]
        ):
            rows = list(run)
            expected.append((rows[-1]["position"], len(rows), rows[0]["updated_at"]))
    deduplicated_df = drop_consecutive_duplicates(
        make_df(spark, SKEWED_SCHEMA, skewed_rows), ["key"], ["position"]
    )
    assert values(deduplicated_df, "position", "run_length", "first_seen_at") == sorted(
        expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(250, 350)),
        (999, 999),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    roots_df = connected_components(
        make_df(spark, "a int, b int", ({"a": a, "b": b} for a, b in edges)), "a", "b"
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert values(roots_df, "node", "root") == expected
