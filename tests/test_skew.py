"""Test salted joins, top-N ranking and connected components against brute-force results."""

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from filingferry.operators import components
from filingferry.operators.components import find_connected_components
from filingferry.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    salted_join,
    top_per_group,
)
from filingferry.session import settings
from filingferry.tasks import get_task_count
from tests.support import to_multiset, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = [1] * 8 + [None] * 3 + list(range(2, 12))
    rows = [
        (rng.choice(keys), i, rng.choice([None, rng.randint(-9, 9)]))
        for i in range(200)
    ]
    return rows + [(1, i, None) for i in range(200, 400)] + [(99, 0, 5)]


def create_keyed_df(spark, rows):
    return create_df(spark, "key int, place int, value int", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = create_keyed_df(spark, skewed)
    lookup_df = create_df(
        spark, "key int, label string", [(1, "a"), (1, "b"), (99, "c"), (None, "d")]
    )
    salted_df = salted_join(df, lookup_df, ["key"], how, spread_by=["place"])
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(400).withColumn("key", F.least("id", F.lit(1)))
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], spread_by=["id"])
    assert max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 160


def test_top_per_group_returns_highest_ranked_rows(spark, skewed):
    df = create_keyed_df(spark, skewed).dropna(subset="key").repartition(5)
    expected = [
        (*row, rank)
        for _, group in groupby(
            sorted(r for r in skewed if r[0]), key=lambda row: row[0]
        )
        for rank, row in enumerate(list(group)[:-4:-1], start=1)
    ]
    assert to_multiset(
        top_per_group(df, ["key"], [F.desc("place")], 3, "rank")
    ) == to_multiset(expected)


def test_finds_connected_components_in_long_chains_and_large_stars(spark):
    node_ids = random.Random(2).sample(range(-500, 500), 400)
    chain = node_ids[:250]
    star = node_ids[250:390]
    ring = node_ids[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring + ring[:1]),
    ]
    components_df = find_connected_components(
        create_df(
            spark, "child long, parent long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    expected = [
        (i, min(nodes))
        for nodes in (chain, star, ring)
        for i in nodes
        if i != min(nodes)
    ]
    assert to_multiset(components_df) == to_multiset(expected)


def test_small_star_graph_is_distributed_across_all_task_slots(spark, monkeypatch):
    batch_count = spark.sparkContext.accumulator(0)
    original_merge = components._merge_links
    observed_counts = []
    original_is_flat = components._is_flat

    def merge_spy(batches):
        for batch in original_merge(batches):
            batch_count.add(1)
            yield batch

    def is_flat_spy(edges_df):
        observed_counts.append(batch_count.value)
        return original_is_flat(edges_df)

    monkeypatch.setattr(components, "_merge_links", merge_spy)
    monkeypatch.setattr(components, "_is_flat", is_flat_spy)
    hub = 50 * get_task_count(spark)
    edges_df = create_df(
        spark, "child long, parent long", [(hub, leaf) for leaf in range(hub)]
    )
    with settings(spark, {ROWS_PER_SLICE_SETTING: "50000"}):
        components_df = find_connected_components(edges_df)
    assert observed_counts[0] == get_task_count(spark)
    assert to_multiset(components_df) == to_multiset(
        (child, 0) for child in range(1, hub + 1)
    )
