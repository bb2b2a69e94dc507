"""Tests for operators that split a group across tasks, configured to split small groups too."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.operators.components import connected_components
from ebbwatch.operators.linkage import account_links
from ebbwatch.operators.ordering import (
    quantile_boundaries,
    partition_by_range,
    with_position,
)
from ebbwatch.operators.outreach import holdout_sample
from ebbwatch.plans import (
    customers,
    customers_sql,
    segments,
    segments_sql,
    upkeep,
    upkeep_sql,
)
from ebbwatch.plans.year_end import read_churned
from tests.support import (
    assert_matches_sql,
    customer,
    customer_change,
    make_table_df,
    make_df,
    rows,
    write_warehouse,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_keys(spark, how):
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    fact_df = spark.range(0, 30_000, 1, 32).select(key.alias("key"))
    dim_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew_aware_join(fact_df, dim_df, ["key"], how)
    assert rows(joined_df) == rows(fact_df.join(dim_df, ["key"], how))
    key_partition_counts = Counter(rows(joined_df.select("key", spark_partition_id())))
    assert max(key_partition_counts.values()) < 3000


def test_partition_by_range_distributes_equal_values(spark):
    partitioned_df = partition_by_range(
        spark.range(4000).withColumn("value", lit(1)), "value", "id"
    )
    sizes = [size for _, size in rows(partitioned_df.groupBy("slice").count())]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_positions_match_in_memory_sort(spark):
    rng = random.Random(2)
    names = ["big"] * 6 + [None, "", "small"]
    records = [(n, rng.choice(names), rng.randrange(4)) for n in range(600)]
    df = make_df(spark, records, "id int, team string, score int")
    teams = defaultdict(list)
    for key, team, _ in sorted(records, key=lambda record: (-record[2], record[0])):
        teams[team].append(key)
    expected = [
        (key, n, len(keys)) for keys in teams.values() for n, key in enumerate(keys, 1)
    ]
    ranked_df = with_position(df, [desc("score"), "id"], by=["team"])
    assert rows(ranked_df, "id", "position", "group_size") == sorted(expected)


def test_quantile_boundaries_match_in_memory_sort(spark):
    rng = random.Random(8)
    cents = {
        "one": [5],
        "two": [-1, 1],
        "tied": [0] * 90 + [7] * 3,
        "around_zero": [rng.randint(-30, 30) for _ in range(101)],
        "one_bin": [10**22 + rng.randrange(50) for _ in range(99)],
        "wide": [
            (-1) ** n * rng.randrange(10 ** rng.randint(1, 20)) for n in range(500)
        ],
    }
    groups = {
        name: sorted(Decimal(n).scaleb(-2) for n in values)
        for name, values in cents.items()
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    df = make_df(spark, records, "name string, amount decimal(38,2)")
    assert rows(quantile_boundaries(df, "amount", 5, by="name")) == sorted(
        (name, values[math.ceil(k * len(values) / 5) - 1])
        for name, values in groups.items()
        for k in range(1, 5)
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (customers.rfm_scores, customers_sql.RFM_SCORES),
        (segments.risk_concentration, segments_sql.RISK_CONCENTRATION),
        (segments.policy_comparison, segments_sql.POLICY_COMPARISON),
        (customers.linked_account_risk, customers_sql.LINKED_ACCOUNT_RISK),
        (upkeep.source_contract, upkeep_sql.SOURCE_CONTRACT),
        (upkeep.order_change_merge, upkeep_sql.ORDER_CHANGE_MERGE),
        (upkeep.activity_correction_refresh, upkeep_sql.ACTIVITY_CORRECTION_REFRESH),
    ],
    ids=["rfm", "concentration", "policies", "links", "source", "merge", "refresh"],
)
def test_plans_match_sql_when_groups_span_tasks(spark, odd_folder, plan, sql):
    assert_matches_sql(plan(spark, odd_folder), sql, odd_folder)


def test_segment_history_matches_sql_when_customer_spans_partitions(spark, tmp_path):
    rng = random.Random(4)
    random_changes = [
        (rng.choice("UUD"), rng.choice(["A", "B", None])) for _ in range(150)
    ]
    repeated_updates = [("U", "A")] * 300
    changes = [
        customer_change(n, op, 2, -n, segment)
        for n, (op, segment) in enumerate(
            random_changes + repeated_updates + random_changes
        )
    ]
    base_customers = [customer(key, "A") for key in (1, 2, 3)]
    folder = write_warehouse(
        tmp_path, dw_customers=base_customers, customer_changes=changes
    )
    history_df = upkeep.customer_segment_history(spark, folder)
    assert_matches_sql(history_df, upkeep_sql.CUSTOMER_SEGMENT_HISTORY, folder)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    nodes = random.Random(6).sample(range(-(2**40), 2**40), 1503)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    cycle = nodes[1500:]
    edges = [
        *pairwise(chain),
        *((node, star[0]) for node in star),
        *pairwise(cycle + cycle[:1]),
    ]
    labels_df = connected_components(make_df(spark, edges, "a long, b long"))
    components = defaultdict(list)
    for node, component in rows(labels_df):
        components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, cycle)))
    assert all(component in members for component, members in components.items())


def test_shared_phone_produces_one_link_per_account(spark):
    accounts = [customer(key, c_phone=f"00{'-' * (key % 3)}1") for key in range(200)]
    links_df = account_links(make_table_df(spark, "dw_customers", accounts))
    assert rows(links_df) == [(0, n) for n in range(1, 200)]


@pytest.mark.parametrize("warehouse", ["sample_folder", "odd_folder", "empty_folder"])
def test_holdout_samples_ten_percent_of_each_stratum(spark, request, warehouse):
    folder = request.getfixturevalue(warehouse)
    sample = rows(customers.outreach_holdout_sample(spark, folder))
    churned = rows(
        read_churned(spark, folder), "c_custkey", "c_mktsegment", "churn_risk_tier"
    )
    assert [row[:3] for row in sample] == churned
    holdout_counts = Counter(row[1:3] for row in sample if row[3])
    sizes = Counter(row[1:] for row in churned)
    assert all(
        abs(holdout_counts[stratum] - size / 10) < 1 for stratum, size in sizes.items()
    )


def test_holdout_selection_depends_only_on_seed(spark, large_sample_folder):
    churned_df = read_churned(spark, large_sample_folder)

    def get_holdout_keys(df, seed):
        return {
            key for key, *_, held_out in rows(holdout_sample(df, seed=seed)) if held_out
        }

    baseline = get_holdout_keys(churned_df, 1)
    assert (
        get_holdout_keys(
            churned_df.repartition(3).sortWithinPartitions("total_revenue"), 1
        )
        == baseline
    )
    assert len(get_holdout_keys(churned_df, 2) & baseline) < 0.2 * len(baseline)
    for column in ("c_custkey", "total_revenue", "days_since_last_order"):
        ranked = [key for _, key in rows(churned_df, column, "c_custkey")]
        assert (
            0.4
            < len(baseline.intersection(ranked[: len(ranked) // 2])) / len(baseline)
            < 0.6
        )
