"""Write ranked lists of lapsed and silent customers, partitioned by as-of date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbwatch.operators.activity import (
    customer_activity,
    lapsed_customers,
    silent_customers,
)
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.configured import Sources
from ebbwatch.sources.partitions import replace_partitions
from ebbwatch.sources.scratch import Scratch


def store_customer_lists(
    spark: SparkSession,
    sources: Sources,
    path: str,
    policy: ChurnPolicy = STANDARD,
    nulls_first: bool = True,
) -> DataFrame:
    """Write both lists to the policy's `as_of` partition and return the lists for all dates.

    Inputs are validated before anything is written, and a rerun overwrites only its own partition.
    `nulls_first` sorts customers with null revenue first instead of last.
    """
    customers = sources.customers(spark)
    orders = sources.orders(spark)
    with Scratch(spark) as scratch:
        activity = customer_activity(
            customers, orders, policy.as_of, keep_non_buyers=True
        )
        activity = scratch.materialize(activity)
        lapsed, silent = (
            rank_customers(activity, policy, nulls_first).select(
                lit(policy.as_of).alias("as_of"), lit(list_name).alias("list_name"), "*"
            )
            for list_name, rank_customers in (
                ("lapsed", lapsed_customers),
                ("silent", silent_customers),
            )
        )
        return replace_partitions(
            lapsed.unionByName(silent), path, "as_of", [policy.as_of]
        )
