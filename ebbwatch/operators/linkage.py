"""Entity resolution: link accounts with the same owner by shared phone numbers and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    regexp_replace,
)

from ebbwatch.functions.calendars import days_since
from ebbwatch.functions.joins import skew_aware_join
from ebbwatch.functions.rules import is_churned
from ebbwatch.functions.text import normalize_text
from ebbwatch.operators.components import connected_components
from ebbwatch.policy import STANDARD, ChurnPolicy
from ebbwatch.sources.scratch import materialize


def account_links(customers: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) connecting accounts with the same normalized phone number or address.

    Each account links only to the lowest customer key with the same contact value, so a phone
    number shared by n accounts produces n - 1 edges rather than all pairs.
    """
    match_keys = array(
        regexp_replace("c_phone", "[^0-9]+", ""), normalize_text("c_address")
    )
    contacts = customers.select(
        "c_custkey", posexplode(match_keys).alias("kind", "contact")
    ).filter(col("contact") != "")
    shared_contacts = materialize(
        contacts.groupBy("kind", "contact")
        .agg(F.min("c_custkey").alias("a"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    linked = skew_aware_join(contacts, shared_contacts, ["kind", "contact"], "inner")
    return linked.select("a", col("c_custkey").alias("b")).filter(col("a") != col("b"))


def linked_account_risk(
    activity: DataFrame, links: DataFrame, policy: ChurnPolicy = STANDARD
) -> DataFrame:
    """Return each churned account's linked group and whether any member is still active.

    `activity` must include non-buyers, since accounts can be linked transitively through them.
    """
    labels = connected_components(links).withColumnRenamed("node", "c_custkey")
    churned = is_churned(col("days_since_last_order"), policy)
    accounts = materialize(
        activity.join(labels, "c_custkey", "left")
        .filter(churned | col("component").isNotNull())
        .select(
            "c_custkey",
            "last_order_date",
            "days_since_last_order",
            coalesce("component", "c_custkey").alias("component"),
        )
    )
    groups = materialize(
        accounts.groupBy("component").agg(
            F.min("c_custkey").alias("group_id"),
            count("*").alias("group_size"),
            F.max("last_order_date").alias("group_last_order_date"),
        )
    )
    group_days_inactive = days_since("group_last_order_date", policy.as_of)
    return skew_aware_join(
        accounts.filter(churned), groups, ["component"], "inner"
    ).select(
        "c_custkey",
        "group_id",
        "group_size",
        "group_last_order_date",
        (~is_churned(group_days_inactive, policy)).alias("still_buying"),
    )
