"""Reporting dates for the year-end review and input readers shared by most plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.calendars import Mondays
from ebbwatch.operators.activity import customer_activity
from ebbwatch.operators.risk import customer_risk_tiers
from ebbwatch.policy import STANDARD
from ebbwatch.sources.configured import Source, Sources
from ebbwatch.sources.warehouse import Warehouse

RUN_TIME = datetime(1999, 1, 4, 8, 0)
PREVIOUS_YEAR_END = date(1997, 12, 31)
REPORT_YEAR_WEEKS = Mondays(date(1998, 1, 1), STANDARD.as_of)
SIX_YEAR_WEEKS = Mondays(date(1993, 1, 1), STANDARD.as_of)


def external_sources(data_dir: str) -> Sources:
    """Return sources for an external system's tables, which use different names and types."""
    tables = {"dw_customers": "customer", "dw_orders": "orders"}
    return Sources(
        {name: Source(f"{data_dir}/{file}.parquet") for name, file in tables.items()}
    )


def read_tables(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read the customers (key, name, segment and any `extra_columns`) and the orders."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.customers(*extra_columns), warehouse.orders()


def read_buyer_activity(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return activity metrics for customers with at least one order."""
    return customer_activity(*read_tables(spark, data_dir, *extra_columns))


def read_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics for all customers, including those with no orders."""
    return customer_activity(*read_tables(spark, data_dir), keep_non_buyers=True)


def read_churned(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Return churned customers and their risk tiers under the standard policy."""
    return customer_risk_tiers(read_buyer_activity(spark, data_dir, *extra_columns))
