"""Clustering of churned customers, as a data-driven alternative to rule-based tiers."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, greatest, lit, log, log1p

from ebbwatch.sources.scratch import materialize


def cluster_churned_customers(
    churned_df: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised, log-transformed recency, order count and revenue.

    Clusters are numbered by descending centroid revenue, so `cluster_id` is broadly comparable
    across runs.
    """
    customers_df = materialize(
        churned_df.select(
            "c_custkey", "days_since_last_order", "total_orders", "total_revenue"
        )
    )
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster_id", lit(0))

    log_revenue = log1p(greatest("total_revenue", lit(0)))
    features = array_to_vector(
        array(log_revenue, log("days_since_last_order"), log("total_orders"))
    )
    features_df = customers_df.withColumn("point", features)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01)
    model = Pipeline(stages=[scaler, k_means]).fit(features_df)

    centroids = model.stages[-1].clusterCenters()
    labels_by_revenue = sorted(
        range(len(centroids)), key=lambda label: -centroids[label][0]
    )
    label_to_rank = lit(
        [labels_by_revenue.index(label) for label in range(len(centroids))]
    )
    cluster_id = get(label_to_rank, col("prediction")).alias("cluster_id")
    return model.transform(features_df).select(*customers_df.columns, cluster_id)
