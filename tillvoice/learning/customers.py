"""Customer segmentation by purchase frequency, total spend and average discount."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.sources.scratch import materialise


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return one row per customer with the three features and a k-means ``cluster_id``, 0 for the lowest spenders.

    Order line count and total sales are log-transformed so that the guest checkout account does not form its own
    cluster on volume alone. All three features are standardized.
    """
    customer_metrics_df = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_lines"),
            F.sum("sales").alias("total_sales"),
            F.coalesce(F.avg("discount"), F.lit(0.0)).alias("avg_discount"),
        )
    )
    customers_df = materialise(customer_metrics_df, "customers")
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster_id", F.lit(0))

    raw_features = F.array(
        F.log1p("order_lines"), F.log1p("total_sales"), "avg_discount"
    )
    features_df = customers_df.withColumn("measures", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    # The block solver fails on a block of customers who all lie exactly at the mean.
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.02, solver="row").fit(
        scaled_df
    )

    centroid_spend = [centroid[1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster_id = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(scaled_df).select(
        *customers_df.columns, cluster_id.alias("cluster_id")
    )
