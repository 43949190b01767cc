"""K-means clustering of users."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelstats.session import get_shuffle_partitions

_USERS_PER_TASK = 10_000


def cluster_users(users: DataFrame, k: int, iterations: int) -> DataFrame:
    """Assign each user a ``cluster`` and drop the ``features`` vector.

    K-means initialization depends on partitioning and row order, so the input is repartitioned and
    sorted by user id first. This makes the clusters independent of the source file layout.
    """
    n_users = users.count()
    if not n_users:
        return users.withColumn("cluster", lit(0)).drop("features")
    n_tasks = math.ceil(n_users / _USERS_PER_TASK)
    partitioned = users.repartition(
        min(n_tasks, get_shuffle_partitions(users.sparkSession)), "user_id"
    )
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=k, maxIter=iterations, solver="row", seed=0, predictionCol="cluster"
    )
    return (
        kmeans.fit(partitioned.sortWithinPartitions("user_id"))
        .transform(users)
        .drop("features")
    )
