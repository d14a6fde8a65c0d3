"""Cluster patients using k-means on L2-normalised vectors of active codes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, size

from chartlake.operators.comorbidity import collect_code_sets
from chartlake.operators.joins import broadcast_if_small
from chartlake.operators.selections import active_codes
from chartlake.session import checkpoint, checkpoint_with_metric


def cluster_phenotypes(
    conditions: DataFrame,
    num_clusters: int = 6,
    seed: int = 1,
    max_attempts: int = 10,
    max_codes: int = 1_000_000,
) -> DataFrame:
    """Return each patient's `cluster` and `distance` from its centroid.

    Each distinct code set is clustered once, weighted by its patient count. Raises RuntimeError
    if all `max_attempts` runs leave a cluster empty. Raises ValueError if there are more than
    `max_codes` codes, since centroids have one dimension per code and are sent to every executor.
    """
    patients = checkpoint(collect_code_sets(active_codes(conditions)))
    code_sets, set_count = checkpoint_with_metric(
        patients.groupBy("codes").agg(count("*").alias("patients")), count("*")
    )
    if set_count > 1:
        clustered = _cluster(
            _vectorize_code_sets(code_sets, max_codes),
            min(num_clusters, set_count),
            range(seed, seed + max_attempts),
        )
    else:
        clustered = code_sets.withColumn("cluster", lit(0))
    return patients.join(
        broadcast_if_small(_with_distance(clustered)), "codes"
    ).selectExpr(
        "patient_id", "bigint(size(codes)) AS condition_count", "cluster", "distance"
    )


def _vectorize_code_sets(code_sets: DataFrame, max_codes: int) -> DataFrame:
    encoder = CountVectorizer(
        inputCol="codes", outputCol="ones", vocabSize=max_codes + 1
    ).fit(code_sets)
    if len(encoder.vocabulary) > max_codes:
        raise ValueError(f"There are more than {max_codes} active codes.")
    return Normalizer(inputCol="ones", outputCol="features").transform(
        encoder.transform(code_sets)
    )


def _cluster(vectors: DataFrame, num_clusters: int, seeds: range) -> DataFrame:
    kmeans = KMeans(
        k=num_clusters, weightCol="patients", predictionCol="cluster", maxIter=100
    )
    # In rare cases k-means produces an empty cluster, so retry with a different seed.
    for seed in seeds:
        predictions = kmeans.setSeed(seed).fit(vectors).transform(vectors)
        clustered, num_nonempty = checkpoint_with_metric(
            predictions.select("codes", "patients", "cluster"),
            size(collect_set("cluster")),
        )
        if num_nonempty == num_clusters:
            return clustered
    raise RuntimeError(
        f"K-means left a segment empty in each of {len(seeds)} attempts."
    )


def _with_distance(clustered: DataFrame) -> DataFrame:
    """Compute the distance from each unit vector x to its centroid c as sqrt(1 - 2 x.c + c.c)."""
    components = clustered.selectExpr(
        "*", "explode(codes) AS code", "1 / sqrt(size(codes)) AS x"
    )
    cluster_sizes = clustered.groupBy("cluster").agg(F.sum("patients").alias("members"))
    centroids = (
        components.groupBy("cluster", "code")
        .agg(expr("sum(patients * x) AS total"))
        .join(cluster_sizes, "cluster")
        .selectExpr("cluster", "code", "total / members AS c")
    )
    sq_norms = centroids.groupBy("cluster").agg(expr("sum(c * c) AS norm"))
    return (
        components.join(
            broadcast_if_small(centroids.join(sq_norms, "cluster")), ["cluster", "code"]
        )
        .groupBy("codes", "cluster")
        .agg(expr("sqrt(greatest(0D, 1 - 2 * sum(x * c) + max(norm))) AS distance"))
    )
