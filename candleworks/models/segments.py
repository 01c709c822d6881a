"""K-means clustering of symbols by trading activity, volatility and turnover."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.prices import log_ratio
from candleworks.scratch import materialize

_FEATURES = ("activity", "swing", "turnover")
_POINTS_PER_TASK = 250_000
_SEEDS = (0, 1, 2)

# Features are rounded because partial sums merge in nondeterministic order, which adds
# floating-point noise to the last digits.
_DECIMALS = 9


def build_symbol_profiles(minutes: DataFrame) -> DataFrame:
    """Compute each symbol's log candle count, mean log high-low range and log mean turnover."""
    return minutes.groupBy("symbol").agg(
        F.expr("ln(count(*)) AS activity"),
        F.avg(F.abs(log_ratio("high", "low"))).alias("swing"),
        F.expr("log1p(avg(close * greatest(volume, 0))) AS turnover"),
    )


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``, an array of standardized features. Constant features are set to 0."""
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    )
    scaled_features = [
        (
            F.round((F.col(name) - mean) / stddev, _DECIMALS)
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(_FEATURES, moments.first())
    ]
    return profiles.withColumn("point", F.array(*scaled_features))


def _fit_kmeans(points: DataFrame, n_points: int, n_segments: int) -> KMeansModel:
    """Fit k-means to convergence per seed. Select by fewest empty clusters, then lowest cost."""
    # Initialization depends on partitioning and row order, so make both deterministic first.
    training_data = materialize(
        points.repartition(n_points // _POINTS_PER_TASK + 1, "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector(F.col("point")))
    )
    kmeans = KMeans(k=n_segments, weightCol="count", maxIter=2**31 - 1, tol=1e-7)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_segments - n_nonempty, round(model.summary.trainingCost, 6)

    return min(
        (kmeans.setSeed(seed).fit(training_data) for seed in _SEEDS),
        key=get_selection_key,
    )


def segment(minutes: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add each symbol's ``segment`` to its profile. Segments are numbered by smallest symbol."""
    profiles = _with_scaled_features(materialize(build_symbol_profiles(minutes)))
    points = profiles.groupBy("point").count()
    n_points = points.count()
    if n_points < 2:
        return profiles.select("symbol", *_FEATURES, F.lit(0).alias("segment"))
    predictions = _fit_kmeans(points, n_points, n_segments).transform(
        profiles.withColumn("features", array_to_vector(F.col("point")))
    )
    min_symbols = (
        predictions.groupBy("prediction").agg(F.min("symbol").alias("symbol")).collect()
    )
    cluster_order = [
        row["prediction"] for row in sorted(min_symbols, key=lambda row: row["symbol"])
    ]
    segment_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return predictions.select(
        "symbol", *_FEATURES, segment_id.cast("int").alias("segment")
    )
