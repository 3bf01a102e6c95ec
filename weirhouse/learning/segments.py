"""Segment products by clustering on revenue, sentiment and stock instead of using fixed median thresholds."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from weirhouse.model.schema import UNKNOWN_KEY
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import ObservedTable

log = logging.getLogger(__name__)

NUM_SEGMENTS = 4
FEATURES = ("revenue_z", "stock_z", "sentiment_z")

_SEED = 7
_MAX_ITERATIONS = 50

# K-means converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005


def standardise_features(scorecard: DataFrame) -> ObservedTable:
    """Return feature z-scores for each known product. Log scaling keeps best sellers from forming singleton clusters."""

    def log_scale(measure: str) -> Column:
        return log1p(greatest(col(measure).cast("double"), lit(0.0)))

    raw_features = scorecard.where(col("product_key") != UNKNOWN_KEY).select(
        "product_key",
        log_scale("revenue"),
        log_scale("on_hand"),
        zeroifnull("avg_sentiment"),
    )
    moments = {name: array(avg(name), stddev_pop(name)) for name in FEATURES}
    features, metrics = stage(raw_features.toDF("product_key", *FEATURES), **moments)

    def z_score(name: str) -> Column:
        mean, stddev = metrics[name]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    summary = {
        "rows": metrics["rows"],
        "vary": any(metrics[name][1] for name in FEATURES),
    }
    return ObservedTable(
        features.withColumns({name: z_score(name) for name in FEATURES}), summary
    )


def segment_products(scorecard: DataFrame) -> ObservedTable:
    """Cluster products with k-means and report each segment's ``size`` and ``centre`` as metrics.

    Segments are numbered from 1 in descending revenue order, so the numbering is consistent across runs.
    """
    features, summary = standardise_features(scorecard)
    if not summary["vary"]:
        single_segment = {
            "size": summary["rows"],
            "centre": dict.fromkeys(FEATURES, 0.0),
        }
        return ObservedTable(
            features.withColumn("segment", lit(1).cast("bigint")),
            {"segment_1": single_segment},
        )
    vectors_df = features.withColumn("features", array_to_vector(array(*FEATURES)))
    model = KMeans(
        k=NUM_SEGMENTS, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(vectors_df)

    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    sizes = model.summary.clusterSizes
    clusters_by_revenue = sorted(
        range(len(centroids)), key=centroids.__getitem__, reverse=True
    )
    metrics = {
        f"segment_{rank}": {
            "size": sizes[cluster],
            "centre": dict(zip(FEATURES, centroids[cluster])),
        }
        for rank, cluster in enumerate(clusters_by_revenue, start=1)
    }
    log.info("product segments: %s", metrics)
    segment = array_position(lit(clusters_by_revenue), col("prediction"))
    return ObservedTable(
        model.transform(vectors_df).select(*features.columns, segment.alias("segment")),
        metrics,
    )
