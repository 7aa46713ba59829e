"""Cluster brands into segments by their sales mix across trade groups."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.functions.money import precise_sum
from fizzlake.operators.joins import lookup_join
from fizzlake.operators.numbering import add_row_number
from fizzlake.session import map_concurrently
from fizzlake.silver.sales import countable_sales
from fizzlake.sources.storage import materialize

# k-means only finds a local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3, 4)


def segment_brands(
    silver_df: DataFrame, segment_count: int = 4, min_rows: int = 30
) -> DataFrame:
    """Assign each brand a ``segment_no``, or null if it has too few sales for a reliable mix."""
    brands_df = materialize(build_trade_group_profiles(silver_df))
    eligible_profile = F.when(F.col("row_count") >= min_rows, F.col("profile"))
    brands_df = brands_df.withColumn("profile", eligible_profile)
    profiles_df = materialize(
        brands_df.filter(F.isnotnull("profile")).groupBy("profile").count()
    )
    if profiles_df.count() <= segment_count:
        segments_df = add_row_number(profiles_df, ["profile"], "segment_no")
    else:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        segments_df = _fit_best_model(features_df, segment_count).transform(features_df)
    segments_df = segments_df.select("profile", F.col("segment_no").cast("int"))
    return lookup_join(brands_df, segments_df, ["profile"]).drop("profile")


def build_trade_group_profiles(silver_df: DataFrame) -> DataFrame:
    """Return each brand's positive sales count and volume share per trade group (``profile``)."""
    mix_df = materialize(
        countable_sales(silver_df, "brand_nm", "trade_group")
        .filter(F.col("volume") > 0)
        .groupBy("brand_nm", "trade_group")
        .agg(F.count("*").alias("row_count"), precise_sum("volume").alias("volume"))
    )
    feature_index_df = add_row_number(
        mix_df.select("trade_group").distinct(), ["trade_group"], "axis", start=1
    )
    # Round so that proportional mixes compare equal despite floating-point error.
    shares = F.transform(
        F.sequence(F.lit(1).cast("long"), F.lit(feature_index_df.count())),
        lambda index: F.round(
            F.zeroifnull(F.col("volumes")[index]) / F.col("volume"), 12
        ),
    )
    return (
        lookup_join(mix_df, feature_index_df, ["trade_group"])
        .groupBy("brand_nm")
        .agg(
            F.sum("row_count").alias("row_count"),
            precise_sum("volume").alias("volume"),
            F.map_from_entries(F.collect_list(F.struct("axis", "volume"))).alias(
                "volumes"
            ),
        )
        .select("brand_nm", "row_count", shares.alias("profile"))
    )


def _fit_best_model(features_df: DataFrame, segment_count: int) -> KMeansModel:
    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        k_means = KMeans(
            k=segment_count, seed=seed, initSteps=4, maxIter=100, weightCol="count"
        )
        model = k_means.setPredictionCol("segment_no").fit(features_df)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (-non_empty_clusters, model.summary.trainingCost), model

    return min(
        map_concurrently(features_df.sparkSession, fit, SEEDS), key=lambda run: run[0]
    )[1]
