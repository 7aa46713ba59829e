"""Impute the trade group for sales whose channel is missing from the lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.joins import lookup_join, with_size_stats
from fizzlake.operators.numbering import top_per_group
from fizzlake.schemas import TRADE_GROUP
from fizzlake.silver.channels import add_trade_group
from fizzlake.sources.storage import materialize

# The seller's outlet class is the strongest predictor of trade group. The brand overrides it
# only when its top group leads the runner-up by at least MIN_LEAD_RATIO standard errors.
COARSE_CONTEXT = ("chnl_group",)
FINE_CONTEXT = ("chnl_group", "brand_nm")
MIN_LEAD_RATIO = 3.0


@dataclass(frozen=True)
class TradeGroupModel:
    """Predicts the most frequent group per context, backing off from fine to coarse to global."""

    fine: DataFrame
    coarse: DataFrame
    overall: str | None

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "TradeGroupModel":
        """Fit the model in a single pass over raw sales labelled with ``known_group``."""
        counts_df = materialize(
            labelled_df.groupBy(*FINE_CONTEXT, "known_group").count()
        )
        group_counts_df = counts_df.groupBy("known_group").agg(
            F.sum("count").alias("sales")
        )
        mode_row = group_counts_df.orderBy(F.desc("sales"), "known_group").first()
        return cls(
            fine=with_size_stats(
                _find_dominant_groups(
                    counts_df, FINE_CONTEXT, MIN_LEAD_RATIO, "fine_guess"
                )
            ),
            coarse=with_size_stats(
                _find_dominant_groups(counts_df, COARSE_CONTEXT, 0.0, "coarse_guess")
            ),
            overall=mode_row.known_group if mode_row else None,
        )

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add ``predicted_group``, which is null only if the training set was empty."""
        joined_df = lookup_join(sales_df, self.fine, FINE_CONTEXT, null_safe=True)
        joined_df = lookup_join(
            joined_df, self.coarse, COARSE_CONTEXT, null_safe=True, keys_from=sales_df
        )
        prediction = F.coalesce("fine_guess", "coarse_guess", F.lit(self.overall))
        return joined_df.withColumn("predicted_group", prediction).drop(
            "fine_guess", "coarse_guess"
        )


def impute_trade_groups(
    bronze_df: DataFrame, channels_df: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Train on mapped sales loaded before ``training_cutoff`` and predict for all other rows.

    Later rows with a ``known_group`` serve as a holdout set for measuring accuracy.
    """
    sales_df = add_trade_group(bronze_df, channels_df).withColumnRenamed(
        TRADE_GROUP, "known_group"
    )
    is_training = F.isnotnull("known_group") & (F.col("loaded_at") < training_cutoff)
    model = TradeGroupModel.fit(sales_df.filter(is_training))
    predictions_df = model.predict(sales_df.filter(~is_training))
    return predictions_df.select("row_id", "known_group", "predicted_group")


def _find_dominant_groups(
    counts_df: DataFrame, context: Sequence[str], min_z_score: float, output_column: str
) -> DataFrame:
    group_counts_df = counts_df.groupBy(*context, "known_group").agg(
        F.sum("count").alias("sales")
    )
    top_two_df = top_per_group(
        group_counts_df, context, [F.desc("sales"), "known_group"], 2, "place"
    )
    z_score = (2 * F.max("sales") - F.sum("sales")) / F.sqrt(F.sum("sales"))
    top_groups_df = top_two_df.groupBy(*context).agg(
        F.min_by("known_group", "place").alias(output_column), z_score.alias("lead")
    )
    return top_groups_df.filter(F.col("lead") >= min_z_score).drop("lead")
