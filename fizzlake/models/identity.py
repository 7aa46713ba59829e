"""Entity resolution for brands with multiple flavour codes and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzlake.operators.components import find_connected_components
from fizzlake.operators.joins import lookup_join, with_group_aggregates
from fizzlake.sources.storage import materialize

_CODE_COLUMN = "ce_brand_flvr"


def find_identity_groups(bronze_df: DataFrame) -> DataFrame:
    """Group (code, name) pairs that are transitively connected by shared codes or names.

    Each code is linked to the smallest code of each of its names. This limits the graph to one
    edge per pair, regardless of how many codes share a name.
    """
    pairs_df = materialize(
        bronze_df.groupBy(_CODE_COLUMN, "brand_nm")
        .agg(F.count("*").alias("row_count"))
        .filter((F.trim(_CODE_COLUMN) != "") & (F.trim("brand_nm") != ""))
    )
    edges_df = with_group_aggregates(
        pairs_df, ["brand_nm"], first_code=F.min(_CODE_COLUMN)
    )
    roots_df = find_connected_components(
        edges_df.select(_CODE_COLUMN, "first_code")
    ).withColumnRenamed("node", _CODE_COLUMN)
    grouped_df = materialize(
        lookup_join(pairs_df, roots_df, [_CODE_COLUMN]).withColumn(
            "group_code", F.coalesce("root", _CODE_COLUMN)
        )
    )
    return with_group_aggregates(
        grouped_df, ["group_code"], group_pairs=F.count("*")
    ).select(_CODE_COLUMN, "brand_nm", "group_code", "group_pairs", "row_count")
