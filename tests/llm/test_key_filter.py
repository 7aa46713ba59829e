import pytest
from pyspark.sql import functions as F

from fizzlake.llm.key_filter import might_match


@pytest.mark.parametrize(
    "max_bits, most_others", [(2**20, 900), (2048, 4500), (999, 9000)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bits, most_others
):
    df = spark.range(10_000).withColumn("key", F.nullif("id", F.lit(0)))
    is_member = F.col("id") < 1000
    predicate = might_match(df.filter(is_member), ["key"], max_bits)
    true_positives, false_positives = (
        df.filter(predicate).agg(F.count_if(is_member), F.count_if(~is_member)).first()
    )
    assert true_positives == 1000
    assert false_positives <= most_others


def test_filter_built_from_empty_table_matches_nothing(spark):
    assert spark.range(100).filter(~might_match(spark.range(0), ["id"])).count() == 100
