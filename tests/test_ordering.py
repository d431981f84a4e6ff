"""Positions in a global order."""

from pyspark.sql import functions as F

from docketflow.operators.ordering import with_sequence


def test_sequence_of_many_rows_has_no_gaps(spark):
    # Made-up rows: enough for several partitions, with a wide column that the order does not use.
    rows = spark.range(0, 200_000, 1, 8).select((F.col("id") * 7919 % 200_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    numbered = with_sequence(rows, ["k"]).toPandas().sort_values("k")
    assert numbered["seq"].tolist() == list(range(1, 200_001))
