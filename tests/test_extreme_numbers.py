"""Reports over extreme or missing numbers."""

from pyspark.sql import functions as F

from sievework.operators.sketches import QUANTILES, approx_quantiles, sampled_rates
from sievework.plans.gold_reports import exact_sum


def test_quantiles_of_an_empty_table_are_null_rows(spark):
    rows = approx_quantiles(spark.createDataFrame([], "year bigint"), "year").collect()
    assert [tuple(r) for r in rows] == [(p, None) for p in QUANTILES]


def test_sum_beyond_bigint_does_not_stop_the_report(spark):
    largest = 2**63 - 1
    total = exact_sum(F.col("n"))
    row = spark.createDataFrame([(largest,), (largest,), (None,)], "n bigint").agg(total.alias("exact"), total.try_cast("bigint").alias("fits")).first()
    assert (int(row.exact), row.fits) == (2 * largest, None)


def test_sampled_rates_do_not_depend_on_partitions(spark):
    rows = spark.range(20000).select(
        F.lit(1).alias("file_id"), F.col("id").alias("line_no"), F.when(F.col("id") % 10 == 0, "quarantine").otherwise("clean").alias("route")
    )
    few, many = (sampled_rates(spark, rows.repartition(n), 0.1).collect() for n in (2, 7))
    assert few == many
    assert few[0].ci_low < 0.1 < few[0].ci_high
    assert sampled_rates(spark, rows.limit(0)).first().estimate is None
