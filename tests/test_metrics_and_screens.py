from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import METRICS
from ledgerlens.operators import metrics


def _fields(spark, d):
    df = spark.createDataFrame([(list(d.items()),)], "e array<struct<k:string,v:bigint>>")
    return df.select(F.map_from_entries("e").alias("fields"))


def test_largest_magnitude_alternative_wins(spark):
    for revenues, sales, expected in [(12345, 1234, 12345), (12345, 123456, 123456)]:
        row = _fields(spark, {"Revenues": revenues, "SalesRevenueNet": sales}).select(
            *metrics.metrics_from_fields(F.col("fields"))).first()
        assert row["revenue"] == expected
    # Signs are kept and the earlier alternative wins a tie: -5, 5, 3 gives -5.
    row = _fields(spark, {"Revenues": -5, "SalesRevenueNet": 5, "SalesRevenueGoodsNet": 3}).select(
        *metrics.metrics_from_fields(F.col("fields"))).first()
    assert row["revenue"] == -5


def test_total_liabilities_sums_within_an_alternative(spark):
    row = _fields(spark, {"LiabilitiesCurrent": 1, "DeferredTaxLiabilitiesNoncurrent": 2, "LongTermDebtNoncurrent": 3,
                          "Liabilities": 5}).select(*metrics.metrics_from_fields(F.col("fields"))).first()
    assert row["total_liabilities"] == 6


def test_validation_message_order(spark):
    values = {m: 1 for m in METRICS}
    values.update(revenue=0, operating_cash=0, net_income=-3)
    df = spark.createDataFrame([(1, *values.values())], ["doc_id", *values.keys()])
    row = metrics.validate_reports(df).first()
    assert (row["valid"], row["missing"]) == (False, "Revenue,OperatingCash,")


REPORTS = "cik bigint, year int, quarter int, net_income bigint, revenue bigint, total_assets bigint, total_liabilities bigint"
