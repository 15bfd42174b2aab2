import datetime
import decimal
import json

from pyspark.sql import functions as F
from rivulet.sinks.kafka import message_payload


def test_raw_payload_keeps_value_and_headers(spark):
    df = spark.createDataFrame([("line",)], "value string").withColumn(
        "headers", F.array(F.struct(F.lit("seq").alias("key"), F.lit(b"1").alias("value")))
    )
    out = message_payload(df, "raw")
    assert out.columns == ["value", "headers"]
