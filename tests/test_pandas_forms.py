"""The pandas UDF forms of the formatting functions agree with the native expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from partylake.functions import formatting as fmt
from partylake.functions import pandas_formats as P


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_struct_array_map_forms_agree(spark, odd):
    c = spark.read.parquet(f"{odd}/customer_profiles.parquet")
    fn, ln = F.col("first_name"), F.col("last_name")
    native = c.select("customer_id", fmt.full_name(fn, ln), fmt.address_text(F.col("address")),
                      fmt.contacts_text(F.col("contact_info")))
    pandas = c.select("customer_id", P.format_struct_udf(fn, ln, F.col("address"), F.col("contact_info")).alias("s")) \
        .select("customer_id", "s.*")
    _same(native, pandas)
    native = c.select("customer_id", fmt.full_name(fn, ln), fmt.addresses_text(F.col("past_addresses")),
                      fmt.contacts_text(F.col("contact_info")))
    pandas = c.select("customer_id", P.format_array_udf(fn, ln, F.col("past_addresses"), F.col("contact_info"))
                      .alias("s")).select("customer_id", "s.*")
    _same(native, pandas)
    wrapped = c.withColumn("w", F.struct(F.col("past_addresses").alias("addresses")))
    pandas = wrapped.select("customer_id", P.format_wrapped_array_udf(fn, ln, F.col("w"), F.col("contact_info"))
                            .alias("s")).select("customer_id", "s.*")
    _same(native, pandas)
    native = c.select("customer_id", fmt.full_name(fn, ln), fmt.address_book_text(F.col("address_book")),
                      fmt.contacts_text(F.col("contact_info")))
    pandas = c.select("customer_id", P.format_map_udf(fn, ln, F.col("address_book"), F.col("contact_info"))
                      .alias("s")).select("customer_id", "s.*")
    _same(native, pandas)


def test_fanout_forms_agree(spark, odd):
    c = spark.read.parquet(f"{odd}/customer_profiles.parquet")
    fn, ln, pa = F.col("first_name"), F.col("last_name"), F.col("past_addresses")
    native = {r[0]: r[1] for r in c.select("customer_id", fmt.fan_out_records(fn, ln, pa)).collect()}
    pandas = {r[0]: r[1] for r in c.select("customer_id", P.record_fanout_udf(fn, ln, pa)).collect()}
    assert native == pandas


def test_expand_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "")], "id long, text string")
    out = P.expand_rows(df, lambda t: [{"word": w} for w in t.split()], "struct<word:string>", ["text"], ["id"])
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (1, "b")]
