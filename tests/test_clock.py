"""Clock helpers do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from feedmart.functions.clock import fx_date, local_wall, minute_index, utc_wall


def test_local_and_fx_date_around_fixing_and_dst(spark):
    # Instants around the 16:00 fixing and both daylight-saving changes (UTC).
    rows = [(dt.datetime(2025, 3, 30, 0, 59, 59),), (dt.datetime(2025, 3, 30, 1, 0, 0),),
            (dt.datetime(2025, 10, 26, 0, 30),), (dt.datetime(2025, 10, 26, 1, 30),),
            (dt.datetime(2026, 1, 12, 14, 59, 59),), (dt.datetime(2026, 1, 12, 15, 0, 0),),
            (dt.datetime(2025, 3, 9, 7, 41),)]
    df = spark.createDataFrame([(r[0].isoformat(),) for r in rows], "s string").select(
        F.to_timestamp(F.concat(F.col("s"), F.lit("Z"))).alias("i"))
    out = df.select(local_wall("i", "Europe/Berlin").alias("l"), utc_wall("i").alias("u")).select(
        "l", "u", fx_date("l", 16).alias("fx"), minute_index("l").alias("m")).collect()
    local = [r["l"] for r in out]
    assert local == [dt.datetime(2025, 3, 30, 1, 59, 59), dt.datetime(2025, 3, 30, 3, 0, 0),
                     dt.datetime(2025, 10, 26, 2, 30), dt.datetime(2025, 10, 26, 2, 30),
                     dt.datetime(2026, 1, 12, 15, 59, 59), dt.datetime(2026, 1, 12, 16, 0, 0),
                     dt.datetime(2025, 3, 9, 8, 41)]
    assert [r["u"] for r in out] == [r[0] for r in rows]
    assert [r["fx"] for r in out][4:6] == [dt.date(2026, 1, 11), dt.date(2026, 1, 12)]
    epoch = dt.datetime(1970, 1, 1)
    assert [r["m"] for r in out] == [int((x - epoch).total_seconds()) // 60 for x in local]
