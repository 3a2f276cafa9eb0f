"""Erasing personal data without breaking what refers to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.sources.reader import Tables

# Tables that name a shopper, with the time at which each row shows activity.
ACTIVITY = {
    "shop_orders": "order_date",
    "carts": "created_date",
    "reviews": "created_at",
    "order_requests": "requested_at",
}


def inactive_shoppers(t: Tables, cutoff: str) -> DataFrame:
    """(user_id, last_activity, action) for shoppers without activity since ``cutoff``.

    One that no other table names is ``deleted``, the others ``anonymised``: their
    orders, carts and reviews must keep pointing to a shopper.
    """
    activity = reduce(DataFrame.unionByName, [t[name].select("user_id", F.col(at).alias("at")) for name, at in ACTIVITY.items()])
    last = activity.groupBy("user_id").agg(F.max("at").alias("_last"), F.lit(True).alias("_named"))
    return (
        t.shoppers.select("user_id", "registration_date")
        .join(last, "user_id", "left")
        .select(
            "user_id",
            # NULLs are left out of the comparison.
            F.greatest("registration_date", "_last").alias("last_activity"),
            F.when(F.col("_named"), "anonymised").otherwise("deleted").alias("action"),
        )
        .filter(F.col("last_activity") < F.lit(cutoff).cast("timestamp_ntz"))
    )


def erase_shoppers(shoppers: DataFrame, inactive: DataFrame) -> DataFrame:
    """``shoppers`` without the deleted ones, and without the personal data of the anonymised.

    The new values follow from the id alone, so they stay unique and reveal
    nothing.  No password matches the new hash.
    """
    erased = F.col("action").isNotNull()
    blank = {
        "first_name": F.lit("Erased"),
        "last_name": F.lit("Shopper"),
        "email": F.concat(F.lit("erased-"), F.col("user_id").cast("string"), F.lit("@shoppers.invalid")),
        "password_hash": F.lit("!"),
        "phone": F.lit(None).cast("string"),
    }
    joined = shoppers.join(inactive.select("user_id", "action"), "user_id", "left").filter(~F.col("action").eqNullSafe("deleted"))
    return joined.withColumns({c: F.when(erased, new).otherwise(F.col(c)) for c, new in blank.items()}).select(*shoppers.columns)


ERASE_INACTIVE_SHOPPERS_SQL = """
WITH a AS (
  SELECT user_id, order_date AS moment FROM shop_orders UNION ALL SELECT user_id, created_date FROM carts
  UNION ALL SELECT user_id, created_at FROM reviews UNION ALL SELECT user_id, requested_at FROM order_requests),
l AS (
  SELECT s.user_id, GREATEST(s.registration_date, (SELECT MAX(moment) FROM a WHERE a.user_id = s.user_id)) AS last_activity
  FROM shoppers s)
SELECT user_id, last_activity,
       CASE WHEN user_id IN (SELECT user_id FROM a) THEN 'anonymised' ELSE 'deleted' END AS action
FROM l WHERE last_activity < TIMESTAMP '2025-07-01 00:00:00'
"""
