"""Remind customers of carts they left, as a stream over the event feed.

A cart is left when its customer neither adds to it nor buys within a day.
Events of a customer that follow each other within a day form a session, so
only the last event of a session can be a left cart.  A session closes when
event time has passed its day for certain, so a reminder goes out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATENESS = "1 hour"
#: An event exactly a day after the last one still belongs to its session.
GAP = "1 day"


def cart_reminders(events: DataFrame) -> DataFrame:
    """``customer_id``, ``cart_time`` and ``remind_at`` of every left cart of a stream of parsed events.

    Events may arrive an hour late; a later one counts only while its session is open.
    """
    telling = events.where(F.col("event_type").isin("add_to_cart", "purchase")).withWatermark("event_time", LATENESS)
    # Of events at the same time, the cart comes last.
    last = F.max(F.struct(F.unix_micros("event_time").alias("at"), (F.col("event_type") == "add_to_cart").alias("is_cart"))).alias("last")
    left = telling.groupBy("customer_id", F.session_window("event_time", GAP)).agg(last).where("last.is_cart")
    cart_time = F.timestamp_micros("last.at")
    return left.select("customer_id", cart_time.alias("cart_time"), (cart_time + F.expr("INTERVAL '24' HOUR")).alias("remind_at"))
