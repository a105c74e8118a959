"""The next message to a person after each message from them, without one task per busy mailbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``requests`` with ``reply_id`` and ``replied_at``: the earliest reply to the same person that is strictly later.

    ``requests`` has ``person_id, asked_at`` and any other columns; ``replies`` has ``person_id, reply_id, replied_at``. Of equal times
    the smallest ``reply_id`` counts. Both are NULL when there is no such reply, or no person or time to go by.

    A person's messages are cut into days. Within a day they are sorted; what no reply of the same day answers, the first
    reply of the next day with one does. So a mailbox with a large share of all rows is spread over as many tasks as
    it has days, and only one row per person and day is ever sorted by person.
    """
    day = lambda time: F.unix_date(F.to_date(time)).cast("long")
    known = F.col("person_id").isNotNull() & F.col("asked_at").isNotNull()
    # rows that nothing can answer get a number of their own instead of a day, which spreads them
    asked = requests.select(F.when(known, F.col("person_id")).alias("__person"),
                            F.when(known, day("asked_at")).otherwise(F.xxhash64(*requests.columns)).alias("__day"),
                            F.col("asked_at").alias("__at"), F.struct(*requests.columns).alias("__request"),
                            F.lit(None).cast(replies.select(F.struct("replied_at", "reply_id")).schema[0].dataType).alias("__reply"))
    sent = replies.where("person_id is not null and replied_at is not null").select(
        F.col("person_id").alias("__person"), day("replied_at").alias("__day"), F.col("replied_at").alias("__at"),
        F.lit(None).cast(asked.schema["__request"].dataType).alias("__request"), F.struct("replied_at", "reply_id").alias("__reply"))

    # latest first; requests come before replies of the same time, which are not later than they are
    backwards = (Window.partitionBy("__person", "__day")
                 .orderBy(F.desc("__at"), F.col("__reply").isNotNull(), F.desc("__reply.reply_id")))
    same_day = asked.union(sent).withColumn("__same", _latest_seen("__reply", backwards, 0)).where("__request is not null")

    later = Window.partitionBy("__person").orderBy(F.desc("__day"))
    days = asked.where("__person is not null").select("__person", "__day", "__reply").union(sent.select("__person", "__day", "__reply"))
    firsts = (days.groupBy("__person", "__day").agg(F.min("__reply").alias("__first"))
              .select("__person", "__day", _latest_seen("__first", later, -1).alias("__next")))
    reply = F.coalesce("__same", "__next")
    return same_day.join(firsts, ["__person", "__day"], "left").select(
        "__request.*", reply["reply_id"].alias("reply_id"), reply["replied_at"].alias("replied_at"))


def _latest_seen(column: str, window, end: int) -> Column:
    return F.last(column, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, end))
