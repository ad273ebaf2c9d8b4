"""Removing what a log holds about users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.binary import utf8_bytes
from tidelog.operators.events import decode_lenient
from tidelog.operators.spread import tasks_for

_ID = ["partition", "offset"]


def without_users(log: DataFrame, forgotten: DataFrame) -> DataFrame:
    """The records of an activity log that are not about a forgotten user, each once.

    ``forgotten`` has one column ``user``: ids as decimal text in UTF-8. A record
    is about a user if that is its key or, in decimal, the ``user_id`` of its
    payload. Who a record is about is found on ids alone, so payloads are
    shuffled once, for the removal of export copies; both uses of the records
    read that exchange. The size of the log is read first, to give it enough tasks.
    """
    tasks = tasks_for(log)
    log = log.repartition(tasks, *_ID).distinct()
    users = F.array_compact(F.array("key", utf8_bytes(F.col("user_id").cast("string"))))
    about = decode_lenient(log, skip_null=False).select(*_ID, F.explode(F.array_distinct(users)).alias("user"))
    removed = about.join(forgotten.select("user").distinct(), "user", "left_semi").select(*_ID).repartition(tasks, *_ID).distinct()
    return log.join(removed, _ID, "left_anti")


def erasure_requests(log: DataFrame) -> DataFrame:
    """Users whose key came with a null value, which asks to forget them."""
    return log.filter("key is not null and value is null").select(F.col("key").alias("user")).distinct()
