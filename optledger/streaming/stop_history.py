"""Persisted SMS message state for the streaming build, so that no raw file is read twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from optledger.model import TEXT, shape
from optledger.operators.keyed import having_keys, lacking_keys, split_by_keys
from optledger.sources.feeds import SMS_MESSAGES
from optledger.sources.messages import is_stop, phone_messages
from optledger.storage.scratch import keep
from optledger.storage.table import Table
from optledger.streaming.sinks import append_once

PHONE_BUCKETS_SETTING = "spark.optledger.stream.phoneBuckets"


class StopHistory:
    """Two state tables under `path`: the message history, bucketed by phone, and the phones with a stop message.

    The number of buckets is fixed by the first batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        stored_bucket_count = (
            Table(spark, f"{path}/messages").version().notes.get("buckets")
        )
        self._buckets = stored_bucket_count or int(
            spark.conf.get(PHONE_BUCKETS_SETTING, "8")
        )
        bucket_expr = f"pmod(xxhash64(phone), {self._buckets})"
        self._messages = Table(
            spark,
            f"{path}/messages",
            shape(SMS_MESSAGES.schema, phone=TEXT),
            bucket=bucket_expr,
        )
        self._stopped = Table(spark, f"{path}/stopped_phones", shape(phone=TEXT))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch and return the full history of each phone in it that has ever had a stop message."""
        if batch_df.isEmpty():
            return batch_df
        messages_df = phone_messages(batch_df)
        append_once(self._messages, messages_df, batch_id, buckets=self._buckets)

        batch_stops_df = (
            phone_messages(batch_df.filter(is_stop())).select("phone").distinct()
        )
        existing_stops = keep(
            having_keys(
                self._stopped.read(), messages_df.select("phone").distinct(), ["phone"]
            )
        )
        new_stops = keep(lacking_keys(batch_stops_df, existing_stops.rows, ["phone"]))
        if new_stops.size > 0:
            self._stopped.append(new_stops.rows)

        stops_df = existing_stops.rows.unionByName(new_stops.rows)
        (bucket_ids,) = stops_df.agg(collect_set(expr(self._messages.bucket))).first()
        history_df = self._messages.read_buckets(bucket_ids)
        return split_by_keys(
            history_df, stops_df, ["phone"], existing_stops.size + new_stops.size
        ).having.drop("phone")
