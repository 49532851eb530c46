"""Landing area event notifications, which have at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit, min_by, struct

from quayside.functions.paths import decode_key, has_extension
from quayside.operators.ordering import keep_first_per_key


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest received row per ``event_id``, with its decoded ``object_key``.

    For a stream, use :func:`with_first_seen_markers`, then :func:`filter_new_events` on each
    micro-batch.
    """
    return _with_object_key(keep_first_per_key(events, ["event_id"], ["received_at"]))


def with_first_seen_markers(events: DataFrame) -> DataFrame:
    """Add an ``is_new`` marker row to the stream the first time each ``event_id`` is seen.

    Duplicates can arrive arbitrarily late, so there is no watermark, and the state holds only ids.
    Deduplicating full rows would keep an arbitrary duplicate in a batch, not the earliest received.
    """
    markers = events.select("event_id").dropDuplicates().withColumn("is_new", lit(True))
    return events.unionByName(markers, allowMissingColumns=True)


def filter_new_events(batch: DataFrame) -> DataFrame:
    """Return the events first seen in this micro-batch of :func:`with_first_seen_markers`.

    The result is deduplicated as in :func:`deduplicate_events`.
    """
    event_struct = struct(*batch.drop("is_new").columns)
    # Marker rows have a null ``received_at``, so ``min_by`` never selects them.
    events = batch.groupBy("event_id").agg(
        min_by(event_struct, "received_at").alias("event"),
        bool_or("is_new").alias("is_new"),
    )
    return _with_object_key(events.where("is_new").select("event.*"))


def filter_csv_arrivals(events: DataFrame) -> DataFrame:
    """Filter deduplicated events to the ``created`` events for CSV files."""
    return events.where("event_name = 'created'").where(
        has_extension("object_key", ".csv")
    )


def _with_object_key(events: DataFrame) -> DataFrame:
    return events.withColumn("object_key", decode_key("encoded_key"))
