"""Rings of cards that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.verdicts import FRAUD
from riskframe.operators.components import connected_components


def fraud_rings(labelled: DataFrame, card_col: str = "card_no", device_col: str = "device_id") -> DataFrame:
    """Per card with a fraud on a known device: its ring, and the ring's cards and devices.

    Cards are linked through the devices of their frauds. Each card is linked
    to the smallest card of each of its devices only, so a device that
    thousands of cards use gives thousands of links, not all their pairs.
    ``ring_id`` is the ring's smallest card.
    """
    used = (labelled.where((F.col("fraud_label") == FRAUD) & F.col(card_col).isNotNull() & F.col(device_col).isNotNull())
            .select(F.col(card_col).alias("card_no"), F.col(device_col).alias("device")).distinct())
    hubs = used.groupBy("device").agg(F.min("card_no").alias("hub"))
    links = used.join(hubs, "device").select("card_no", "hub")
    found = connected_components(links)
    cards = used.select("card_no").distinct().join(found, F.col("card_no") == F.col("node"), "left") \
        .select("card_no", F.coalesce("component", "card_no").alias("ring_id"))
    # a device lies in one ring: that of its smallest card
    devices = hubs.join(cards, F.col("hub") == F.col("card_no")).groupBy("ring_id").agg(F.count("*").alias("ring_devices"))
    sizes = cards.groupBy("ring_id").agg(F.count("*").alias("ring_cards")).join(devices, "ring_id")
    return cards.join(sizes, "ring_id").select("card_no", "ring_id", "ring_cards", "ring_devices")
