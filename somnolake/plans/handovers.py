"""Incremental updates to the history of official device holders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.keys import filter_by_keys
from somnolake.plans.layers import refresh_vault
from somnolake.plans.standing_orders import with_erasure_flag
from somnolake.sources.lake import Lake
from somnolake.transforms.custody import prepare_handover_entries, build_holder_history


def merge_handovers(lake: Lake, handovers: DataFrame, salt: str) -> None:
    """Merge entries from the supplier's handover log, closing, splitting or replacing the stored intervals.

    A backdated entry can make an earlier no-op entry take effect. All entries are therefore retained, and the
    holder history of each device in the batch is rebuilt from its full log.
    """
    # Treat an erased patient's entry as a return to stock.
    flagged = with_erasure_flag(lake, handovers)
    handovers = flagged.withColumn(
        "patient_id", F.expr("if(is_erased, NULL, patient_id)")
    ).drop("is_erased")
    refresh_vault(lake, handovers, salt)
    entries = prepare_handover_entries(handovers, salt)
    buckets = lake.handover_log.insert_missing(entries, ["device_id", "handover_id"])
    devices = entries.select("device_id").distinct()
    lake.holders.replace_keys(
        devices,
        build_holder_history(filter_by_keys(lake.handover_log.read(buckets), devices)),
        buckets,
    )
