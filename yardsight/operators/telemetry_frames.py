"""Decoding captured controller response frames into readings.

A frame is the PDU a controller returns to a read of the 5-register status
block.  Well-formed frames decode to registers and then to a reading;
exception responses keep their exception code; anything else is marked
malformed.  All three kinds stay in one result with a ``kind`` column so
callers can route them (readings onwards, the rest to quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.registers import decode_read_response, decode_status_block


def decode_frames(frames: DataFrame, frame_col: str = "frame") -> DataFrame:
    d = frames.withColumn("_f", decode_read_response(F.col(frame_col)))
    block = decode_status_block(F.col("_f.registers"))
    keep = [c for c in frames.columns if c != frame_col]
    ok = F.col("_f.kind") == "Registers"
    return d.select(
        *keep, F.col("_f.kind").alias("kind"),
        F.col("_f.exception_code").alias("exception_code"),
        F.when(ok, block.temperature_c).alias("temperature_c"),
        F.when(ok, block.state).alias("state"),
        F.when(ok, block.cycle_count).alias("cycle_count"),
        F.when(ok, block.fault_code).alias("fault_code"))
