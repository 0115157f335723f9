"""Exact order statistics per group without collecting a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a group holding a third of all
rows. :func:`kth_smallest` instead finds the value of a given rank by radix
selection over the bits of a ``long`` value: each pass counts rows per
(group, 20-bit digit) with a map-side combined aggregation, and a running sum
over at most 2**20 digit counts per group picks the digit holding the rank.
Each pass fixes one 20-bit digit of the value's offset from the group minimum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure.session import materialize

_DIGIT_BITS = 20
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def _shifts(width: int) -> list[int]:
    """Digit shifts, most significant first, covering values below 2**width."""
    passes = max(1, -(-width // _DIGIT_BITS))
    return [_DIGIT_BITS * (passes - 1 - i) for i in range(passes)]


def kth_smallest(values: DataFrame, groups: Sequence[str], value: str,
                 targets: DataFrame) -> DataFrame:
    """Value of rank ``k`` (1-based, ascending) per group.

    ``values`` holds the group columns and a long ``value`` column (no NULLs);
    ``targets`` holds the group columns, a target name column ``target`` and
    ``k`` (1 <= k <= group size). Returns groups + target + ``value``.

    Values are offset by their group minimum, and the digits cover only the
    widest group range (one aggregated number read on the driver), so
    millisecond durations need two passes of 20-bit digits.
    """
    groups = list(groups)
    data = values.select(*groups, F.col(value).cast("long").alias("_v")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        base = materialize(data.groupBy(*groups).agg(F.min("_v").alias("_min"),
                                                     F.max("_v").alias("_max")), "order-stat-base")
        widest = base.agg(F.max(F.col("_max") - F.col("_min"))).first()[0] or 0
        state = (targets.join(base, groups)
                 .select(*groups, "target", "_min", F.col("k").cast("long").alias("_r"),
                         F.lit(0).cast("long").alias("_prefix")))
        offsets = data.join(base.select(*groups, "_min"), groups).select(
            *groups, (F.col("_v") - F.col("_min")).alias("_d"))
        for i, shift in enumerate(_shifts(int(widest).bit_length())):
            rows = offsets.join(state.drop("_min"), groups)
            if i > 0:
                rows = rows.where(F.shiftright("_d", shift + _DIGIT_BITS) == F.col("_prefix"))
            digit = F.shiftright("_d", shift).bitwiseAND(F.lit(_DIGIT_MASK))
            counts = rows.groupBy(*groups, "target", digit.alias("_digit")).agg(
                F.count(F.lit(1)).alias("_n"))
            w = Window.partitionBy(*groups, "target").orderBy("_digit")
            cum = (counts.withColumn("_cum", F.sum("_n").over(w))
                   .join(state, groups + ["target"]))
            chosen = cum.where((F.col("_cum") - F.col("_n") < F.col("_r")) & (F.col("_cum") >= F.col("_r")))
            state = materialize(chosen.select(
                *groups, "target", "_min",
                (F.col("_r") - (F.col("_cum") - F.col("_n"))).alias("_r"),
                (F.shiftleft("_prefix", _DIGIT_BITS).bitwiseOR(F.col("_digit"))).alias("_prefix"),
            ), "order-stat-pass")
        return state.select(*groups, "target", (F.col("_prefix") + F.col("_min")).alias(value))
    finally:
        data.unpersist()


def exact_median(values: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Exact median of a long column per group: the middle value, or the mean of the
    two middle values for an even count. Returns groups + ``median`` (double)."""
    groups = list(groups)
    sizes = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select(*groups, F.lit("lo").alias("target"),
                           F.floor((F.col("_n") + 1) / 2).alias("k")).unionByName(
        sizes.select(*groups, F.lit("hi").alias("target"),
                     (F.floor(F.col("_n") / 2) + 1).alias("k")))
    picked = kth_smallest(values, groups, value, targets)
    return picked.groupBy(*groups).agg(F.avg(F.col(value).cast("double")).alias("median"))
