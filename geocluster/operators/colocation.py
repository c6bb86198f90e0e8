"""Pairs of different devices seen close together in the same time slot.

Comparing every two reports of a slot would emit all pairs of a busy slot.
Instead space is cut into cubes of side ``CELL_KM`` (at least twice the
distance limit). Each report has one home cube; it is also sent to every cube
that its ball of radius ``max_km`` touches, which is at most two cubes per
axis and about three in all on average. Two reports within the limit then
meet exactly once: in the home cube of one of them. The join key is
(time slot, cube), so only nearby reports are compared, and exact repeats are
removed before the join.

A cube crowded in one slot is split: its reports are dealt over as many parts as it
holds blocks of ``CROWD`` reports, and each part meets all reports sent to the cube.
So one festival's crowd is compared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocluster.functions.geometry import chord_from_vectors, with_cartesian

# Side of the join cubes in km; must be at least twice the distance limit.
CELL_KM = 2.0
# Reports of one slot and cube that a single task compares with all near them, about.
CROWD = 2000


def co_located_pairs(
    reports: DataFrame,
    max_km: float = 0.5,
    key: str = "device_id",
    slot_col: str = "slot",
) -> DataFrame:
    """Report pairs (key_a < key_b) in the same slot within ``max_km`` chord distance.

    Output: ``device_a, device_b, slot, distance_km``.
    """
    size = max(CELL_KM, 2 * max_km)
    side = F.lit(float(size))
    r = with_cartesian(reports.select(key, slot_col, "lat", "lon")).select(key, slot_col, "x", "y", "z").distinct()
    home = r.withColumns({f"c{a}": F.floor(F.col(a) / side) for a in "xyz"})
    cube = [slot_col, "cx", "cy", "cz"]
    crowded = home.groupBy(*cube).agg(F.ceil(F.count(F.lit(1)) / F.lit(CROWD)).alias("parts")).where("parts > 1")
    home = home.join(crowded, cube, "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64(key, "x", "y", "z"), "parts"), F.lit(0)))

    def touched(a: str):
        lo = F.floor((F.col(a) - F.lit(max_km)) / side)
        hi = F.floor((F.col(a) + F.lit(max_km)) / side)
        return F.sequence(lo, hi)

    near = r.select(
        F.col(key).alias("b_key"),
        F.col(slot_col).alias("b_slot"),
        F.col("x").alias("bx"),
        F.col("y").alias("by"),
        F.col("z").alias("bz"),
        F.explode(touched("x")).alias("b_cx"),
        touched("y").alias("_ys"),
        touched("z").alias("_zs"),
    )
    near = near.withColumn("b_cy", F.explode("_ys")).withColumn("b_cz", F.explode("_zs")).drop("_ys", "_zs")
    b_cube = ["b_slot", "b_cx", "b_cy", "b_cz"]
    near = near.join(crowded.toDF(*b_cube, "parts"), b_cube, "left")
    near = near.withColumn("b_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    cond = (
        (F.col(slot_col) == F.col("b_slot"))
        & (F.col("cx") == F.col("b_cx"))
        & (F.col("cy") == F.col("b_cy"))
        & (F.col("cz") == F.col("b_cz"))
        & (F.col("part") == F.col("b_part"))
        & (F.col(key) < F.col("b_key"))
    )
    d = chord_from_vectors("x", "y", "z", "bx", "by", "bz")
    return (
        home.join(near, cond, "inner")
        .select(F.col(key).alias("device_a"), F.col("b_key").alias("device_b"), F.col(slot_col).alias("slot"), d.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(float(max_km)))
    )
