"""Connected areas of dense demand on the map.

The map is a grid of cells 1/64 degree wide and high.  Cells are numbered by
latitude, then longitude, so that the least number of an area is its
southernmost, then westernmost cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.lifecycle import PLACEHOLDERS
from orderlake.session import materialize

CELLS_PER_DEGREE = 64
# Cell numbers are row * ROW + column, both shifted to be positive.
ROW = 1 << 16
SHIFT = 1 << 15
# From each cell to half of its neighbours; the other half find it themselves.
STEPS = [1, ROW - 1, ROW, ROW + 1]


def connected(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links`` (``a``, ``b``) reaches, as ``node`` and ``least``.

    A node that is the least of its component has no row.  Each round links
    every node's greater neighbours, then its smaller ones, to the least that
    it knows; the components become stars after a number of rounds that grows
    with the square of the logarithm of their size.  No step gathers a
    component in one task.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("least"))
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
        upward = materialize(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        lowest = upward.groupBy("a").agg(F.min("b").alias("least"))
        downward = upward.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        stars = materialize(downward.union(lowest).distinct())


def busy_cells(silver: DataFrame, min_orders: int) -> DataFrame:
    """Cells with at least ``min_orders`` different orders; placeholder ids stand for unrelated orders and don't count."""
    placed = silver.filter(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180) & ~F.col("order_id").isin(*PLACEHOLDERS))

    def line(degrees: str) -> Column:
        return F.floor(F.col(degrees) * CELLS_PER_DEGREE) + SHIFT

    cells = placed.select((line("lat") * ROW + line("lng")).alias("cell"), "order_id").distinct()
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)


def delivery_zones(silver: DataFrame, min_orders: int = 5) -> DataFrame:
    """Each busy cell with its orders, its zone's first cell and the number of cells of that zone.

    A zone is all busy cells that touch each other, also at corners, directly or through others.
    """
    busy = materialize(busy_cells(silver, min_orders))
    beside = busy.select(F.col("cell").alias("a"), F.explode(F.array(*[F.col("cell") + step for step in STEPS])).alias("cell"))
    zones = connected(beside.join(busy, "cell").select("a", F.col("cell").alias("b")))
    placed = busy.join(zones.withColumnRenamed("node", "cell"), "cell", "left").select("cell", "orders", F.coalesce("least", "cell").alias("zone"))
    sizes = placed.groupBy("zone").agg(F.count(F.lit(1)).alias("zone_cells"))

    def corner(cell: str, name: str) -> list[Column]:
        return [(F.floor(F.col(cell) / ROW) - SHIFT).alias(f"{name}_lat"), (F.col(cell) % ROW - SHIFT).alias(f"{name}_lng")]

    return placed.join(sizes, "zone").select(*corner("cell", "cell"), "orders", *corner("zone", "zone"), "zone_cells")
