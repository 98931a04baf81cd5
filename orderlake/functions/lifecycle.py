"""Order lifecycle statuses and their order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle statuses in the order an order moves through them.
LIFECYCLE = ["CREATED", "ACCEPTED", "PICKED_UP", "DELIVERED", "CANCELED"]

# Statuses in which an order occupies a driver, or waits at a restaurant.
DRIVER_ACTIVE = ["ACCEPTED", "PICKED_UP"]
RESTAURANT_OPEN = ["CREATED", "ACCEPTED"]

# Order ids that unrelated orders share.
PLACEHOLDERS = ["", "00000000-0000-0000-0000-000000000000"]


def status_rank(status: Column) -> Column:
    """1-5 along the lifecycle; any other text or NULL ranks lowest (0).

    Statuses compare exactly: 'canceled' is not 'CANCELED'.
    """
    rank = F.lit(0)
    for i, name in enumerate(LIFECYCLE, start=1):
        rank = F.when(status == name, F.lit(i)).otherwise(rank)
    return rank
