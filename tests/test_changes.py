"""The feed of Silver's changes and the drift of feature values, against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import pytest

from orderlake.operators.drift import feature_drift
from orderlake.plans import jobs, upkeep
from orderlake.schemas import SILVER_COLUMNS
from orderlake.streaming import changes, compaction
from orderlake.streaming.refine import LANDING_ORDER


def replayed(batches) -> list[tuple]:
    """Apply the log batch by batch to a dictionary and note each change."""
    rows = batches.collect()
    final: dict[int, int] = {}
    for r in rows:
        final[r["batch_id"]] = max(r["attempt"], final.get(r["batch_id"], 0))
    written: dict[int, dict] = defaultdict(dict)
    for r in rows:
        if r["attempt"] == final[r["batch_id"]]:
            key, landed = (r["order_id"], r["status"]), tuple(r[c] for c in LANDING_ORDER)
            if key not in written[r["batch_id"]] or landed > written[r["batch_id"]][key][0]:
                written[r["batch_id"]][key] = (landed, tuple(r[c] for c in SILVER_COLUMNS))
    table, feed = {}, []
    for batch in sorted(written):
        for key, (_, row) in written[batch].items():
            if key in table:
                feed += [(*table[key], "update_preimage", batch), (*row, "update_postimage", batch)]
            else:
                feed.append((*row, "insert", batch))
            table[key] = row
    return sorted(feed, key=repr)


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_feed_equals_a_replay_however_it_is_published(spark, request, scale, scratch):
    data_dir = request.getfixturevalue(scale)
    batches = jobs.table(spark, data_dir, "silver_batches")
    expected = replayed(batches)
    assert any(r[-2] == "update_preimage" for r in expected)
    assert sorted(map(tuple, upkeep.silver_change_feed(spark, data_dir).collect()), key=repr) == expected

    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    compaction.append_to_log(batches, scratch)
    assert changes.read_changes(spark, scratch).isEmpty()
    changes.publish_changes(spark, scratch, ids[len(ids) // 3])
    compaction.fold(spark, scratch, ids[len(ids) // 4])
    # A run that failed has left a folder without its mark of success.
    os.makedirs(f"{scratch}/changes/version-{ids[-1]:020d}-{0:020d}")
    for _ in range(2):
        changes.publish_changes(spark, scratch)
    assert sorted(map(tuple, changes.read_changes(spark, scratch).collect()), key=repr) == expected


def plain_drift(reference: list, current: list) -> tuple:
    known = sorted(v for v in reference if v is not None)
    edges = {known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)} if known else set()
    psi = 0.0
    for bin_ in [None, *range(len(edges) + 1)]:
        r, c = (
            max(sum((None if v is None else sum(e < v for e in edges)) == bin_ for v in side) / max(len(side), 1), 0.0001)
            for side in (reference, current)
        )
        psi += (c - r) * math.log(c / r)

    def mean(side: list) -> float | None:
        values = [v for v in side if v is not None]
        return sum(values) / len(values) if values else None

    def nulls(side: list) -> float | None:
        return side.count(None) / len(side) if side else None

    return (psi if reference and current else None, mean(reference), mean(current), nulls(reference), nulls(current))


def test_drift_equals_a_plain_computation(spark):
    rng = random.Random(3)
    cases = {
        "moved": ([rng.gauss(0, 1) for _ in range(500)], [rng.gauss(1, 1) for _ in range(300)]),
        "whole": ([rng.choice([None, 1.0, 2.0, 2.0, 3.0]) for _ in range(90)], [rng.choice([None, 2.0, 9.0]) for _ in range(70)]),
        "few": ([5.0, 7.0], [7.0]),
        "null": ([None, None], [1.0, None]),
        "new": ([], [1.0, 2.0]),
        "gone": ([1.0], []),
        "missing": ([], []),
    }
    rows = [(name, v, i == 1) for name, sides in cases.items() for i, side in enumerate(sides) for v in side]
    found = feature_drift(spark.createDataFrame(rows, "feature string, value double, current boolean"), list(cases)).collect()
    assert len(found) == len(cases)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(plain_drift(*cases[row["feature"]]), abs=1e-9), row["feature"]


def test_drift_of_the_model_inputs(spark, small_dir):
    found = {r["feature"]: r for r in upkeep.eta_feature_drift(spark, small_dir).collect()}
    silver = jobs.table(spark, small_dir, "silver_orders").select("event_ts", "eta_minutes").collect()
    split = upkeep.DRIFT_SPLIT.replace(tzinfo=None)
    sides = [[r["eta_minutes"] for r in silver if (r["event_ts"] >= split) == later] for later in (False, True)]
    assert len(found) == 6
    assert tuple(found["eta_minutes"])[1:] == pytest.approx(plain_drift(*sides), abs=1e-9)
