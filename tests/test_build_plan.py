"""The build plan against taking proposals one by one."""

import datetime as dt
import math
import random

from cellscope.plans.build_plan import current_proposals, spaced_sites


def metres(a, b):
    lng1, lat1, lng2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371393 * math.asin(math.sqrt(h))


def one_by_one(proposals):
    cells = {}
    for e, c, lng, lat in proposals:
        cells.setdefault((lng, lat), set()).add((e, c))
    near = {a: [b for b in cells if metres(a, b) < 300] for a in cells}
    support = {a: len(set().union(*[cells[b] for b in near[a]])) for a in cells}
    kept = []
    for a in sorted(cells, key=lambda p: (-support[p], p)):
        if not any(k in near[a] for k in kept):
            kept.append(a)
    homes = {k: [] for k in kept}
    for a in cells:
        homes[a if a in homes else min((k for k in kept if k in near[a]), key=lambda k: (metres(a, k), k))].append(a)
    return sorted((*k, len(v), len(set().union(*[cells[a] for a in v]))) for k, v in homes.items())


def test_same_as_taking_proposals_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(9), rng.randrange(3), round(103 + rng.random() / 50, 4), round(23 + rng.random() / 50, 4))
            for _ in range(150)]
    # A line of sites 200 m apart, where each one kept decides about the next.
    rows += [(100 + i, 1, 104.0, round(24 + i * 0.0018, 4)) for i in range(12)]
    got = spaced_sites(spark.createDataFrame(rows, "enbid int, cellid int, lng double, lat double"))
    assert sorted(map(tuple, got.collect())) == one_by_one(set(rows))


def test_only_the_newest_diagnosis_proposes(spark):
    old, new = dt.datetime(2018, 7, 1), dt.datetime(2018, 8, 1)
    rows = [(1, 1, old, '"at: [[103.1, 23.1]]"'), (1, 1, new, '"at: [[103.2, 23.2], [103, 23.3]]"'),
            (2, 1, old, '["at", "[103.2, 23.2]"]'), (3, 1, old, '"at: [[103.4, 23.4]]"'), (3, 1, new, None)]
    history = spark.createDataFrame(rows, "enbid int, cellid int, finish_time timestamp_ntz, result string")
    assert sorted(map(tuple, current_proposals(history).collect())) == [
        (1, 1, 103.0, 23.3), (1, 1, 103.2, 23.2), (2, 1, 103.2, 23.2)]


def test_no_proposals(spark):
    assert spaced_sites(spark.createDataFrame([], "enbid int, cellid int, lng double, lat double")).count() == 0
