import numpy as np

from cellscope.functions.geo import EARTH_RADIUS_M
from cellscope.plans import network


def metres(a, b):
    """Distances of all points a to all points b, as (lng, lat)."""
    (x1, y1), (x2, y2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None]
    h = np.sin((y1 - y2) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x1 - x2) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(h))


def test_stations_are_looked_up_once_for_the_samples_of_an_area(spark, monkeypatch):
    # Made-up network: stations close together, one far away, and one with most samples.
    rng = np.random.default_rng(7)
    places = np.vstack([rng.normal((103, 23), 0.002, (40, 2)), [(103.3, 23.2)]]).round(6)
    station = np.concatenate([np.zeros(2000, int), rng.integers(0, 41, 1000)])
    spots = (places[station] + rng.normal(0, 0.0004, (3000, 2)) * rng.choice([1, 1, 40], 3000)[:, None]).round(6)
    asked, look_up = [], network.with_rivals
    monkeypatch.setattr(network, "with_rivals", lambda points, all_places: asked.append(points.count()) or look_up(points, all_places))
    monkeypatch.setattr(network, "MANY_SAMPLES", 1000)
    cells = spark.createDataFrame([(s, 1, *map(float, p)) for s, p in enumerate(places)], "enbid int, cellid int, lng double, lat double")
    samples = spark.createDataFrame([(int(s), 1, *map(float, p)) for s, p in zip(station, spots)], cells.schema)
    got = {r.enbid: (r.n_samples, r.n_overshot, r.median_m) for r in network.overshooting(samples, cells).collect()}

    away = metres(spots, places)
    own = away[np.arange(3000), station]
    away[np.arange(3000), station] = np.inf
    over = away.min(1) < own - 0.001
    assert sorted(got) == sorted(set(station.tolist()))
    for s, (n, n_over, median) in got.items():
        assert (n, n_over) == ((station == s).sum(), over[station == s].sum())
        assert abs(median - np.median(own[station == s])) < 1e-6
    assert len(asked) == 2 and max(asked) < 1500
