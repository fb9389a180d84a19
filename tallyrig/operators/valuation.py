"""Audits of property records against their peers: expected prices and doubtful coordinates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.functions.geo import finite, haversine_km
from tallyrig.operators.broadcast import broadcast_if_small
from tallyrig.operators.medians import medians
from tallyrig.session import stored

FEATURES = ("beds", "baths", "log_size")


def _solve(products: np.ndarray, targets: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Coefficients of least squares from centred products; features without an effect of their own share it.

    ``squares`` are the sums of squares before centring: a feature that varies by rounding errors only is constant.
    """
    spread = np.sqrt(np.diag(products))
    varies = spread > 1e-9 * np.sqrt(squares)
    scale = np.where(varies, spread, 1.0)
    scaled = np.where(np.outer(varies, varies), products / np.outer(scale, scale), 0.0)
    return np.linalg.pinv(scaled, rcond=1e-10, hermitian=True) @ np.where(varies, targets / scale, 0.0) / scale


def expected_prices(properties: DataFrame) -> DataFrame:
    """``record_id``, ``expected_price`` and ``price_ratio`` of every home with a price and a size.

    The logarithm of the price is fitted by ordinary least squares to beds, baths and the logarithm
    of the size, with a constant for each type as written (null is a type). Centring by type takes
    the constants out, so the driver solves for three coefficients from a dozen sums, and each
    constant follows from the means of its type.
    """
    homes = properties.where("price > 0 and sq__ft > 0").select(
        "record_id", "type", "price", F.log("price").alias("log_price"), F.col("beds").cast("double").alias("beds"),
        F.col("baths").cast("double").alias("baths"), F.log("sq__ft").alias("log_size"))
    homes = stored(homes, "priced-homes")
    means = homes.groupBy(F.col("type").alias("of_type")).agg(*(F.avg(c).alias(f"mean_{c}") for c in ("log_price", *FEATURES)))
    homes = homes.join(broadcast_if_small(means), F.col("type").eqNullSafe(F.col("of_type")))
    centred = {c: F.col(c) - F.col(f"mean_{c}") for c in ("log_price", *FEATURES)}
    pairs = [(a, b) for a in FEATURES for b in ("log_price", *FEATURES)]
    sums = homes.agg(*(F.coalesce(F.sum(centred[a] * centred[b]), F.lit(0.0)) for a, b in pairs),
                     *(F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0)) for c in FEATURES)).first()
    table = np.array(sums[:len(pairs)]).reshape(len(FEATURES), -1)
    effects = _solve(table[:, 1:], table[:, 0], np.array(sums[len(pairs):]))
    fitted = F.col("mean_log_price")
    for name, effect in zip(FEATURES, effects):
        fitted = fitted + centred[name] * F.lit(float(effect))
    return homes.select("record_id", F.exp(fitted).alias("expected_price"), F.exp(F.col("log_price") - fitted).alias("price_ratio"))


def distances_to_city(properties: DataFrame) -> DataFrame:
    """``record_id``, ``distance_km`` to the centre of its city and ``relative_distance``.

    A city is a name and a state as written. Its centre has the median latitude and the median
    longitude of its records; a record's relative distance is its distance divided by the city's
    median distance, null where that is 0. Records without a city or a place on earth are left out.
    """
    placed = properties.where(F.col("city").isNotNull() & finite("latitude") & finite("longitude"))
    placed = stored(placed.select("record_id", F.struct("city", "state").alias("town"), "latitude", "longitude"), "placed-homes")
    far = placed
    for axis in ("latitude", "longitude"):
        far = _with_median(far, medians(placed, "town", axis), f"centre_{axis}")
    distance = haversine_km("latitude", "longitude", "centre_latitude", "centre_longitude")
    far = stored(far.select("record_id", "town", distance.alias("distance_km")), "distances-to-city")
    far = _with_median(far, medians(far, "town", "distance_km"), "usual")
    relative = F.when(F.col("usual") != 0, F.col("distance_km") / F.col("usual"))
    return far.select("record_id", "distance_km", relative.alias("relative_distance"))


def _with_median(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    found = broadcast_if_small(found.select(F.col("town").alias("of_town"), F.col("median").alias(name)))
    return rows.join(found, F.col("town").eqNullSafe(F.col("of_town"))).drop("of_town")


def price_index(resales: DataFrame) -> DataFrame:
    """``month``, ``base_month``, ``price_index`` and ``resales``: how prices moved between sales of the same homes.

    Each month has a level, fitted by least squares so that differences of levels match the logarithms
    of the price ratios. Levels compare only among months that resales link; the earliest of these
    is their base with an index of 100. The driver receives one row for each pair of months.
    """
    month = lambda c: F.trunc(c, "month")
    pairs = resales.where("price > 0 and previous_price > 0").groupBy(
        month("previous_sold_on").alias("before"), month("sold_on").alias("after")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("price") / F.col("previous_price"))).alias("change")).toPandas()
    schema = "month date, base_month date, price_index double, resales long"
    months = sorted({*pairs["before"], *pairs["after"]})
    place = {m: n for n, m in enumerate(months)}
    before, after = (pairs[c].map(place).to_numpy(int) for c in ("before", "after"))
    n, change = pairs["n"].to_numpy(float), pairs["change"].to_numpy(float)
    products, targets = np.zeros((len(months), len(months))), np.zeros(len(months))
    for row, column, sign in ((before, before, 1), (after, after, 1), (before, after, -1), (after, before, -1)):
        np.add.at(products, (row, column), sign * n)
    np.add.at(targets, after, change)
    np.add.at(targets, before, -change)
    base = np.arange(len(months))
    while True:  # every month takes the earliest base that a link offers
        linked = base.copy()
        np.minimum.at(linked, before, base[after])
        np.minimum.at(linked, after, base[before])
        if (linked == base).all():
            break
        base = linked
    levels = np.zeros(len(months))
    for first in np.unique(base):
        rest = np.flatnonzero(base == first)[1:]
        levels[rest] = np.linalg.solve(products[np.ix_(rest, rest)], targets[rest])
    count = np.bincount(before, n, len(months)) + np.bincount(after, np.where(before == after, 0, n), len(months))
    rows = [(m, months[b], float(100 * np.exp(level)), int(k)) for m, b, level, k in zip(months, base, levels, count)]
    return resales.sparkSession.createDataFrame(rows, schema)
