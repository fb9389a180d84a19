"""Property questions over the ``estate_records`` table, typed on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrig.operators import estate, properties, valuation
from tallyrig.operators.radius import MAX_BROADCAST_PROPERTIES
from tallyrig.sources import tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.estate_records(spark, folder)


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return estate.estate_typed(_raw(spark, folder))


def _small(spark: SparkSession, folder: str) -> bool:
    """Whether the property side may be broadcast: the raw table's row count, read from the
    Parquet footers without scanning, bounds every typed, filtered or aggregated table."""
    return _raw(spark, folder).count() <= MAX_BROADCAST_PROPERTIES


def estate_typed(spark, folder):
    """Valid property records, typed; invalid ones are left out (see estate_rejects)."""
    return _typed(spark, folder)


def estate_typed_strict(spark, folder):
    """Every property record typed; the job fails at the first malformed numeric cell."""
    return estate.estate_typed_strict(_raw(spark, folder))


def estate_rejects(spark, folder):
    """Records that cannot be typed, with the first bad column and its text."""
    return estate.estate_rejects(_raw(spark, folder))


def estate_validation_summary(spark, folder):
    """Empty and malformed cells per numeric column."""
    return estate.estate_validation_summary(_raw(spark, folder))


def estate_preview(spark, folder, n: int = 20):
    """The first n typed records by record_id."""
    return properties.preview(_typed(spark, folder), ["record_id"], n)


def nearby_properties(spark, folder, radius_km: float = 5.0):
    """Ordered pairs of records on different streets closer than the radius, with the distance."""
    return properties.nearby_properties(_typed(spark, folder), radius_km, _small(spark, folder))


def nearby_properties_preview(spark, folder, n: int = 20):
    """The first n nearby pairs by record_id, then record_id_2."""
    return properties.preview(nearby_properties(spark, folder), ["record_id", "record_id_2"], n)


def property_pair_counts(spark, folder):
    """Valid records, ordered different-street pairs, and those under 5 km."""
    return properties.property_pair_counts(_typed(spark, folder), broadcast=_small(spark, folder))


def haversine_distance(spark, folder, lat0: float = 40.0, lon0: float = -100.0):
    """Great-circle distance from every valid record to one point."""
    return properties.distance_to_point(_typed(spark, folder), lat0, lon0)


def nearby_property_summary(spark, folder):
    """Per record: neighbours under 5 km on other streets, their mean price, the closest distance."""
    return properties.nearby_summary(_typed(spark, folder), broadcast=_small(spark, folder))


def nearest_property(spark, folder):
    """Per record with a street: the closest record on another street, at any distance."""
    return properties.nearest_property(_typed(spark, folder), broadcast=_small(spark, folder))


def nearby_pair_counts_by_city(spark, folder):
    """Nearby pairs and distinct first records per city of the first record."""
    return properties.pair_counts_by_city(_typed(spark, folder), broadcast=_small(spark, folder))


def nearby_pair_counts_by_radius(spark, folder):
    """Ordered different-street pairs under each of several radii."""
    return properties.pair_counts_by_radius(_typed(spark, folder), broadcast=_small(spark, folder))


def approx_nearby_pair_count(spark, folder):
    """The number of nearby pairs, counted without producing them."""
    return properties.nearby_pair_estimate(_typed(spark, folder), broadcast=_small(spark, folder))


def property_neighborhood_components(spark, folder, radius_km: float = 5.0):
    """Neighbourhoods: records linked by chains of nearby different-street pairs."""
    return properties.neighbourhoods(_typed(spark, folder), radius_km, _small(spark, folder))


def duplicate_estate_records(spark, folder):
    """Property records that repeat an earlier record's twelve cells under a new record_id."""
    from tallyrig.operators.records import duplicate_records
    from tallyrig.sources.tables import ESTATE_CELLS

    return duplicate_records(_raw(spark, folder), ESTATE_CELLS)


def property_resales(spark: SparkSession, folder: str) -> DataFrame:
    """Homes sold more than once: each later sale with the one before it and the price ratio."""
    return estate.resales(_typed(spark, folder))


def property_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """The price to expect of each home for its size, rooms and type, and how far its price is off."""
    return valuation.expected_prices(_typed(spark, folder))


def property_location_check(spark: SparkSession, folder: str) -> DataFrame:
    """How far each property lies from the centre of its city, to find wrong geocodes."""
    return valuation.distances_to_city(_typed(spark, folder))


def property_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How prices moved from month to month, measured on homes sold more than once."""
    return valuation.price_index(property_resales(spark, folder))
