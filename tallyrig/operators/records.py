"""Typing of CSV records whose numeric cells are text: typed rows, rejects, strict mode, summary.

A record type is described by its integer and decimal cells. Conversion yields null exactly
when a cell is invalid (a valid decimal cell always converts, NaN included), so one
projection serves validation and conversion alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrig.functions.numbers import decimal_cell_value, int_cell_value


@dataclass(frozen=True)
class RecordType:
    """Column layout of one export: output order, and which cells are integers or decimals."""

    columns: tuple[str, ...]
    int_cells: tuple[str, ...]
    decimal_cells: tuple[str, ...]
    check_order: tuple[str, ...]

    def convert(self, name: str) -> Column:
        if name in self.int_cells:
            return int_cell_value(name)
        if name in self.decimal_cells:
            return decimal_cell_value(name)
        return F.col(name)


def typed(raw: DataFrame, kind: RecordType) -> DataFrame:
    """The valid records, converted."""
    values = [kind.convert(c).alias(c) for c in kind.columns]
    ok = F.lit(True)
    for c in kind.check_order:
        ok = ok & F.col(c).isNotNull()
    return raw.select(*values).where(ok)


def rejects(raw: DataFrame, kind: RecordType) -> DataFrame:
    """Invalid records: ``record_id``, ``file_name``, ``bad_column`` and its raw text ``bad_value``."""
    checked = [F.when(kind.convert(c).isNull(), F.lit(c)) for c in kind.check_order]
    first_bad = F.coalesce(*checked)
    tagged = raw.select("record_id", "file_name", first_bad.alias("bad_column"), *kind.check_order)
    tagged = tagged.where(F.col("bad_column").isNotNull())
    value = F.coalesce(*[F.when(F.col("bad_column") == c, F.col(c)) for c in kind.check_order])
    return tagged.select("record_id", "file_name", "bad_column", value.alias("bad_value"))


def strict(raw: DataFrame, kind: RecordType) -> DataFrame:
    """Every record converted; one invalid cell anywhere fails the job, naming the column and record.

    The table is searched for one such cell first, so a query that needs few columns or rows
    fails as well. The converted columns still check what they read.
    """
    for bad in rejects(raw, kind).limit(1).collect():
        shown = "<empty>" if bad["bad_value"] is None else bad["bad_value"]
        raise ValueError(f"invalid {bad['bad_column']} in record {bad['record_id']}: {shown}")

    def checked(c: str) -> Column:
        if c not in kind.check_order:
            return F.col(c)
        message = F.concat(
            F.lit(f"invalid {c} in record "), F.col("record_id").cast("string"),
            F.lit(": "), F.coalesce(F.col(c), F.lit("<empty>")),
        )
        value = kind.convert(c)
        return F.when(value.isNotNull(), value).otherwise(F.raise_error(message)).alias(c)

    return raw.select(*[checked(c) for c in kind.columns])


def validation_summary(raw: DataFrame, kind: RecordType) -> DataFrame:
    """Per numeric column: ``empty_cells`` (null) and ``invalid_cells`` (present but invalid).

    One scan and one global aggregate of ``2 x columns`` counters, then an unpivot.
    """
    aggs = []
    for c in kind.check_order:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__empty"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & kind.convert(c).isNull(), 1)).alias(f"{c}__invalid"))
    totals = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__empty").alias("empty_cells"),
                 F.col(f"{c}__invalid").alias("invalid_cells"))
        for c in kind.check_order
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def duplicate_records(raw: DataFrame, cells: tuple[str, ...]) -> DataFrame:
    """Records repeating the cells of an earlier record under a new id.

    One row per record that is not the first of its group of identical cells: ``record_id``,
    ``first_record_id`` (smallest id in the group) and ``copies`` (records in the group).
    Groups are found by an aggregation (combined map-side, so a group holding a large share of
    the rows is never gathered in one task) and joined back with null-safe equality on the
    cells; adaptive execution splits a skewed group in that join.
    """
    groups = raw.groupBy(*cells).agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cells], "first_record_id", "copies")
    cond = None
    for c in cells:
        eq = raw[c].eqNullSafe(g[f"_g_{c}"])
        cond = eq if cond is None else cond & eq
    joined = raw.select("record_id", *cells).join(g, cond, "inner")
    return joined.where(F.col("record_id") != F.col("first_record_id")).select(
        "record_id", "first_record_id", "copies"
    )
