"""Splitting topic values into entities, and finding the values that cannot be.

A snapshot record carries a JSON array of entities; a detail record carries
one JSON object. These operators parse the value once into VARIANT, keep the
envelope columns, and give each entity its 0-based position ``pos`` among all
elements of its array. All of them are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import json as J

ENTITY = "entity"

_KEEP = ["topic", "partition", "offset", "timestamp", "key"]


def parse_fields(records: DataFrame, *names: str) -> DataFrame:
    """``value`` parsed to ``elements``, whose objects keep only the fields ``names``.

    ``explode_snapshot`` takes such records too. A shuffle between the two then
    carries these fields in place of the whole text.
    """
    keep = [c for c in records.columns if c != "value"]

    def cut(element: Column) -> Column:
        fields = F.struct(*[J.field(element, name).alias(name) for name in names])
        return F.when(J.is_object(element), F.to_variant_object(fields))

    return records.select(*keep, F.transform(J.parse_array("value"), cut).alias("elements"))


def snapshot_elements(records: DataFrame) -> DataFrame:
    """Every element of every array value, objects or not, with ``pos`` and ``is_object``.

    Values that are not one JSON array (NULL, empty, invalid, object, scalar)
    give no rows; an empty array gives none either.
    """
    keep = [c for c in records.columns if c not in ("value", "elements")]
    parsed = records if "elements" in records.columns else records.select(*keep, J.parse_array("value").alias("elements"))
    # The outer form keeps Spark from adding a "not empty" filter that would parse every value again.
    elements = parsed.select(*keep, F.posexplode_outer("elements").alias("pos", ENTITY)).where("pos IS NOT NULL")
    return elements.withColumn("is_object", J.is_object(ENTITY))


def explode_snapshot(records: DataFrame) -> DataFrame:
    """One row per JSON-object element of array values: envelope, ``pos`` and ``entity``."""
    return snapshot_elements(records).where("is_object").drop("is_object")


def snapshot_status(records: DataFrame) -> DataFrame:
    """Per record: the envelope, ``is_array`` and ``objects`` (object elements, repeats counted)."""
    parsed = records.select(*_KEEP, J.parse_array("value").alias("_elements"))
    return parsed.select(
        *_KEEP,
        F.col("_elements").isNotNull().alias("is_array"),
        F.when(
            F.col("_elements").isNotNull(),
            F.size(F.filter("_elements", lambda e: J.is_object(e))),
        ).alias("objects"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Detail records whose value is one JSON object: envelope plus ``entity``."""
    keep = [c for c in records.columns if c != "value"]
    # Behind a generator, the filter can't be moved to the text, where it would parse every value again.
    return records.select(*keep, F.explode_outer(F.array(J.parse_value("value"))).alias(ENTITY)).where(J.is_object(ENTITY))


def stamp_host(entity_json: Column, host: Column) -> Column:
    """Entity JSON text with ``macaddress`` set to the host, replacing any earlier one."""
    return J.with_field(entity_json, "macaddress", host)


def explode_children(
    df: DataFrame, parent: str, name: str, pos_col: str, out_col: str, objects_only: bool = True
) -> DataFrame:
    """Unnest the JSON array ``parent.name``; each child keeps its parent's columns (host, id, position).

    ``pos_col`` is the element's 0-based index among all elements. With
    ``objects_only`` non-object elements are left out (their index still counts).
    """
    arr = J.as_array(J.field(F.col(parent), name))
    out = df.select("*", F.posexplode_outer(arr).alias(pos_col, out_col)).where(F.col(pos_col).isNotNull())
    if objects_only:
        out = out.where(J.is_object(out_col))
    return out


def explode_object_field(
    df: DataFrame, parent: Column, name_col: str, value_col: str
) -> DataFrame:
    """Unnest the entries of the JSON object ``parent`` into (name, value) rows.

    Names are kept exactly as written (dots included); a value that is not an
    object yields no rows.
    """
    return df.select("*", F.explode(J.as_object(parent)).alias(name_col, value_col))
