"""Turning valid single matches into versioned address updates, and applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmend import schemas
from parcelmend.operators.common import instant
from parcelmend.settings import RunSettings


def version_updates(valid: DataFrame, address: DataFrame, settings: RunSettings) -> DataFrame:
    """One row per address with valid rows: how many, the new version and the winning property.

    Several properties may share one address; the one with the highest property_id supplies
    the values, and the version grows by the number of valid rows, as if each had been
    applied in turn.
    """
    per_address = valid.groupBy("address_id").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.max("property_id").alias("winner_property_id"))
    current = address.select("address_id", F.col("version_no").alias("_current_version"))
    return (per_address.join(current, "address_id")
            .select("address_id", "valid_rows",
                    (F.col("_current_version") + F.col("valid_rows")).cast("int").alias("version_no"),
                    "winner_property_id",
                    F.lit(settings.update_user).alias("update_user"),
                    instant(settings.as_of).alias("update_date")))


def address_updates(assessed: DataFrame, address: DataFrame, settings: RunSettings) -> DataFrame:
    """The change set: one row per updated address with its 27 assigned columns.

    A missing source value is null and erases the register's value.
    """
    valid = assessed.filter(F.col("valid"))
    versions = version_updates(valid, address, settings)
    winners = valid.select(
        "address_id", F.col("property_id").alias("winner_property_id"),
        *schemas.ADDRESS_COMPONENTS, "suburb_id", "address_type_id")
    return (versions.join(winners, ["address_id", "winner_property_id"])
            .select("address_id", *schemas.ADDRESS_COMPONENTS,
                    F.col("suburb_id").cast("long"), F.col("address_type_id").cast("int"),
                    "version_no", "update_user", "update_date"))


def apply_updates(address: DataFrame, updates: DataFrame) -> DataFrame:
    """The address table with the updates applied: same rows, updated columns replaced
    (nulls included); lot_no and every other row unchanged."""
    u = updates.select(F.col("address_id").alias("_u_address_id"),
                       *[F.col(c).alias(f"_u_{c}") for c in schemas.UPDATE_COLUMNS])
    joined = address.join(u, address["address_id"] == u["_u_address_id"], "left")
    hit = F.col("_u_address_id").isNotNull()
    cols = []
    for field in schemas.ADDRESS.fields:
        name = field.name
        if name in schemas.UPDATE_COLUMNS:
            cols.append(F.when(hit, F.col(f"_u_{name}")).otherwise(F.col(name))
                        .cast(field.dataType).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def change_set(address: DataFrame, updates: DataFrame) -> DataFrame:
    """(address_id, column_name, old_value, new_value) for every assigned column whose value
    changes, compared null-safe and exactly; values rendered as text (timestamps in UTC)."""
    old = address.select("address_id", *[F.col(c).alias(f"_o_{c}") for c in schemas.UPDATE_COLUMNS])
    joined = updates.join(old, "address_id")
    types = {f.name: f.dataType.simpleString() for f in schemas.ADDRESS.fields}

    def text(name: str, column):
        if types[name] == "timestamp":
            return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
        return column.cast("string")

    entries = [
        F.struct(F.lit(c).alias("column_name"), text(c, F.col(f"_o_{c}")).alias("old_value"),
                 text(c, F.col(c)).alias("new_value"),
                 (~F.col(f"_o_{c}").eqNullSafe(F.col(c))).alias("changed"))
        for c in schemas.UPDATE_COLUMNS
    ]
    return (joined.select("address_id", F.explode(F.array(*entries)).alias("e"))
            .filter(F.col("e.changed"))
            .select("address_id", "e.column_name", "e.old_value", "e.new_value"))
