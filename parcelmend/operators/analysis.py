"""Measurements of the register and the snapshot that help people plan and review runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmend.functions import lot_key, match_key
from parcelmend.operators.candidates import incomplete_addresses, is_incomplete
from parcelmend.operators.matching import usable_links
from parcelmend.operators.validation import VOCABULARY_SETS
from parcelmend.operators.components import connected_components
from parcelmend.sources.storage import written


def address_completeness_by_suburb(address: DataFrame, suburb: DataFrame) -> DataFrame:
    """Per suburb_id of the address table (null its own group): addresses, incomplete ones,
    their share, and the suburb's name."""
    flagged = address.select("suburb_id", is_incomplete().cast("int").alias("incomplete"))
    per = flagged.groupBy("suburb_id").agg(F.count(F.lit(1)).alias("addresses"),
                                           F.sum("incomplete").cast("long").alias("incomplete"))
    names = suburb.select("suburb_id", F.col("name").alias("suburb_name"))
    return (per.join(names, "suburb_id", "left")
            .select("suburb_id", "suburb_name", "addresses", "incomplete",
                    (F.col("incomplete") / F.col("addresses")).cast("double").alias("share")))


def incomplete_backlog_by_month(prop: DataFrame, address: DataFrame,
                                auto_users=("ADAPTER",)) -> DataFrame:
    """Per UTC creation month of current properties: how many, how many still incomplete, and
    how many the adapter created."""
    incomplete = incomplete_addresses(address).select("address_id", F.lit(1).alias("_inc"))
    current = prop.filter(F.col("end_date").isNull() & F.col("create_date").isNotNull())
    return (current.join(incomplete, "address_id", "left")
            .groupBy(F.trunc(F.to_date("create_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("properties"),
                 F.count("_inc").alias("incomplete"),
                 F.count(F.when(F.col("create_user").isin(*auto_users), 1)).alias("auto")))


def lot_link_coverage(lot: DataFrame, lot_link: DataFrame) -> DataFrame:
    """Per plan type of current lots: lots, lots whose key has a usable link, and the rest."""
    keys = usable_links(lot_link).select("ptlotsecpn").distinct().withColumn("_linked", F.lit(1))
    lots = lot.filter(F.col("end_date").isNull()).select("plan_type", lot_key().alias("ptlotsecpn"))
    return (lots.join(keys, "ptlotsecpn", "left")
            .groupBy("plan_type")
            .agg(F.count(F.lit(1)).alias("lots"), F.count("_linked").alias("linked"))
            .withColumn("unlinked", F.col("lots") - F.col("linked")))


def match_key_counts(source_address: DataFrame) -> DataFrame:
    """Rows per match key of the snapshot, repeated rows counted."""
    return source_address.groupBy(match_key().alias("unique_id")).agg(F.count(F.lit(1)).alias("rows"))


def match_key_skew(source_address: DataFrame, top: int = 20) -> DataFrame:
    """The `top` match keys with the most records (ties by smaller key), ranked."""
    ranked = match_key_counts(source_address).orderBy(F.desc("rows"), F.asc("unique_id")).limit(top)
    order = Window.orderBy(F.desc("rows"), F.asc("unique_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "unique_id", "rows")


def shared_register_addresses(prop: DataFrame) -> DataFrame:
    """Addresses that several distinct properties point to."""
    return (prop.filter(F.col("address_id").isNotNull())
            .groupBy("address_id")
            .agg(F.count_distinct("property_id").alias("properties"),
                 F.min("property_id").alias("min_property_id"),
                 F.max("property_id").alias("max_property_id"))
            .filter(F.col("properties") >= 2))


def reference_data_conflicts(suburb: DataFrame, reference_code: DataFrame) -> DataFrame:
    """Lookup keys shared by several suburb or vocabulary rows, with the value a lookup uses.

    Suburbs resolve to the lowest suburb_id; vocabulary names to the greatest spelling.
    """
    suburbs = (suburb.filter(F.col("name").isNotNull() & F.col("postcode").isNotNull())
               .groupBy(F.concat_ws("|", "name", F.col("postcode").cast("string")).alias("lookup_key"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.min("suburb_id").cast("string").alias("resolved"))
               .select(F.lit("suburb").alias("code_set"), "lookup_key", "n_rows", "resolved"))
    vocab = (reference_code.filter(F.col("code_set").isin(*VOCABULARY_SETS))
             .groupBy("code_set", F.upper("name").alias("lookup_key"))
             .agg(F.count(F.lit(1)).alias("n_rows"), F.max("name").alias("resolved")))
    return suburbs.unionByName(vocab).filter(F.col("n_rows") > 1)


# Tables whose first column is a key, and references checked for dangling values:
# (referring table, column, target table, target column, target code set or None).
KEYED_TABLES = ("property", "address", "suburb", "lot", "agency", "responsibility",
                "responsibility_change_event")
REFERENCES = (
    ("property", "address_id", "address", "address_id", None),
    ("address", "suburb_id", "suburb", "suburb_id", None),
    ("property_lot", "property_id", "property", "property_id", None),
    ("property_lot", "lot_id", "lot", "lot_id", None),
    ("responsibility", "property_id", "property", "property_id", None),
    ("responsibility", "agency_id", "agency", "agency_id", None),
    ("responsibility_change", "responsibility_change_event_id", "responsibility_change_event",
     "responsibility_change_event_id", None),
    ("responsibility_change", "from_responsibility_id", "responsibility", "responsibility_id", None),
    ("responsibility_change", "to_responsibility_id", "responsibility", "responsibility_id", None),
    ("responsibility_change_event", "responsibility_change_type_id", "reference_code", "code_id",
     "responsibility_change_type"),
)


def _own_checks(df: DataFrame, table: str) -> DataFrame:
    """null_key, repeated_row and, for keyed tables, repeated_key, from one reading of the table."""
    key, n = df.columns[0], F.col("n")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key).agg(F.sum("n").alias("n"), F.sum(n - 1).alias("extra"))
    counts = per_key.agg(F.sum(F.when(F.col(key).isNull(), n)).alias("null_key"), F.sum("extra").alias("repeated_row"),
                         F.sum(F.when(F.col(key).isNotNull() & (n > 1), n)).alias("repeated_key"))
    checks = ["null_key", "repeated_row"] + ["repeated_key"] * (table in KEYED_TABLES)
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
        F.coalesce(c, F.lit(0)).cast("long").alias("offending")) for c in checks])))


def register_quality_checks(tables, names) -> DataFrame:
    """Key, repetition and reference violations per table, zero counts included.

    null_key: first column null. repeated_row: rows beyond the first of each group of identical
    rows. repeated_key: rows whose (non-null) first-column value occurs more than once, all of
    them counted. dangling:<column>: non-null references with no target row, counted by an anti
    join. All checks are unioned into one result.
    """
    parts = [_own_checks(tables[table], table) for table in names]
    for table, column, target, target_column, code_set in REFERENCES:
        if table not in names:
            continue
        t = tables[target]
        if code_set is not None:
            t = t.filter(F.col("code_set") == code_set)
        missing = tables[table].filter(F.col(column).isNotNull()).join(
            t.select(F.col(target_column).alias(column)), column, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("offending")).select(
            F.lit(table).alias("table_name"), F.lit(f"dangling:{column}").alias("check_name"), "offending"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_sketches(keys: DataFrame, key: str, *parts: str, error: float = 0.0005) -> DataFrame:
    """(*parts, n, sketch): per part of the rows, how many they are and a sketch of their frequent keys.

    A sketch has a bounded size. Sketches of different parts combine into that of all of them, with
    counts within `error` of all rows.
    """
    tracked = min(1_000_000, round(3 / error))
    return keys.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"),
                                    F.expr(f"approx_top_k_accumulate({key}, {tracked})").alias("sketch"))


def heavy_hitters(sketches: DataFrame, key: str, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Keys holding at least `support` of all rows, by the combined sketches of `key_sketches`.

    Every key of that share is reported, and none below `support - 2 * error`.
    """
    tracked, most = min(1_000_000, round(3 / error)), int(1 / (support - 2 * error)) + 1
    # Grouped by a constant: without a group, tasks that hold no sketch fail to combine nothing.
    found = sketches.groupBy(F.lit("all")).agg(F.sum("n").alias("total"), F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"))
    return found.select("total", F.inline("top")).where(
        F.col("item").isNotNull() & (F.col("count") >= (support - error) * F.col("total"))).select(
        F.col("item").alias(key), F.col("count").alias("rows_approx"))


def approx_heavy_hitters(keys: DataFrame, key: str, support: float = 0.01,
                         error: float = 0.0005) -> DataFrame:
    """Keys holding at least `support` of all rows, with counts within `error` of all rows."""
    return heavy_hitters(key_sketches(keys, key, error=error), key, support, error)


def connected_clusters(edges: DataFrame) -> DataFrame:
    """Connected components of the bipartite graph property_id -- unique_id.

    Returns (property_id, cluster_id, cluster_properties, cluster_keys), cluster_id being the
    smallest property_id of the component. Each key ties its properties to the smallest of them,
    which leaves a graph of properties alone.
    """
    edges = written(edges.select("property_id", "unique_id").distinct())
    smallest = written(edges.groupBy("unique_id").agg(F.min("property_id").alias("low")))
    clusters = written(connected_components(edges.join(smallest, "unique_id"), "property_id", "low").select(
        F.col("node").alias("property_id"), F.col("component").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_properties"))
    keys = smallest.join(clusters, F.col("low") == F.col("property_id")).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_keys"))
    return (clusters.join(sizes, "cluster_id").join(keys, "cluster_id")
            .select("property_id", "cluster_id", "cluster_properties", "cluster_keys"))


def batch_keys(keys: DataFrame, key: str, batch_size: int, checkpoint=None) -> DataFrame:
    """Number distinct keys densely 0..n-1 and cut them into batches of `batch_size`.

    The numbering is distributed: each row gets its partition's offset (a running sum over one
    row per partition) plus its index within the partition, so n keys make exactly
    ceil(n / batch_size) batches and only the per-partition counts are ever combined.
    """
    checkpoint = checkpoint or (lambda df: df.checkpoint(eager=True))
    staged = checkpoint(keys.select(key).distinct()
                        .withColumns({"_pid": F.spark_partition_id(),
                                      "_mid": F.monotonically_increasing_id()}))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_pid", "_offset"))
    index = F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    return (staged.join(offsets, "_pid")
            .select(key, F.floor(index / F.lit(batch_size)).cast("long").alias("batch_id")))
