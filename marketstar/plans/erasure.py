"""Forgetting buyers who ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans.warehouse import AUDIT_TABLES
from marketstar.sources.schemas import LOAD_ORDER
from marketstar.sources.store import Commit, TableEntry, WarehouseStore

#: Columns that lead to a buyer; the state stays, so that reports by state do.
PERSONAL = ["customer_id", "customer_zip_code", "customer_city"]


def without_buyers(addresses: DataFrame, names: DataFrame) -> DataFrame:
    """Order-dimension rows with :data:`PERSONAL` emptied for accounts in ``names`` (its first
    column).  Names match exactly; all rows and keys stay."""
    listed = names.select(F.col(names.columns[0]).alias("_listed")).distinct()
    marked = addresses.join(listed, addresses["customer_id"] == F.col("_listed"), "left")
    return marked.select(*(F.when(F.col("_listed").isNull(), F.col(c)).alias(c) if c in PERSONAL else c for c in addresses.columns))


def erase_buyers(ws: WarehouseStore, names: DataFrame, target: WarehouseStore) -> Commit:
    """Publish the warehouse in ``ws``, as it stands, in the empty store ``target`` without the
    accounts in ``names``.

    No source is read again, and nothing but the order dimension changes.  Older versions,
    leftovers of interrupted loads and rows set aside, which may all hold names, are not
    taken along.  Stores never delete files, so whoever owns the old store has to remove it
    once readers have moved.
    """
    if target.latest() is not None:
        raise ValueError(f"the store at {target.root} is not empty")
    base, entries = ws.latest(), {}
    for table in [t for t in [*LOAD_ORDER, *AUDIT_TABLES] if t in base.tables]:
        rows = ws.read(table, base)
        path, n = target.write_table(without_buyers(rows, names) if table == "dim_order_payment" else rows, table)
        entries[table] = TableEntry([path], n, n, base.tables[table].max_key)
    return target.commit(base.run_id, base.origin, "erase", entries, base=0)
