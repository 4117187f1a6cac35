"""Warehouse load jobs.

Dimensions are always written before the facts that reference them, and each table is updated
atomically. An interrupted load therefore leaves the star schema readable and is safe to rerun.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.joins import find_duplicate_keys, union_all
from doorstep.operators.ranking import all_but_first_per_group, first_per_group
from doorstep.session import run_concurrently
from doorstep.sources.layers import WRITTEN_AT
from doorstep.sources.parquet import read_parquet, write_parquet
from doorstep.sources.scratch import materialize, materialize_with_count
from doorstep.warehouse.checks import find_failing_rows
from doorstep.warehouse.dimensions import (
    MaxKeys,
    insert_missing_members,
    get_max_keys,
    backfill_provisional_drivers,
)
from doorstep.warehouse.facts import SURROGATE_KEYS, to_facts
from doorstep.warehouse.intake import get_loadable_orders, get_rejected_orders
from doorstep.warehouse.star import FACT_TABLE, Warehouse

log = logging.getLogger(__name__)

REJECTED_ORDERS_TABLE = "orders_set_aside"
FAILING_FACTS_TABLE = "failing_facts"
STALE_COPY_REASON = "stale_copy"


def rebuild(
    warehouse: Warehouse, curated: DataFrame, single_drop: bool = False
) -> dict[str, int]:
    """Recreate the star schema, load it from ``curated`` and return each table's row count."""
    warehouse.recreate()
    return load(warehouse, curated, single_drop)


def load(
    warehouse: Warehouse, curated: DataFrame, single_drop: bool = False
) -> dict[str, int]:
    """Insert missing dimension rows and upsert one fact per loadable order in ``curated``.

    All other rows overwrite the rejected orders table. Returns the row count written per table.
    ``curated`` should be materialized, because several steps each scan a few of its columns.
    ``single_drop`` skips deduplication, since order ids are unique within a single drop.
    """
    current, stale = (curated, []) if single_drop else split_stale_duplicates(curated)
    loadable = get_loadable_orders(current)
    rejected = union_all([get_rejected_orders(current), *stale])
    backfill_provisional_drivers(warehouse, loadable)
    writes = {
        "star": partial(upsert_orders, warehouse, loadable),
        "set_aside": partial(
            write_parquet,
            rejected,
            warehouse.path_of(REJECTED_ORDERS_TABLE),
            "overwrite",
        ),
    }
    row_counts = run_concurrently(warehouse.spark, writes)
    log.info(
        "set %d orders aside in %s",
        row_counts["set_aside"],
        warehouse.path_of(REJECTED_ORDERS_TABLE),
    )
    return row_counts["star"] | {REJECTED_ORDERS_TABLE: row_counts["set_aside"]}


def split_stale_duplicates(curated: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the latest row per order id, and any stale duplicates with their ``reasons``.

    An order whose date changed in a later drop can exist in two curated partitions. The most
    recently written row is kept, loadable or not; without write times, the latest order date is
    used. Duplicate ids are found first, so that full rows are shuffled only for those few orders.
    """
    duplicate_ids, id_count = materialize_with_count(
        find_duplicate_keys(curated, "order_id"), "repeated-ids"
    )
    if not id_count:
        return curated, []
    duplicates = materialize(
        curated.join(duplicate_ids, "order_id", "left_semi"), "contested"
    )
    time_columns = [
        name
        for name in (WRITTEN_AT, "order_date", "time_ordered")
        if name in curated.columns
    ]
    latest_first = [*map(F.desc, time_columns), *curated.columns]
    stale = all_but_first_per_group(duplicates, ["order_id"], latest_first)
    unique_orders = curated.join(duplicate_ids, "order_id", "left_anti")
    current = unique_orders.unionByName(
        first_per_group(duplicates, ["order_id"], latest_first)
    )
    return current, [stale.withColumn("reasons", F.lit(STALE_COPY_REASON))]


def upsert_orders(
    warehouse: Warehouse, orders: DataFrame, batch: str | None = None
) -> dict[str, int]:
    """Insert missing dimension rows, then upsert the facts; return the rows written per table."""
    reserved_keys = _get_reserved_keys(warehouse)
    row_counts = insert_missing_members(warehouse, orders, reserved_keys=reserved_keys)
    facts = to_facts(orders, warehouse.dimensions())
    row_counts[FACT_TABLE] = warehouse.facts.upsert(
        facts, batch, reserved_keys=reserved_keys
    )
    log.info("rows written to %s: %s", warehouse.root, row_counts)
    return row_counts


def audit_failing_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the audit table with the facts that fail a data test, and return it."""
    star = warehouse.snapshot()
    path = warehouse.path_of(FAILING_FACTS_TABLE)
    failures = find_failing_rows(star.fact_order, star)
    row_count = write_parquet(failures, path, "overwrite")
    log.info("listed %d failures in %s", row_count, path)
    return read_parquet(warehouse.spark, failures.schema, path)


def _get_reserved_keys(warehouse: Warehouse) -> MaxKeys:
    """Return the maximum of each surrogate key among the facts that predate the first load.

    New members get keys above these; otherwise an orphaned fact could end up referencing an
    unrelated new member. Only the first load scans for them, saving them as fact table metadata.
    """
    cached_keys = warehouse.facts.version.notes.get("reserved_keys")
    return (
        get_max_keys(warehouse.facts.read().select(SURROGATE_KEYS))
        if cached_keys is None
        else cached_keys
    )
