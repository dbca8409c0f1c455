"""Tables whose rows can be replaced safely, on plain Parquet.

A table's new content is written to a folder of its own, and one change of the
table's location switches readers over.  A job that fails on the way leaves
the table as it was, and readers of the old version keep their files; old
versions lie beside the table's first folder until their owner removes them.

A version also records which batches of which streams it holds, so that a
batch that is repeated after a failure isn't added again.  The record is
written under the version's own name before the switch, and counts only once
the table points at that version.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FOLDER = ".versions/"
RECORD = "cohortflow.batches."


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def _record_name(location: str) -> str:
    return RECORD + location.rsplit("/", 1)[-1]


def added_batches(spark: SparkSession, table: str) -> dict[str, int]:
    """The last batch of each stream that the table's current version holds."""
    name = _record_name(_location(spark, table))
    found = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r["key"] == name]
    return json.loads(found[0]) if found else {}


def rewrite_table(
    spark: SparkSession, table: str, change: Callable[[DataFrame], DataFrame], batches: dict[str, int] | None = None
) -> None:
    """Replace the rows of ``table`` by ``change`` of its present rows.

    ``batches`` are added to the version's record.  If another writer switches
    the table meanwhile, the change is worked out anew from its rows.
    """
    while True:
        old = _location(spark, table)
        present = spark.table(table)
        record = added_batches(spark, table) | (batches or {})
        new = f"{old.split(FOLDER)[0]}{FOLDER}{uuid.uuid4().hex}"
        change(present).select(*present.columns).write.parquet(new)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_record_name(new)}' = '{json.dumps(record)}')")
        if _location(spark, table) == old:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
            spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{_record_name(old)}')")
            spark.catalog.refreshTable(table)
            return


def change_by_batches(
    table: str, checkpoint: str, change: Callable[[DataFrame, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A sink for ``foreachBatch`` that applies each batch of a stream to
    ``table`` once: the new rows are ``change`` of the present ones and the
    batch.  The stream is known by its checkpoint."""
    stream = hashlib.md5(checkpoint.encode()).hexdigest()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if added_batches(spark, table).get(stream, -1) >= batch_id:
            return
        batch = batch.persist()
        if not batch.isEmpty():
            rewrite_table(spark, table, lambda rows: change(rows, batch), {stream: batch_id})
        batch.unpersist()

    return apply


def added(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep all rows and add the batch."""
    return rows.unionByName(batch)


def replaced(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Put rows of the batch in place of those with the same keys."""
    return lambda rows, batch: rows.join(batch, list(keys), "left_anti").unionByName(batch)
