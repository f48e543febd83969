"""What jobs leave behind besides their result: messages, snapshots, quarantined rows.

Each output is a new folder of the session's shared checkpoint root, named
after the topic or table. Stored tables that grow from run to run lie in the
warehouse that ``spark.tokenpulse.storedWarehouse`` names, if it is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenpulse.jobs.inputs import STORED_WAREHOUSE_CONF
from tokenpulse.session import work_dir
from tokenpulse.sinks import storage
from tokenpulse.streaming.publish import to_messages


def stored_table(spark: SparkSession, name: str) -> str:
    """Where the stored table ``name`` lies; a new folder if no warehouse is set."""
    root = spark.conf.get(STORED_WAREHOUSE_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else work_dir(spark, name)


def snapshot(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` as the snapshot table ``name`` and return the stored rows."""
    path = work_dir(rows.sparkSession, name)
    storage.write_snapshot(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def published(rows: DataFrame, topic: str) -> DataFrame:
    """Publish ``rows`` as JSON messages of ``topic`` and return them.

    They are stored first, so that the messages and the result are the same
    rows and are computed once.
    """
    stored = snapshot(rows, f"{topic}-rows")
    to_messages(stored, topic).write.parquet(work_dir(rows.sparkSession, f"{topic}-messages"))
    return stored


def quarantine(rows: DataFrame, table: str) -> None:
    """Set aside ``rows`` that ``table`` refuses."""
    rows.write.parquet(work_dir(rows.sparkSession, f"{table}-quarantine"))
