"""Where jobs put the folders they create.

Outputs and checkpoints of a job must live on storage every executor and the
driver can reach, so the root is the session's shared checkpoint folder
(``spark.checkpoint.dir``, or the folder given to
``SparkContext.setCheckpointDir``).  A local session without one uses its
warehouse folder; on a cluster that may be a local disk, so there it is an
error.  Each call gets a new sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; for a local session, else its warehouse folder."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    master = spark.sparkContext.master
    if not found and master.startswith("local") and not master.startswith("local-cluster"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        found = f"{warehouse.rstrip('/')}/sluice_work" if warehouse else None
    if not found:
        raise RuntimeError(
            "no shared folder for job outputs: set spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir"
        )
    return found.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root; nothing is created yet."""
    return f"{root(spark)}/sluice/{label}-{uuid.uuid4().hex}"
