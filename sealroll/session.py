"""Where jobs keep the tables they write.

Jobs write to a shared folder that every executor can reach. The folder is
the session's ``spark.checkpoint.dir`` (the cluster's shared checkpoint
location). When a session has none, the SparkContext checkpoint directory
is used. Failing that, a local session uses a folder under the SQL
warehouse, and a cluster raises an error; the chosen
folder is then also set as the checkpoint directory so that
``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and not path.endswith("://") else path


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, setting it only when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _strip_slash(warehouse) + "/_sealroll_checkpoints"
    root = _strip_slash(root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/sealroll/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
