"""Session helpers: where jobs keep checkpoints and written tables.

Jobs that write (reports, stores, stream checkpoints) put their output in the
shared folder the cluster names in ``spark.checkpoint.dir``, because a
machine-local folder would vanish with an executor. Only a local session without
that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a new temporary one for local sessions without it."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="kitchenlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return os.path.join(shared_dir(spark), "kitchenlens", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used between rounds of iterative jobs so plans stay short and a lost executor
    recomputes from the checkpoint, not from the first round.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a dimension table only after checking its row count.

    Above the bound the plain DataFrame is returned and the planner chooses the join
    (adaptive execution still broadcasts it if it turns out small at run time).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *keys: str, scan: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its scan yields fewer tasks than there are cores.

    A table stored as a few large files (or one row group) scans as a few tasks,
    which would leave the expensive per-row work of parsing on a few cores. The
    keys are chosen to be the grouping of the next aggregation, which then needs no
    exchange of its own. A table that already scans as many tasks is returned as is,
    keeping the map-side partial aggregation. ``scan`` is the table that ``df`` selects rows from,
    if it isn't a plain scan itself.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Python data sources).

    Workers of a cluster where the package is installed already import it; otherwise
    a zip of the package is added to the session once with ``addPyFile``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="kitchenlens-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "kitchenlens"), "zip",
                                  os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


# Writing tasks per business date when a table is written partitioned by date.
TASKS_PER_DATE = 16


def by_date_for_writing(df: DataFrame, *keys: str, date_col: str = "business_date") -> DataFrame:
    """Spread each date's rows over ``TASKS_PER_DATE`` writing tasks (hash of ``keys``).

    Partitioning by the date alone would give a busy day to a single task; this keeps
    the number of files per date bounded while the work of a day is shared.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(TASKS_PER_DATE))
    return df.repartition(date_col, bucket)
