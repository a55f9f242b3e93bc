"""Where the jobs keep their state: models, registry, evaluation log and the
versions of the score table.

Parquet has no in-place update, and overwriting a path that the same plan
reads destroys it.  The score table is therefore a series of numbered version
folders: whole tables, and scores of one weekly run each, which are laid over
the whole table before them when it is read.  A version counts only once Spark
has written its ``_SUCCESS`` marker, so a stopped write leaves the table as it
was.  Files are sorted by user and hold Bloom filters of their ids, so that the
question for one user reads little.
Paths go through the Hadoop FileSystem API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from propensa.operators import predictions as preds
from propensa.sources import tables

VERSION = re.compile(r"v=(\d+)(?:-week-(\d{4}-\d\d-\d\d))?")
# Weekly scores that are laid over a whole table before a new one is written.
MOST_LAYERS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


ATTEMPT_PREFIX = "attempt="


def new_attempt(folder: str) -> str:
    """A fresh write-once folder under ``folder``; names sort by creation time."""
    return f"{folder}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_attempt(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The newest attempt under ``folder`` whose ``marker`` exists.

    Writers never replace a folder: a rerun writes a new attempt that
    supersedes the older ones, and an attempt stopped half way has no marker
    and is ignored.
    """
    names = [n for n in list_dirs(spark, folder) if n.startswith(ATTEMPT_PREFIX)]
    for name in sorted(names, reverse=True):
        if exists(spark, f"{folder}/{name}/{marker}"):
            return f"{folder}/{name}"
    return None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


# Version of the layout of stored state; a new version starts from fresh
# folders instead of reading state written in an older layout.
STATE_VERSION = "v4"


def workspace(spark: SparkSession, kind: str, key: str | None = None) -> str:
    """A folder under the shared root: ``kind/key`` when a stable key is given
    (so a rerun finds earlier work), else a fresh folder for this run."""
    leaf = key if key is not None else uuid.uuid4().hex
    return f"{shared_root(spark)}/propensa/{STATE_VERSION}/{kind}/{leaf}"


@dataclass(frozen=True, order=True)
class Version:
    """One complete folder of the score table: the scores of a ``week``, or a
    whole table."""

    number: int
    week: dt.date | None
    path: str


def append(spark: SparkSession, log: str, rows: DataFrame, run_id: str | None = None) -> str:
    """Add the rows of one run to a log and return the run's id.

    Rows of a run that is in the log already are not added again, so a retry
    with the same id does no harm; nor does a write that was stopped."""
    run_id = run_id or uuid.uuid4().hex
    if latest_attempt(spark, f"{log}/run={run_id}") is None:
        rows.write.parquet(new_attempt(f"{log}/run={run_id}"))
    return run_id


def logged(spark: SparkSession, log: str, run_id: str | None = None) -> list[str]:
    """The folders of all runs in a log, or of one."""
    runs = [n for n in list_dirs(spark, log) if n.startswith("run=") and run_id in (None, n[4:])]
    return [path for n in runs if (path := latest_attempt(spark, f"{log}/{n}"))]


@dataclass(frozen=True)
class Store:
    """State of one deployment.

    ``root`` is writable; ``seed_dir`` optionally holds the tables the store
    started from (``predictions``, ``model_registry``) and is only read.
    ``models_root``, ``evaluations_root``, ``user_days_root`` and
    ``sessions_root`` may point elsewhere, so that several stores share trained
    models, one evaluation log, the daily user states or the session table.  With
    ``train_missing`` a registered model without files is trained when it is
    needed; otherwise that is an error.
    """

    root: str
    seed_dir: str | None = None
    models_root: str | None = None
    evaluations_root: str | None = None
    user_days_root: str | None = None
    sessions_root: str | None = None
    train_missing: bool = False

    # ------------------------------------------------------------ paths
    @property
    def models(self) -> str:
        return self.models_root or f"{self.root}/models"

    def new_model_path(self, name: str) -> str:
        """Where a new training of ``name`` is written; it supersedes earlier
        trainings of the same name once complete."""
        return new_attempt(f"{self.models}/{name}")

    def model_path(self, spark: SparkSession, name: str) -> str | None:
        """The newest complete model saved under ``name`` (model and its
        preparation both written), or None."""
        return latest_attempt(spark, f"{self.models}/{name}", "preparation/_SUCCESS")

    @staticmethod
    def preparation_path(model_path: str) -> str:
        return f"{model_path}/preparation"

    def preparations(self, name: str) -> str:
        """The folder of the preparations fitted for ``name`` apart from a model."""
        return f"{self.models}/preparations/{name}"

    @property
    def registry_path(self) -> str:
        return f"{self.root}/registry"

    @property
    def evaluations_path(self) -> str:
        return self.evaluations_root or f"{self.root}/evaluations"

    @property
    def user_days_path(self) -> str:
        return self.user_days_root or f"{self.root}/user_days"

    @property
    def sessions_path(self) -> str:
        return self.sessions_root or f"{self.root}/sessions"

    @property
    def predictions_path(self) -> str:
        return f"{self.root}/predictions"

    # ------------------------------------------------------------ registry
    def registry(self, spark: SparkSession) -> DataFrame:
        """Seed registry rows plus every row appended by training runs."""
        parts = []
        if self.seed_dir and exists(spark, tables.table_path(self.seed_dir, "model_registry")):
            parts.append(tables.registry(spark, self.seed_dir))
        if runs := logged(spark, self.registry_path):
            parts.append(spark.read.schema(tables.REGISTRY).parquet(*runs))
        if not parts:
            return spark.createDataFrame([], tables.REGISTRY)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_registry(self, rows: DataFrame, run_id: str | None = None) -> str:
        return append(rows.sparkSession, self.registry_path, rows.select(*tables.REGISTRY.fieldNames()), run_id)

    def append_evaluations(self, rows: DataFrame, run_id: str | None = None) -> str:
        return append(rows.sparkSession, self.evaluations_path, rows, run_id)

    def evaluations(self, spark: SparkSession, run_id: str | None = None) -> DataFrame:
        """The logged evaluations of one run, or of all."""
        return spark.read.option("mergeSchema", True).parquet(*logged(spark, self.evaluations_path, run_id))

    # ------------------------------------------------------------ scores
    def versions(self, spark: SparkSession) -> list[Version]:
        """All complete versions of the score table, oldest first."""
        found = []
        for name in list_dirs(spark, self.predictions_path):
            path, parts = f"{self.predictions_path}/{name}", VERSION.fullmatch(name)
            if parts and exists(spark, f"{path}/_SUCCESS"):
                found.append(Version(int(parts[1]), dt.date.fromisoformat(parts[2]) if parts[2] else None, path))
        return sorted(found, key=lambda v: v.number)

    def snapshots(self, spark: SparkSession) -> list[int]:
        return [v.number for v in self.versions(spark)]

    def predictions(self, spark: SparkSession, before: dt.date | None = None) -> DataFrame:
        """The score table: the newest whole table (at first the seed table, or
        none) with the weekly scores since.

        With ``before``, the table as it was before that week was first scored."""
        versions = self.versions(spark)
        if before is not None:
            scored = [v.number for v in versions if v.week is not None and v.week >= before]
            versions = [v for v in versions if not scored or v.number < scored[0]]
        whole = max((v for v in versions if v.week is None), key=lambda v: v.number, default=None)
        layers = [v for v in versions if whole is None or v.number > whole.number]
        if whole is not None:
            table = spark.read.schema(tables.PREDICTIONS).parquet(whole.path)
        elif self.seed_dir and exists(spark, tables.table_path(self.seed_dir, "predictions")):
            table = tables.predictions(spark, self.seed_dir)
            table = preds.latest(table).drop("copies") if layers else table
        else:
            table = spark.createDataFrame([], tables.PREDICTIONS)
        return preds.overlaid(table, [spark.read.schema(tables.PREDICTIONS).parquet(v.path) for v in layers])

    def _write(self, spark: SparkSession, table: DataFrame, suffix: str = "") -> int:
        """Write the next version and return its number.

        It is numbered after every folder present, so a leftover folder of a
        stopped write (no ``_SUCCESS``) is never reused or replaced."""
        present = [int(m[1]) for n in list_dirs(spark, self.predictions_path) if (m := VERSION.fullmatch(n))]
        number = max(present, default=0) + 1
        rows = table.select(*tables.PREDICTIONS.fieldNames()).repartition("user_id").sortWithinPartitions("user_id")
        rows.write.option("parquet.bloom.filter.enabled#user_id", "true").parquet(f"{self.predictions_path}/v={number:06d}{suffix}")
        return number

    def write_snapshot(self, spark: SparkSession, table: DataFrame) -> int:
        """Write a whole score table as the next version."""
        return self._write(spark, table)

    def write_scores(self, spark: SparkSession, scores: DataFrame, week: dt.date) -> int:
        """Write the scores of one weekly run, one row for each user, as the next
        version.  Other users' rows are not touched; only after many such
        versions is the whole table written anew."""
        number = self._write(spark, scores, f"-week-{week.isoformat()}")
        since = [v.week for v in self.versions(spark)]
        since = since[max((i + 1 for i, w in enumerate(since) if w is None), default=0) :]
        if len(since) > MOST_LAYERS:
            self.write_snapshot(spark, self.predictions(spark))
        return number


def files(spark: SparkSession, pattern: str) -> set[str]:
    """Every data file under the paths that ``pattern`` matches, each with its
    size and time of change."""
    fs, p = _fs(spark, pattern)
    found = set()
    for top in fs.globStatus(p) or []:
        inside = fs.listFiles(top.getPath(), True)
        while inside.hasNext():
            f = inside.next()
            if not f.getPath().getName().startswith(("_", ".")):
                found.add(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return found


def full_uri(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))


def version_key(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A key of the tables' files as they are now: state kept under it is not
    found again once a table was replaced."""
    return digest("|".join([*sorted(files(spark, tables_dir)), *parts]))


def stream_folder(spark: SparkSession, name: str, source: str, *parts: str) -> str:
    """Where a stream over ``source`` keeps its progress and results; ``parts``
    tell apart streams that would answer differently.

    A run carries on where the last one stopped if files were only added; if a
    file that was read has been replaced or removed, it starts afresh."""
    base = workspace(spark, f"streams/{name}", digest("|".join([full_uri(spark, source), *parts])))
    now = files(spark, source)
    folder = latest_attempt(spark, base, "files/_SUCCESS")
    if folder is None or not {r.file for r in spark.read.parquet(f"{folder}/files").collect()} <= now:
        folder = new_attempt(base)
    spark.createDataFrame([(f,) for f in sorted(now)], "file string").coalesce(1).write.mode("append").parquet(f"{folder}/files")
    return folder


def run_store(spark: SparkSession, tables_dir: str, job: str) -> Store:
    """A store for one run over ``tables_dir``, seeded from its tables.  Models
    are shared by all runs over the same state of the tables, the evaluation
    log, daily user states and session table by all runs over the same folder."""
    return Store(
        root=workspace(spark, f"runs/{job}"),
        seed_dir=tables_dir,
        models_root=workspace(spark, "models", version_key(spark, tables_dir)),
        evaluations_root=workspace(spark, "evaluations", digest(full_uri(spark, tables_dir))),
        user_days_root=workspace(spark, "user_days", digest(full_uri(spark, tables_dir))),
        sessions_root=workspace(spark, "sessions", digest(full_uri(spark, tables_dir))),
        train_missing=True,
    )
