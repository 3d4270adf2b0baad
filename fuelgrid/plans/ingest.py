"""Batch ingestion of raw exports, and incremental upkeep of the feature table.

Ingestion writes three tables: the canonical telemetry (partitioned by vehicle),
the quarantined lines, and the lines read of every listed file. Each run writes
them as a new version and then commits it. Readers take the newest complete
version, so a run that was stopped changes nothing, and a repeated run leaves
exactly the rows of one.

The feature table is kept equal to a full clean of every file seen so far.
Fills and quartiles depend on a vehicle's whole history, so a batch of new
files recomputes every vehicle it touches from all of that vehicle's files;
untouched vehicles keep their rows. Vehicles are dealt to a fixed number of parts
by a hash, and a merge rewrites only the parts of the vehicles it touches. A new
version lists where the newest copy of each part lies. It counts once it is
committed, so a merge stopped half-way leaves the previous version current, and
replaying a batch changes no row.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelgrid.functions import columns as C
from fuelgrid.operators import cleaning
from fuelgrid.operators.joins import lookup_join
from fuelgrid.sources import exports, writers
from fuelgrid.sources.versions import commit_version, last_commit

INGEST_COLUMNS = [c for c in exports.TELEMETRY_COLUMNS if c != "bad_value"]


# Lines of a vehicle that go to one file of the telemetry table.
LINES_PER_FILE = 2_000_000

def ingest_exports(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Validate all lines; write telemetry, quarantine and per-file counts.

    ``files`` lists every file; those without data lines count zero. Returns
    the telemetry table as read back from the new version under ``root``.
    """
    version = uuid.uuid4().hex
    out = f"{root}/versions/{version}"
    n_files = files.count()
    parsed = exports.read_telemetry(lines, n_files).persist()
    good = parsed.where(F.col("ts").isNotNull() & ~F.col("bad_value"))
    # The number of files follows from a vehicle's lines, however many exports hold them.
    sizes = good.groupBy("vehicle_id").agg(F.ceil(F.count("*") / LINES_PER_FILE).alias("_slices"))
    sliced = lookup_join(good.select(*INGEST_COLUMNS), sizes, "vehicle_id")
    telemetry = sliced.repartition(
        "vehicle_id", F.pmod(F.xxhash64("file_path", "line_no"), F.col("_slices"))).select(*INGEST_COLUMNS)
    writers.write_table(telemetry, f"{out}/telemetry", ["vehicle_id"])
    # The text of the lines is needed for these few alone, so it isn't kept with the rest.
    writers.write_table(exports.quarantine_bad_lines(lines, n_files), f"{out}/quarantine")
    counts = parsed.groupBy("file_path").agg(
        F.count("*").alias("n_data_lines"),
        F.count_if(F.col("ts").isNotNull() & ~F.col("bad_value")).alias("n_telemetry"),
        F.count_if(F.col("ts").isNull() | F.col("bad_value")).alias("n_quarantined"))
    listed = files.select("file_path").distinct().join(counts, "file_path", "full").fillna(0)
    writers.write_table(listed, f"{out}/file_counts")
    parsed.unpersist()
    commit_version(spark, root, version)
    return read_telemetry_table(spark, f"{out}/telemetry", telemetry.schema)


def read_telemetry_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The telemetry table with ``vehicle_id`` kept as text (ids are not numbers)."""
    return spark.read.schema(schema).parquet(path).select(*INGEST_COLUMNS)


# Tables of the feature store, each dealt to parts by vehicle.
STORE_TABLES = {
    "features": "vehicle_id string, bucket bigint, speed double, acceleration double, fuel_rate double",
    "audit": "vehicle_id string, status string, n_rows bigint",
    "seen": "vehicle_id string, file_path string",
}

# Time buckets that one file of the features spans, about a year at 30 s.
BUCKETS_PER_FILE = 1_000_000


class FeatureStore:
    """A feature table kept equal to a full clean of every file merged so far.

    State lives under ``root``: ``versions/<id>`` holds the parts that a merge has
    rewritten and the table ``parts``, which names the version of every part, and
    ``commits`` a numbered row for each complete version. ``n_parts`` counts for a new
    store; one that exists keeps its number.
    """

    def __init__(self, spark: SparkSession, root: str, period_s: int = 30,
                 preset: cleaning.Preset = cleaning.LINEAR, n_parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period_s = period_s
        self.preset = preset
        self.n_parts = n_parts

    def current(self) -> str | None:
        """Id of the newest complete version."""
        return last_commit(self.spark, self.root)[1]

    def parts(self) -> dict[int, str | None]:
        """For each part, the version that holds its newest copy; None where nothing was merged yet."""
        version = self.current()
        if version is None:
            return dict.fromkeys(range(self.n_parts))
        rows = self.spark.read.parquet(f"{self.root}/versions/{version}/parts").collect()
        return {r["part"]: r["version"] for r in rows}

    def _read(self, name: str, parts: dict[int, str | None]) -> DataFrame:
        held = defaultdict(list)
        for part, version in parts.items():
            if version is not None:
                held[version].append(part)
        columns = STORE_TABLES[name]
        tables = [self.spark.read.schema(f"{columns}, part int").parquet(f"{self.root}/versions/{v}/{name}")
                  .where(F.col("part").isin(some)).drop("part") for v, some in held.items()]
        return reduce(DataFrame.unionByName, tables, self.spark.createDataFrame([], columns))

    def features(self) -> DataFrame:
        return self._read("features", self.parts())

    def audit(self) -> DataFrame:
        return self._read("audit", self.parts())

    def merge(self, all_lines: DataFrame, new_files: DataFrame) -> str:
        """Merge a batch of newly arrived files; returns the new version id.

        ``all_lines`` is the landing table of raw lines (it may hold files not
        yet arrived); ``new_files`` lists the batch's ``file_path`` values.
        """
        parts = self.parts()
        part = F.pmod(F.hash("vehicle_id"), F.lit(len(parts))).alias("part")
        batch = new_files.select(
            C.vehicle_id_from_path(F.col("file_path")).alias("vehicle_id"), "file_path").distinct()
        touched = batch.select("vehicle_id").distinct()
        rewritten = {r["part"] for r in touched.select(part).distinct().collect()}
        old = {p: parts[p] for p in rewritten}
        seen = self._read("seen", old).unionByName(batch).distinct()
        files = seen.join(touched, "vehicle_id", "left_semi").select("file_path")
        n_files = files.count()
        lines = lookup_join(all_lines, files, "file_path", "left_semi", n_files)
        cleaned = cleaning.clean(exports.read_telemetry(lines, n_files), exports.vehicle_header_flags(exports.column_places(lines)),
                                 self.period_s, self.preset, n_files)
        audit = cleaning.vehicle_audit(touched, cleaned.status, cleaned.gate_counts, self.preset)
        others = lambda name: self._read(name, old).join(touched, "vehicle_id", "left_anti")
        version = uuid.uuid4().hex
        base = f"{self.root}/versions/{version}"
        features = others("features").unionByName(cleaned.features).select("*", part)
        writers.write_table(features.repartition("part", F.floor(F.col("bucket") / BUCKETS_PER_FILE)),
                            f"{base}/features", ["part"])
        for name, table in (("audit", others("audit").unionByName(audit)), ("seen", seen)):
            writers.write_table(table.select("*", part).repartition("part"), f"{base}/{name}", ["part"])
        cleaned.release()
        now = parts | dict.fromkeys(rewritten, version)
        writers.write_table(self.spark.createDataFrame(list(now.items()), "part int, version string").coalesce(1),
                            f"{base}/parts")
        commit_version(self.spark, self.root, version)
        return version
