"""Structured Streaming jobs over the incident feed.

The feed is read with ``readStream`` and the declared schema; each
micro-batch is handled in ``foreachBatch`` with ordinary DataFrame code.
Restarts resume from the query's checkpoint.  Every write a micro-batch makes
is a per-batch partition or log entry, computed from the state before the
batch and written once, so a batch that Spark re-runs after a failure loses nothing and counts
nothing twice.

* ``validated`` appends valid rows to the clean table and invalid rows, with
  their reason, to the quarantine, partitioned by batch id with dynamic
  partition overwrite.
* ``current`` adds each batch to the current-incident table (a later
  ``updated_on`` wins; an older version arriving late never replaces a newer
  one), which is a log of versions read through its latest, and maintains
  the monthly homicide history and the zone-hour homicide counts as logs of
  per-batch changes: -1 for the replaced version of each touched incident,
  +1 for its new version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.temporal import (
    DEFAULT_TZ,
    hour_text,
    iso_date,
    month_name,
    since_local,
    weekday_name,
    with_local_fields,
)
from zonecast.operators.spatial import ZoneIndex, build_zone_index, spatial_join
from zonecast.operators.versions import current_incidents
from zonecast.plans.common import HOMICIDE, of_category
from zonecast.plans.feed import validate_incidents
from zonecast.sources.sinks import (
    batch_committed,
    committed_versions,
    file_system,
    path_exists,
    publish_batch,
    serving_root,
)
from zonecast.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_zones, table_path

MONTHLY_SCHEMA = T.StructType([
    T.StructField("available_months", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("crimes", T.LongType()),
])
MONTHLY_KEYS = ["available_months", "year"]
ZONE_HOUR_KEYS = ["geo_id", "local_date", "local_hour"]
# Incident columns that the count tables depend on.
COUNTED = ["unique_key", "updated_on", "primary_type", "date", "year", "longitude", "latitude"]
ZONE_HOUR_SCHEMA = T.StructType([
    T.StructField("geo_id", T.StringType()),
    T.StructField("local_date", T.DateType()),
    T.StructField("local_hour", T.IntegerType()),
    T.StructField("crimes", T.LongType()),
])

#: Bytes of files that one batch of a backlog takes together.  A batch costs several jobs and a look at the
#: whole current table, and one file is too little work for a cluster.
BACKLOG_BATCH = 1 << 30


def incident_stream(spark: SparkSession, source_path: str, files_per_batch: int = 1, batch_size: int | None = None) -> DataFrame:
    """The incident feed as a stream, read with the declared schema in file order.

    ``source_path`` is a folder of feed files, whatever its name, or one file,
    which is streamed as its folder filtered to that file name.  A batch takes
    ``files_per_batch`` files or, if ``batch_size`` is given, as many as hold
    that many bytes together.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if batch_size is None else ("maxBytesPerTrigger", batch_size)
    reader = spark.readStream.schema(INCIDENT_SCHEMA).option(*limit)
    files, path = file_system(spark, source_path)
    if files.getFileStatus(path).isFile():
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source_path = folder
    return reader.parquet(source_path)


def process_available(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint_dir``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- validation

@dataclass
class ValidatedSink:
    """foreachBatch handler appending valid and quarantined rows per batch."""

    clean_dir: str
    quarantine_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch once; the cache can always be rebuilt
        # from the batch's source files.
        tagged = validate_incidents(batch).withColumn("batch_id", F.lit(int(batch_id))).persist()
        opts = {"partitionOverwriteMode": "dynamic"}
        (tagged.where(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(self.clean_dir))
        (tagged.where(F.col("reason").isNotNull())
         .write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(self.quarantine_dir))
        tagged.unpersist()


def stream_validated(spark: SparkSession, source_path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate the streamed feed; returns the clean and quarantine tables."""
    sink = ValidatedSink(f"{root}/clean", f"{root}/quarantine")
    process_available(incident_stream(spark, source_path), sink, f"{root}/_checkpoint_validated")
    with_batch = lambda *names: T.StructType([*INCIDENT_SCHEMA.fields, *(T.StructField(n, T.StringType()) for n in names), T.StructField("batch_id", T.IntegerType())])
    return _rows_in(spark, sink.clean_dir, with_batch()), _rows_in(spark, sink.quarantine_dir, with_batch("reason"))


def _rows_in(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows written to ``folder`` so far, which may be none at all."""
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def run_stream_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    root = serving_root(spark, "stream_validated", data_dir)
    sink = ValidatedSink(f"{root}/clean", f"{root}/quarantine")
    process_available(incident_stream(spark, table_path(data_dir, "incidents"), batch_size=BACKLOG_BATCH), sink,
                      f"{root}/_checkpoint_validated")
    return _rows_in(spark, sink.clean_dir, INCIDENT_SCHEMA).select(*INCIDENT_COLUMNS)


# ---------------------------------------------------------------- current table and counts

def _monthly_keys(rows: DataFrame, category: str, tz: str) -> DataFrame:
    df = with_local_fields(of_category(rows, category), "date", tz)
    return df.select(month_name("local_date").alias("available_months"), "year", "change")


def _zone_hour_keys(rows: DataFrame, zones, category: str, since: str, tz: str) -> DataFrame:
    df = with_local_fields(
        of_category(rows, category).select("unique_key", "date", "longitude", "latitude", "change"), "date", tz
    )
    df = df.where(since_local("date", "local_time", since, tz))
    return spatial_join(df, zones).select("geo_id", "local_date", "local_hour", "change")


def _changes(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Rows that a batch adds to the current table (``change`` 1) and those they replace (-1), with the columns that counts need.

    Both tables hold one row per incident; a version replaces only an older one.
    """
    row = lambda table, change: F.struct(*[F.col(f"{table}.{c}").alias(c) for c in COUNTED], F.lit(change).alias("change"))
    newer = F.col("old.updated_on").isNull() | (F.col("new.updated_on") > F.col("old.updated_on"))
    pairs = arriving.alias("new").join(current.alias("old"), F.col("new.unique_key") == F.col("old.unique_key"), "left").where(newer)
    return pairs.select(F.inline(F.array(row("new", 1), row("old", -1)))).where(F.col("unique_key").isNotNull())


def _delta(changed: DataFrame, keys: list[str]) -> DataFrame:
    """Signed count changes per key; zeros dropped."""
    return changed.groupBy(*keys).agg(F.sum("change").cast("bigint").alias("crimes")).where(F.col("crimes") != 0)


def _batch_of(path: str) -> int:
    return int(path.rsplit("/", 1)[-1].split("=", 1)[1].split("-", 1)[0])


def _count_log(spark: SparkSession, table_dir: str) -> tuple[str | None, int, list[str]]:
    """(newest base path or None, batch it covers, committed change paths after it)."""
    bases = committed_versions(spark, f"{table_dir}/_base")
    base = bases[-1] if bases else None
    covered = _batch_of(base) if base else -1
    changes = {}
    for path in committed_versions(spark, table_dir):
        b = _batch_of(path)
        if b > covered:
            changes.setdefault(b, path)
    return base, covered, [changes[b] for b in sorted(changes)]


def read_counts(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Counts as of the last committed batch.

    The newest compacted base (if any) plus the signed changes of every later
    batch, folded with one hash aggregation.  Each micro-batch appends only
    its own changes, so a batch costs what the batch touches.
    """
    base, _, changes = _count_log(spark, table_dir)
    paths = ([base] if base else []) + changes
    if not paths:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(*paths)
    return (
        log.groupBy(*keys).agg(F.sum("crimes").cast("bigint").alias("crimes"))
        .where(F.col("crimes") != 0)
        .select(*schema.names)
    )


def compact_counts(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> int | None:
    """Fold the count log into a new base covering its newest committed batch.

    Safe while the stream runs: the base covers only batches committed when
    compaction started, and readers switch to it once it is committed.
    Returns the batch the new base covers, or None when there is nothing to
    fold.  Old files are left in place for a retention job.
    """
    base, covered, changes = _count_log(spark, table_dir)
    if not changes:
        return None
    upto = _batch_of(changes[-1])
    paths = ([base] if base else []) + changes
    folded = (
        spark.read.schema(schema).parquet(*paths)
        .groupBy(*keys).agg(F.sum("crimes").cast("bigint").alias("crimes"))
        .where(F.col("crimes") != 0)
        .select(*schema.names)
    )
    publish_batch(folded, f"{table_dir}/_base", upto)
    return upto


def compact_current(spark: SparkSession, table_dir: str) -> int | None:
    """Fold the log of versions into a base of current incidents, as ``compact_counts`` does for counts."""
    base, _, changes = _count_log(spark, table_dir)
    if not changes:
        return None
    log = spark.read.schema(INCIDENT_SCHEMA).parquet(*([base] if base else []), *changes)
    publish_batch(current_incidents(log), f"{table_dir}/_base", _batch_of(changes[-1]))
    return _batch_of(changes[-1])


@dataclass
class CurrentSink:
    """foreachBatch handler maintaining the current table and the homicide counts.

    The current table is a log: each batch appends the latest versions that
    arrived in it, and a reader takes the latest per incident.  No committed
    file is ever replaced, so a stop at any moment loses nothing, and a batch
    writes what arrived, not the table.  ``compact_current`` folds the log.

    Count tables are logs of per-batch signed changes, computed from the state
    before the batch and written before the batch joins the current table; a
    retried batch skips what is already committed.  Reading a count table sums
    its log (see ``read_counts``).
    """

    current_dir: str
    monthly_dir: str | None = None
    zone_hour_dir: str | None = None
    zones: DataFrame | None = None
    category: str = HOMICIDE
    since: str = "2010-01-01"
    tz: str = DEFAULT_TZ
    _index: ZoneIndex | None = field(default=None, init=False, repr=False)

    def read_monthly(self, spark: SparkSession) -> DataFrame:
        """The monthly history as of the last committed batch."""
        return read_counts(spark, self.monthly_dir, MONTHLY_SCHEMA, MONTHLY_KEYS)

    def read_zone_hours(self, spark: SparkSession) -> DataFrame:
        """The zone-hour counts as of the last committed batch."""
        return read_counts(spark, self.zone_hour_dir, ZONE_HOUR_SCHEMA, ZONE_HOUR_KEYS)

    def zone_index(self) -> ZoneIndex:
        """The zones' grid index, measured once for the whole stream (zones are fixed)."""
        if self._index is None:
            self._index = build_zone_index(self.zones)
        return self._index

    def _versions(self, spark: SparkSession) -> DataFrame:
        base, _, changes = _count_log(spark, self.current_dir)
        paths = ([base] if base else []) + changes
        return spark.read.schema(INCIDENT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], INCIDENT_SCHEMA)

    def read_current(self, spark: SparkSession) -> DataFrame:
        """The latest version of every incident as of the last committed batch."""
        return current_incidents(self._versions(spark))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, self.current_dir, batch_id):
            return
        arriving = current_incidents(batch.select(*INCIDENT_COLUMNS))
        if self.monthly_dir is not None or self.zone_hour_dir is not None:
            # The counts read the batch's own latest versions again; they can
            # always be recomputed from the batch's source files.
            arriving.persist()
        old_rows = current_incidents(self._versions(spark).join(arriving.select("unique_key"), "unique_key", "left_semi"))
        changed = _changes(old_rows, arriving)
        if self.monthly_dir is not None and not batch_committed(spark, self.monthly_dir, batch_id):
            delta = _delta(_monthly_keys(changed, self.category, self.tz), MONTHLY_KEYS)
            publish_batch(delta.select(*MONTHLY_SCHEMA.names), self.monthly_dir, batch_id)
        if self.zone_hour_dir is not None and not batch_committed(spark, self.zone_hour_dir, batch_id):
            delta = _delta(_zone_hour_keys(changed, self.zone_index(), self.category, self.since, self.tz), ZONE_HOUR_KEYS)
            publish_batch(delta.select(*ZONE_HOUR_SCHEMA.names), self.zone_hour_dir, batch_id)
        publish_batch(arriving, self.current_dir, batch_id)
        arriving.unpersist()


def _current_sink(root: str, zones: DataFrame | None, monthly: bool,
                  zone_hours: bool) -> CurrentSink:
    return CurrentSink(
        current_dir=f"{root}/streamed_incidents",
        monthly_dir=f"{root}/monthly_counts" if monthly else None,
        zone_hour_dir=f"{root}/zone_hour_counts" if zone_hours else None,
        zones=zones,
    )


def stream_current(spark: SparkSession, source_path: str, root: str, zones: DataFrame | None = None,
                   monthly: bool = False, zone_hours: bool = False, batch_size: int | None = None) -> CurrentSink:
    """Run the current-table stream (and the chosen count tables) over all available files, see ``incident_stream`` for ``batch_size``."""
    sink = _current_sink(root, zones, monthly, zone_hours)
    process_available(incident_stream(spark, source_path, batch_size=batch_size), sink, f"{root}/_checkpoint_current")
    return sink


def start_current_stream(spark: SparkSession, source_path: str, root: str, zones: DataFrame | None = None,
                         monthly: bool = True, zone_hours: bool = False, trigger_seconds: int = 60,
                         files_per_batch: int = 1) -> tuple:
    """Start the current-table stream as a long-running query.

    Returns ``(query, sink)``: the ``StreamingQuery`` (stop it with
    ``query.stop()``) and the sink, whose tables are read with
    ``sink.read_current`` and ``sink.read_monthly``.  Progress lives in
    ``<root>/_checkpoint_current``, so a restarted query continues where the
    stopped one left off.
    """
    sink = _current_sink(root, zones, monthly, zone_hours)
    query = (
        incident_stream(spark, source_path, files_per_batch).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint_current")
        .trigger(processingTime=f"{int(trigger_seconds)} seconds")
        .start()
    )
    return query, sink


def run_stream_current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = stream_current(spark, table_path(data_dir, "incidents"), serving_root(spark, "stream_current", data_dir), batch_size=BACKLOG_BATCH)
    return sink.read_current(spark).select(*INCIDENT_COLUMNS)


def run_stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = stream_current(spark, table_path(data_dir, "incidents"), serving_root(spark, "stream_monthly", data_dir), monthly=True, batch_size=BACKLOG_BATCH)
    return sink.read_monthly(spark).select("crimes", "available_months", "year")


def run_stream_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = stream_current(spark, table_path(data_dir, "incidents"), serving_root(spark, "stream_zone_hours", data_dir),
                          zones=read_zones(spark, data_dir), zone_hours=True, batch_size=BACKLOG_BATCH)
    counts = sink.read_zone_hours(spark)
    return counts.select(
        "crimes",
        "geo_id",
        weekday_name("local_date").alias("dow"),
        month_name("local_date").alias("month"),
        iso_date("local_date").alias("dates"),
        hour_text("local_hour").alias("hours"),
    )
