"""Jobs that store tables or write files, each into a new folder under the work root.

Every job returns the rows read back from what it wrote, so a caller sees exactly what
the next reader will see.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourfold.operators import bases as base_ops
from fourfold.operators import records as record_ops
from fourfold.operators import signals
from fourfold.operators import transfers as transfer_ops
from fourfold.plans import state_jobs, tables
from fourfold.sources import csv_files, files, ingest
from fourfold.sources.raw import RAW_SCHEMAS, read_or_empty, read_table
from fourfold.sources.workspace import checkpointed, new_folder

# Line counts of the four published beat files, used when no manifest is given.
PUBLISHED_BEAT_FILES = (
    ("mitbih_train.csv", 87554),
    ("mitbih_test.csv", 21892),
    ("ptbdb_normal.csv", 4046),
    ("ptbdb_abnormal.csv", 10506),
)


def ingest_transfers(spark: SparkSession, folder: str, out: str | None = None, lookups: str | None = None,
                     cluster: bool = True) -> DataFrame:
    """Clean the raw transfers and store them as Parquet partitioned by year.

    ``lookups`` is the folder of the lookup tables, by default that of the raw tables.

    By default, the raw lines are range-partitioned on the year digits of their ship-date text and a
    row hash before cleaning: the partitioner samples only raw text, the cleaning runs
    once and in parallel, and each task then writes few year folders even when one year
    holds a large share of the lines. With ``cluster=False`` no line is shuffled and each task writes to the folders
    of all its years; that suits raw tables in files that many tasks read.
    """
    raw = read_table(spark, folder, "transfers")
    if cluster:
        year_text = F.substring(F.regexp_replace(F.col("ship_date"), r"^\s+", ""), 1, 4)
        raw = raw.repartitionByRange(year_text, F.xxhash64(*raw.columns))
    clean = ingest.clean_transfers(raw, read_table(spark, lookups or folder, "nsn_prefixes"))
    with nullcontext() if cluster else files.folders_side_by_side(spark):
        return files.materialize_parquet(clean, out or new_folder(spark, "transfers"), partition_by=["year"], cluster=False)


def ingest_bases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw installations and store them as Parquet."""
    return files.materialize_parquet(tables.bases(spark, folder), out or new_folder(spark, "bases"))


def ingest_transcriptions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the raw transcription records and store them as Parquet."""
    return files.materialize_parquet(tables.records(spark, folder), out or new_folder(spark, "transcriptions"))


def ingest_heartbeats(spark: SparkSession, folder: str, out: str | None = None, lookups: str | None = None) -> DataFrame:
    """Label the raw beats, store them as Parquet and the unlabelled rows in a quarantine table."""
    beats, quarantined = ingest.label_beats(read_table(spark, folder, "heartbeats"),
                                            read_table(spark, lookups or folder, "beat_classes"))
    base = out or new_folder(spark, "heartbeats")
    quarantined.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return files.materialize_parquet(beats, f"{base}/beats", partition_by=["dataset"]).select(*ingest.BEAT_COLUMNS)


#: For each dataset the name of its raw table and the reader of its original files.
SOURCES = {
    "equipment": ("transfers", csv_files.read_transfers_csv),
    "bases": ("bases", csv_files.read_bases_csv),
    "healthcare": ("transcriptions", csv_files.read_records_csv),
    "ecg": ("heartbeats", files.read_beat_files),
}


def load_source_files(spark: SparkSession, paths: dict[str, str], lookups: str, out: str | None = None,
                      on_missing: str = "raise") -> DataFrame:
    """Load the four datasets from files in their original layouts and report how many records were loaded and rejected.

    ``paths`` names the files or folders of ``equipment``, ``bases``, ``healthcare`` and ``ecg``; ``lookups`` is the folder
    of the lookup tables. Every record is stored as it was read in ``out``/raw, then the clean tables beside it in
    ``out``/clean. Missing files are an error, or give an empty table with ``on_missing="empty"``. Rejected are
    installations without a usable point, and beats without a label, which stay in quarantine.
    """
    base = out or new_folder(spark, "source-files")
    raw, clean = f"{base}/raw", f"{base}/clean"
    for dataset, (table, read) in SOURCES.items():
        read_or_empty(spark, lambda: read(spark, paths[dataset]), on_missing, RAW_SCHEMAS[table]).write.parquet(f"{raw}/{table}.parquet")
    loaded = {
        "equipment": ingest_transfers(spark, raw, f"{clean}/transfers", lookups, cluster=False),
        "bases": ingest_bases(spark, raw, f"{clean}/bases"),
        "healthcare": ingest_transcriptions(spark, raw, f"{clean}/transcriptions"),
        "ecg": ingest_heartbeats(spark, raw, f"{clean}/heartbeats", lookups),
    }
    # Both tables are stored, so their rows are counted from the files' footers.
    counts = [(dataset, read_table(spark, raw, table).count(), loaded[dataset].count()) for dataset, (table, _) in SOURCES.items()]
    return spark.createDataFrame([(d, n, kept, n - kept) for d, n, kept in counts],
                                 "dataset string, source_rows long, loaded_rows long, rejected_rows long")


def export_filtered_transfers(spark: SparkSession, folder: str, states=None, year_range=None, categories=None,
                              out: str | None = None) -> DataFrame:
    """Export the filtered clean transfers as comma files with a header."""
    rows = transfer_ops.filter_transfers(tables.transfers(spark, folder), states, year_range, categories)
    return files.export_csv(rows, out or new_folder(spark, "transfers-export"))


def export_filtered_bases(spark: SparkSession, folder: str, components=None, statuses=None, states=None,
                          joints=None, out: str | None = None) -> DataFrame:
    """Export the filtered clean installations as comma files with a header."""
    rows = base_ops.filter_bases(tables.bases(spark, folder), components, statuses, states, joints)
    return files.export_csv(rows, out or new_folder(spark, "bases-export"))


def export_filtered_records(spark: SparkSession, folder: str, specialties=None, pattern=None,
                            out: str | None = None) -> DataFrame:
    """Export the searched transcription records as comma files with a header."""
    rows = record_ops.search_transcriptions(tables.records(spark, folder), specialties, pattern)
    # Texts are long, so files of fewer rows are large enough.
    return files.export_csv(rows, out or new_folder(spark, "records-export"), rows_per_file=20_000)


def export_state_profile(spark: SparkSession, folder: str, regions=None, min_bases: int = 0,
                         out: str | None = None) -> DataFrame:
    """Export the selected state-profile rows as comma files with a header."""
    rows = state_jobs.filter_state_profile(spark, folder, regions, min_bases)
    return files.export_csv(rows, out or new_folder(spark, "state-profile-export"))


def trimmed_beat_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42,
                        out: str | None = None) -> DataFrame:
    """Write a balanced, shuffled beat file per dataset and split in the headerless wide layout."""
    chosen = signals.trimmed_sample(tables.beats(spark, folder), n, seed)
    path = out or new_folder(spark, "trimmed-beats")
    files.write_beat_files(chosen, path)
    return chosen.select("dataset", "split", "beat_id", "label", "signal")


def beat_file_audit(spark: SparkSession, folder: str, manifest: DataFrame | None = None) -> DataFrame:
    """Check every manifest file against the number of beat rows read from it."""
    if manifest is None:
        manifest = spark.createDataFrame(list(PUBLISHED_BEAT_FILES), "file_name string, expected long")
    return files.audit_row_counts(read_table(spark, folder, "heartbeats"), manifest)


def _collect_positions(stats: DataFrame, keys, value: str) -> DataFrame:
    ordered = stats.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", value))).alias("_v"))
    return ordered.select(*keys, F.transform("_v", lambda p: p[value]).alias(value))


def signal_summary(spark: SparkSession, folder: str, samples_per_class: int = 50, seed: int = 42,
                   out: str | None = None) -> DataFrame:
    """Precompute the per-class signal summary, store it as JSON and reload it.

    Per (dataset, split, label): count, mean and deviation waveforms, up to
    ``samples_per_class`` sample beats and the mean features. Beside it, the class
    correlations and the projection of all beats are stored as JSON too.
    Every class row is bounded by the signal width and the sample size.
    """
    # Every part of the summary is another pass over the beats: read them from one stored copy.
    beats = tables.beats(spark, folder)
    # The files of the two-class set hold one class each, so its split is drawn anew: both parts get both classes.
    drawn = signals.resplit_ptbdb(beats).select("beat_id", F.col("split").alias("_drawn"))
    beats = beats.join(drawn, "beat_id", "left").withColumn("split", F.coalesce("_drawn", "split")).drop("_drawn")
    beats = checkpointed(beats)
    keys = ["dataset", "split", "label"]
    dist = signals.class_distribution(beats)
    stats = signals.position_stats(beats)
    waves = _collect_positions(stats.withColumnRenamed("mean", "mean_waveform"), keys, "mean_waveform").join(
        _collect_positions(stats.withColumnRenamed("std", "std_waveform"), keys, "std_waveform"), keys)
    sample = signals.sample_per_class(beats, samples_per_class, seed)
    samples = sample.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("sample_idx", "signal"))).alias("_s"))
    samples = samples.select(*keys, F.transform("_s", lambda s: s["signal"]).alias("samples"))
    feats = signals.class_signal_features(beats).select(
        *keys, F.col("mean_peak").alias("peak_amplitude"), F.col("mean_energy").alias("energy"),
        F.col("mean_crossings").alias("zero_crossings"))
    classes = (dist.join(waves, keys, "left").join(samples, keys, "left").join(feats, keys, "left")
               .select(*keys, "class_name", "n", "mean_waveform", "std_waveform", "samples",
                       "peak_amplitude", "energy", "zero_crossings"))
    base = out or new_folder(spark, "signal-summary")
    classes.write.mode("errorifexists").json(f"{base}/classes")
    signals.class_correlation(beats).write.mode("errorifexists").json(f"{base}/correlation")
    signals.pca_embedding(beats).write.mode("errorifexists").json(f"{base}/embedding")
    return spark.read.schema(classes.schema).json(f"{base}/classes")
