"""Cleaning of the four raw tables into typed tables.

Each cleaner is a narrow, per-row plan (no shuffle) apart from broadcast joins with
small lookups, so it runs at scan speed and lets later filters and projections reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourfold.functions.text import clean_text, number_of_stripped, rstrip_commas, timestamp_of_stripped, to_number
from fourfold.operators.common import lookup
from fourfold.sources.raw import require_columns

TRANSFER_REQUIRED = ("state", "agency_name", "nsn", "item_name", "quantity", "acquisition_value",
                     "demil_code", "ship_date", "station_type")
TRANSFER_COLUMNS = ("state", "agency_name", "nsn", "item_name", "quantity", "ui", "acquisition_value",
                    "demil_code", "demil_ic", "ship_date", "year", "category", "station_type")

BASE_REQUIRED = ("geo_point", "component", "site_name", "joint_base", "state_terr", "oper_stat",
                 "area", "perimeter")
BASE_COLUMNS = ("objectid_1", "objectid", "component", "site_name", "joint_base", "state_terr", "country",
                "oper_stat", "lat", "lon", "area", "perimeter", "shape_leng", "shape_area", "geo_shape")

RECORD_REQUIRED = ("medical_specialty", "cleaned_transcription", "keywords")
RECORD_COLUMNS = ("serial_no", "description", "medical_specialty", "sample_name", "transcription",
                  "keywords", "cleaned_transcription", "transcription_length")

BEAT_COLUMNS = ("dataset", "split", "source_file", "line_no", "beat_id", "label", "class_name", "signal")


def _passed_text(df: DataFrame, c: str) -> Column:
    """A column passed through, with null tokens as null when it is text."""
    if dict(df.dtypes)[c] == "string":
        return clean_text(c, strip_edges=False).alias(c)
    return F.col(c)


def _with_optional(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    for c, t in cols.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def categorize_nsn(df: DataFrame, nsn_prefixes: DataFrame, nsn: str = "nsn", out: str = "category",
                   default: str = "Other") -> DataFrame:
    """Category of the first two characters of the stock number, unstripped; else ``default``."""
    prefixes = (nsn_prefixes.select(F.col("prefix").alias("_prefix"), F.col("category").alias("_category"))
                .dropDuplicates(["_prefix"]))
    keyed = df.withColumn("_prefix", F.substring(F.col(nsn), 1, 2))
    joined = keyed.join(lookup(prefixes), "_prefix", "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.coalesce(F.col("_category"), F.lit(default)).alias(out))


def clean_transfers(raw: DataFrame, nsn_prefixes: DataFrame, extra_date_formats: tuple[str, ...] = ()) -> DataFrame:
    """Typed transfer lines: one row per input line, repeats kept.

    Null tokens become nulls; the agency is stripped; quantity is a plain number truncated
    toward zero (else 0), value a plain number (else 0.0), DEMIL IC a number or null;
    ship date a valid ISO date or null, with its year; DEMIL code and station type
    default to ``Unknown``; category comes from the stock-number prefix.
    ``extra_date_formats`` adds accepted ship-date patterns beside ISO dates.
    """
    require_columns(raw, TRANSFER_REQUIRED, "transfers")
    present = set(raw.columns)

    def text(c: str, strip_edges: bool = False, default: str | None = None):
        if c not in present:
            return F.lit(default).cast("string")
        return clean_text(c, strip_edges, default)

    # Each text is cleaned and stripped once here; the typed columns below read the
    # stripped text, so no regular expression runs twice per value.
    stripped = raw.select(
        text("state").alias("state"),
        text("agency_name", True).alias("agency_name"),
        text("nsn").alias("nsn"),
        text("item_name").alias("item_name"),
        text("ui").alias("ui"),
        text("quantity", True).alias("_quantity"),
        text("acquisition_value", True).alias("_value"),
        text("demil_code", True, "Unknown").alias("demil_code"),
        text("demil_ic", True).alias("_demil_ic"),
        text("ship_date", True).alias("_ship_date"),
        text("station_type", True, "Unknown").alias("station_type"),
    )
    typed = stripped.select(
        "state", "agency_name", "nsn", "item_name",
        F.coalesce(number_of_stripped(F.col("_quantity")).try_cast("bigint"), F.lit(0).cast("bigint")).alias("quantity"),
        "ui",
        F.coalesce(number_of_stripped(F.col("_value")), F.lit(0.0)).alias("acquisition_value"),
        "demil_code",
        number_of_stripped(F.col("_demil_ic")).alias("demil_ic"),
        timestamp_of_stripped(F.col("_ship_date"), extra_date_formats).alias("ship_date"),
        "station_type",
        F.substring(F.col("nsn"), 1, 2).alias("_prefix"),
    ).withColumn("year", F.year("ship_date"))
    # Distinct prefixes make the lookup provably unique on its key, so Catalyst removes the
    # join (and the stock-number column from the scan) for views that never use category.
    prefixes = (nsn_prefixes.select(F.col("prefix").alias("_prefix"), F.col("category").alias("_category"))
                .dropDuplicates(["_prefix"]))
    joined = typed.join(lookup(prefixes), "_prefix", "left")
    return joined.select(*[F.col(c) for c in TRANSFER_COLUMNS if c != "category"],
                         F.coalesce(F.col("_category"), F.lit("Other")).alias("category")).select(*TRANSFER_COLUMNS)


def clean_bases(raw: DataFrame) -> DataFrame:
    """Typed installations: the point parsed into ``lat`` and ``lon`` (rows without both
    are dropped), text stripped with defaults, measures as numbers or 0.0."""
    require_columns(raw, BASE_REQUIRED, "bases")
    b = _with_optional(raw, {"objectid_1": "bigint", "objectid": "bigint", "country": "string", "geo_shape": "string",
                             "shape_leng": "double", "shape_area": "double"})
    parts = F.split(clean_text("geo_point", strip_edges=False), ",")
    b = b.select(
        F.col("objectid_1").try_cast("bigint").alias("objectid_1"), F.col("objectid").try_cast("bigint").alias("objectid"),
        clean_text("component").alias("component"),
        F.coalesce(clean_text("site_name"), F.lit("Unknown")).alias("site_name"),
        F.coalesce(clean_text("joint_base"), F.lit("Not Joint")).alias("joint_base"),
        F.coalesce(clean_text("state_terr"), F.lit("Unknown")).alias("state_terr"),
        _passed_text(b, "country"),
        F.coalesce(clean_text("oper_stat"), F.lit("Unknown")).alias("oper_stat"),
        to_number(F.get(parts, 0)).alias("lat"),
        to_number(F.get(parts, 1)).alias("lon"),
        F.coalesce(number_of_stripped(clean_text("area")), F.lit(0.0)).alias("area"),
        F.coalesce(number_of_stripped(clean_text("perimeter")), F.lit(0.0)).alias("perimeter"),
        F.col("shape_leng").try_cast("double").alias("shape_leng"),
        F.col("shape_area").try_cast("double").alias("shape_area"),
        _passed_text(b, "geo_shape"),
    )
    return b.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*BASE_COLUMNS)


def clean_records(raw: DataFrame) -> DataFrame:
    """Typed transcription records: specialty stripped, keywords tidied, text length derived."""
    require_columns(raw, RECORD_REQUIRED, "transcriptions")
    r = _with_optional(raw, {"serial_no": "bigint", "description": "string", "sample_name": "string",
                             "transcription": "string"})
    cleaned = clean_text("cleaned_transcription", strip_edges=False)
    return r.select(
        F.col("serial_no").cast("bigint").alias("serial_no"),
        _passed_text(r, "description"),
        clean_text("medical_specialty").alias("medical_specialty"),
        _passed_text(r, "sample_name"),
        _passed_text(r, "transcription"),
        rstrip_commas(clean_text("keywords", default="")).alias("keywords"),
        cleaned.alias("cleaned_transcription"),
        F.coalesce(F.char_length(cleaned), F.lit(0)).cast("int").alias("transcription_length"),
    )


def _split_of(file_name: Column) -> Column:
    lower = F.lower(file_name)
    return (F.when(lower.contains("test") | lower.contains("abnormal"), F.lit("test"))
            .when(lower.contains("train") | lower.contains("normal"), F.lit("train"))
            .otherwise(F.raise_error(F.concat(F.lit("beat file of unknown split: "), file_name))))


def label_beats(raw: DataFrame, beat_classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed beats and the quarantined rows.

    ``dataset`` is the file name up to its first underscore; ``split`` comes from the file
    name; ``ptbdb`` labels come from the file name and ``mitbih`` labels are rounded half to
    even. ``beat_id`` is the file's rank among the distinct file names times 2**32 plus the
    line number, which is unique and identical on every run over the same files. Returns
    ``(beats, quarantined)``; quarantined rows are ``mitbih`` rows without a label.
    """
    require_columns(raw, ("source_file", "line_no", "signal", "label"), "heartbeats")
    src = F.col("source_file")
    dataset = F.substring_index(src, "_", 1)
    lower = F.lower(src)
    label = (F.when(dataset == "ptbdb",
                    F.when(lower.contains("abnormal"), F.lit(1)).when(lower.contains("normal"), F.lit(0)))
             .otherwise(F.bround(F.col("label"), 0).try_cast("int")))
    typed = raw.select(
        dataset.alias("dataset"), _split_of(src).alias("split"), src, F.col("line_no").cast("bigint").alias("line_no"),
        label.alias("label"), F.col("signal").cast("array<double>").alias("signal"))
    quarantined = typed.where(F.col("label").isNull())
    kept = typed.where(F.col("label").isNotNull())
    # The few file names are one array that every task looks into, so signals are never shuffled by file.
    files = raw.agg(F.array_sort(F.collect_set("source_file"))).scalar()
    classes = beat_classes.select("dataset", F.col("label").cast("int").alias("label"), "class_name")
    classes = classes.dropDuplicates(["dataset", "label"])
    beats = (kept.join(lookup(classes), ["dataset", "label"], "left")
             .select("dataset", "split", "source_file", "line_no",
                     (F.shiftleft(F.array_position(files, src) - 1, 32) + F.col("line_no")).alias("beat_id"),
                     "label",
                     F.coalesce(F.col("class_name"), F.concat(F.lit("Class "), F.col("label").cast("string")))
                     .alias("class_name"),
                     "signal"))
    return beats, quarantined
