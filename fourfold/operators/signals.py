"""Per-class summaries and per-beat transforms of heartbeat signals.

Per-position statistics explode each beat into (position, sample) rows that Spark
aggregates map-side, so memory per task is bounded by the number of classes times
positions. No operator assumes a signal length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions import arrays
from fourfold.operators.sampling import exact_split, sample_per_group, seeded_position

CLASS_KEYS = ("dataset", "split", "label")


def class_distribution(beats: DataFrame) -> DataFrame:
    """Beats per (dataset, split, label) with the class name."""
    return beats.groupBy(*CLASS_KEYS).agg(F.first("class_name").alias("class_name"),
                                          F.count(F.lit(1)).alias("n")).select(*CLASS_KEYS, "class_name", "n")


def position_stats(beats: DataFrame, keys=CLASS_KEYS) -> DataFrame:
    """Count, mean and population deviation of the samples at each position per group."""
    rows = beats.select(*keys, F.posexplode("signal").alias("pos", "x"))
    return rows.groupBy(*keys, "pos").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
                                          F.stddev_pop("x").alias("std"))


def class_waveform_stats(beats: DataFrame) -> DataFrame:
    """Mean waveform and the mean +/- one population deviation band per class and position."""
    s = position_stats(beats)
    return s.select(*CLASS_KEYS, F.col("pos").cast("int"), F.col("n").cast("long"), "mean", "std",
                    (F.col("mean") - F.col("std")).alias("lower"), (F.col("mean") + F.col("std")).alias("upper"))


def beat_features(beats: DataFrame, level: float = 0.5) -> DataFrame:
    """Per beat: its peak, energy and number of crossings of ``level``."""
    return beats.select("*", F.array_max("signal").alias("peak"), arrays.energy(F.col("signal")).alias("energy"),
                        arrays.level_crossings(F.col("signal"), level).alias("crossings"))


def class_signal_features(beats: DataFrame, level: float = 0.5) -> DataFrame:
    """Per class: beats and the mean peak, energy and level crossings."""
    f = beat_features(beats, level)
    return f.groupBy(*CLASS_KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("peak").alias("mean_peak"),
                                      F.avg("energy").alias("mean_energy"),
                                      F.avg(F.col("crossings").cast("double")).alias("mean_crossings"))


def class_correlation(beats: DataFrame) -> DataFrame:
    """Pearson correlation between the mean waveforms of every ordered pair of labels per dataset.

    Both splits count. Pairs meet on (dataset, position), so the join holds one row per
    label pair and position. A constant waveform gives null.
    """
    means = position_stats(beats, ("dataset", "label")).select("dataset", "label", "pos", "mean")
    a = means.select("dataset", F.col("label").alias("label_a"), "pos", F.col("mean").alias("a"))
    b = means.select("dataset", F.col("label").alias("label_b"), "pos", F.col("mean").alias("b"))
    pairs = a.join(b, ["dataset", "pos"])
    return pairs.groupBy("dataset", "label_a", "label_b").agg(
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"))


def smooth_signals(beats: DataFrame, window: int = 5) -> DataFrame:
    """Centred, zero-padded moving average of every beat."""
    return beats.select("beat_id", arrays.moving_average(F.col("signal"), window).alias("smoothed"))


def _normalized(df: DataFrame, col: str, out: str) -> DataFrame:
    """Bind each beat's minimum and maximum once, then scale inside one lambda."""
    bound = df.withColumn("_lo", F.array_min(col)).withColumn("_hi", F.array_max(col))
    return bound.withColumn(out, arrays.min_max_scale(F.col(col), F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def normalize_signals(beats: DataFrame) -> DataFrame:
    """Min-max scaling of every beat to [0, 1]; near-flat beats unchanged."""
    return _normalized(beats.select("beat_id", "signal"), "signal", "normalized").select("beat_id", "normalized")


def prepare_beats(beats: DataFrame, head: int = 15, tail: int = 5, window: int = 3) -> DataFrame:
    """Trim ``head`` and ``tail`` samples, min-max scale, then smooth with a short window."""
    trimmed = beats.select("beat_id", arrays.trim_edges(F.col("signal"), head, tail).alias("_t"))
    scaled = _normalized(trimmed, "_t", "_n")
    prepared = F.when(F.size("_t") == 0, F.col("_t")).otherwise(arrays.moving_average(F.col("_n"), window))
    return scaled.select("beat_id", prepared.alias("prepared"))


def sample_per_class(beats: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded draw of ``min(n, size)`` beats per class, numbered by ``sample_idx``."""
    s = sample_per_group(beats, list(CLASS_KEYS), "beat_id", n, seed, purpose="class-sample")
    return s.select(*CLASS_KEYS, "sample_idx", "beat_id", "signal")


def union_labelled(normal: DataFrame, abnormal: DataFrame, label: str = "label") -> DataFrame:
    """Both beat tables as one, with ``label`` overwritten by 0 for ``normal`` and 1 for ``abnormal``."""
    return (normal.withColumn(label, F.lit(0)).unionByName(abnormal.withColumn(label, F.lit(1))))


def resplit_ptbdb(beats: DataFrame, fraction: float = 0.8, seed: int = 42,
                  columns: Sequence[str] = ("beat_id", "label", "class_name")) -> DataFrame:
    """The two-class set split by a seeded draw with exactly ``floor(fraction * n)`` train beats.

    ``columns`` are those to return beside ``split``; ``beat_id`` must be among them.
    """
    ptb = beats.where(F.col("dataset") == "ptbdb").select(*columns)
    return exact_split(ptb, "beat_id", fraction, seed, purpose="ptbdb-split").select(*columns, "split")


def trimmed_sample(beats: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``n`` beats per class, each with its source file and a seeded position ``_order``
    for shuffling within the file written for its kind."""
    s = sample_per_group(beats, list(CLASS_KEYS), "beat_id", n, seed, purpose="trimmed")
    return s.withColumn("_order", seeded_position(seed, "trimmed-order", F.col("beat_id"))).select(
        "dataset", "split", "beat_id", "label", "signal", "source_file", "_order")


def pca_embedding(beats: DataFrame, k: int = 2) -> DataFrame:
    """Centred principal-component scores of the beats of each dataset, with explained-variance ratios.

    Per dataset, the beats of the most common length (the larger on a tie) are the
    vectors. The covariance is accumulated across executors by MLlib and only the
    width-by-width matrix and its ``k`` axes reach the driver. Each axis is signed so
    that its largest absolute coefficient is positive. Datasets with at most 2 vectors
    give no rows.
    """
    spark = beats.sparkSession
    sized = beats.select("dataset", "beat_id", "class_name", "signal", F.size("signal").alias("_len"))
    lengths = sized.groupBy("dataset", "_len").agg(F.count(F.lit(1)).alias("_c"))
    best = Window.partitionBy("dataset").orderBy(F.col("_c").desc(), F.col("_len").desc())
    modal = lengths.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("dataset", "_len", "_c")
    plan = modal.where(F.col("_c") > 2).where(F.col("_len") > 0).collect()
    out = None
    chosen = spark.createDataFrame([(r["dataset"], r["_len"]) for r in plan], "dataset string, _len int")
    vectors_all = sized.join(F.broadcast(chosen), ["dataset", "_len"], "left_semi")
    # One job for every dataset's mean vector: datasets times signal width values.
    means = {}
    for r in (vectors_all.select("dataset", F.posexplode("signal").alias("pos", "x"))
              .groupBy("dataset", "pos").agg(F.avg("x").alias("m")).collect()):
        means.setdefault(r["dataset"], {})[r["pos"]] = r["m"]
    for row in plan:
        vectors = vectors_all.where(F.col("dataset") == row["dataset"])
        width = int(row["_len"])
        mean_arr = [means[row["dataset"]][i] for i in range(width)]
        centred = vectors.withColumn("_c", F.transform("signal", lambda x, i: x - F.element_at(
            F.array(*[F.lit(float(v)) for v in mean_arr]), i + 1)))
        model = PCA(k=min(k, width), inputCol="_v", outputCol="_p").fit(
            centred.select(array_to_vector("_c").alias("_v")))
        axes = model.pc.toArray()
        ratios = [float(v) for v in model.explainedVariance.toArray()]
        cols = []
        for j in range(axes.shape[1]):
            axis = axes[:, j]
            if axis[int(abs(axis).argmax())] < 0:
                axis = -axis
            coeffs = F.array(*[F.lit(float(v)) for v in axis])
            score = F.aggregate(F.zip_with("_c", coeffs, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
            cols.append(score.alias(f"pc{j + 1}"))
        scored = centred.select("dataset", "beat_id", "class_name", *cols,
                                F.array(*[F.lit(v) for v in ratios]).alias("explained_variance"))
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        schema = "dataset string, beat_id long, class_name string, pc1 double, pc2 double, explained_variance array<double>"
        return spark.createDataFrame([], schema)
    return out
