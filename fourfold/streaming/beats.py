"""Landmarks of fixed-length beats of live recordings, emitted once per beat.

Samples are grouped by ``(strip_id, beat_no)``; each group's state buffers at most one
beat of samples. Repeated positions are ignored. When all ``beat_length`` positions
have arrived, the beat's landmarks are emitted and the state keeps only a done marker
until the event-time timeout, so replayed samples cannot emit the beat again. A beat
with gaps whose recording went on after it, and a first beat that never completes (a
recording shorter than one beat), are emitted when they time out, if they have at
least 10 samples. The file sink and the checkpoint make the
output exactly-once across restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fourfold.operators.landmarks import LANDMARKS, landmarks_of
from fourfold.operators.strips import MIN_BEAT_SAMPLES, POINT_COLUMNS
from fourfold.streaming.common import event_time, read_parquet_stream

# Ship this module's code with the stateful function, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "strip_id long, beat_no long, landmark string, position long, amplitude double"
STATE_SCHEMA = "done boolean, positions array<long>, vals array<double>, last_ms long, later boolean"
#: One in so many samples tells the beat before that its recording went on.
NOTICE_EVERY = 10


def _emit(strip_id: int, beat_no: int, positions: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    order = np.argsort(positions, kind="stable")
    positions, values = positions[order], values[order]
    found = landmarks_of([values]).iloc[0]
    rows = []
    for m in LANDMARKS:
        i = found[f"{m.lower()}_idx"]
        if not pd.isna(i):
            rows.append((strip_id, beat_no, m, int(positions[int(i)]), found[f"{m.lower()}_amp"]))
    return pd.DataFrame(rows, columns=list(POINT_COLUMNS))


def _beat_state(beat_length: int, delay_ms: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        strip_id, beat_no = int(key[0]), int(key[1])
        if state.hasTimedOut:
            done, positions, vals, _, later = state.get
            state.remove()
            # As in the batch form, gaps don't matter in a beat that was recorded to its end.
            ended = later or bool(positions) and max(positions) + 1 >= (beat_no + 1) * beat_length
            if not done and (beat_no == 0 or ended) and positions is not None and len(positions) >= MIN_BEAT_SAMPLES:
                yield _emit(strip_id, beat_no, np.asarray(positions, dtype=np.int64),
                            np.asarray([np.nan if v is None else v for v in vals], dtype=np.float64))
            return
        if state.exists:
            done, positions, vals, last_ms, later = state.get
        else:
            done, positions, vals, last_ms, later = False, [], [], 0, False
        seen = dict(zip(positions or [], vals or []))
        for pdf in batches:
            last_ms = max(last_ms, int(pdf["_ms"].max()))
            later = later or bool(pdf["_notice"].any())
            pdf = pdf[~pdf["_notice"]]
            if done:
                continue
            for p, v in zip(pdf["pos"].tolist(), pdf["value"].tolist()):
                if p not in seen:
                    seen[int(p)] = None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
        # Samples may be older than the watermark when their file comes late; a timeout can't be.
        timeout = max(last_ms + delay_ms, state.getCurrentWatermarkMs() + 1)
        if not done and len(seen) >= beat_length:
            pos = np.fromiter(seen.keys(), dtype=np.int64)
            val = np.asarray([np.nan if v is None else v for v in seen.values()], dtype=np.float64)
            state.update((True, [], [], last_ms, later))
            state.setTimeoutTimestamp(timeout)
            yield _emit(strip_id, beat_no, pos, val)
            return
        state.update((done, [] if done else list(seen.keys()), [] if done else list(seen.values()), last_ms, later))
        state.setTimeoutTimestamp(timeout)
    return step


def beat_landmark_stream(samples: DataFrame, beat_length: int = 200, delay_ms: int = 3_600_000) -> DataFrame:
    """The landmark stream: one row per landmark of each beat once the beat is complete."""
    ts_type = dict(samples.dtypes)["ts"]
    rows = (samples.withColumn("_et", event_time("ts", ts_type))
            .withWatermark("_et", f"{delay_ms} milliseconds")
            .withColumn("beat_no", F.floor(F.col("pos") / beat_length).cast("long"))
            .withColumn("_ms", F.unix_millis("_et")))
    # Some samples also go to the beat before, as a notice that it isn't the recording's last.
    notice = (F.col("beat_no") > 0) & (F.col("pos") % NOTICE_EVERY == 0)
    to = F.when(notice, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (rows.withColumn("_back", F.explode(to)).withColumn("beat_no", F.col("beat_no") - F.col("_back"))
            .withColumn("_notice", F.col("_back") == 1).drop("_back"))
    return (rows.groupBy("strip_id", "beat_no")
            .applyInPandasWithState(_beat_state(beat_length, delay_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def run_beat_landmarks(spark: SparkSession, folder: str, sink: str, checkpoint: str, glob: str = "*.parquet",
                       beat_length: int = 200, max_files_per_trigger: int | None = None, delay_ms: int = 3_600_000) -> DataFrame:
    """Process every available sample file, appending landmarks to the Parquet ``sink``.

    Beats wait up to ``delay_ms`` of the recordings' time for missing samples.
    """
    samples = read_parquet_stream(spark, folder, glob, max_files_per_trigger)
    q = (beat_landmark_stream(samples, beat_length, delay_ms).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink)
