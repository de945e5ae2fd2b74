"""Classes of heartbeats, learned from labelled beats by weighted least squares.

For each class a linear score of the samples is fitted that is 1 for its beats and 0 for all others.
Every class weighs the same however few beats it has, so a rare class isn't lost beside a common one.

The fit needs only the sums of products of samples within each class. Samples are rounded to whole
steps first and the sums kept as whole numbers, so neither the order of the beats nor their
partitions change a score, and only those sums reach the driver, whatever the number of beats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Ship this module's code with its functions, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Steps of a sample between 0 and 1, and the largest sample that counts as more than the largest.
STEPS, LARGEST = 4096, 16
#: How strongly large weights are held back, beside classes that weigh 1 each.
PENALTY = 1e-3
#: Beats whose products are summed up at a time; the sums stay exact as double precision numbers.
BLOCK_BEATS = 4096


@dataclass(frozen=True)
class BeatClasses:
    """For each dataset its labels and, for each of them, the weight of each sample and of a constant."""

    width: int
    labels: dict[str, list[int]]
    weights: dict[str, np.ndarray]


def _samples(signals: list, width: int) -> np.ndarray:
    """Signals as rows of whole steps with a constant behind them: cut or padded with zeros to ``width``, missing samples 0."""
    out = np.zeros((len(signals), width + 1))
    for row, signal in zip(out, signals):
        part = np.array((signal or [])[:width], dtype=np.float64)
        row[:len(part)] = part
    out = np.rint(np.clip(np.nan_to_num(out), -LARGEST, LARGEST) * STEPS)
    out[:, -1] = STEPS
    return out


def fit_classes(train: DataFrame, penalty: float = PENALTY) -> BeatClasses:
    """Learn the classes of each ``dataset`` from the ``signal`` and ``label`` of its beats.

    Signals are compared at the most common length, the longer one on a tie.
    """
    lengths = train.groupBy(F.size("signal").alias("n")).agg(F.count(F.lit(1)).alias("beats"))
    most = lengths.orderBy(F.col("beats").desc(), F.col("n").desc()).first()
    width = max(most.n, 0) if most else 0

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_BEATS):
                block = batch.slice(start, BLOCK_BEATS).to_pydict()
                samples = _samples(block["signal"], width)
                keys = list(zip(block["dataset"], block["label"]))
                for key in sorted(set(keys)):
                    rows = samples[[k == key for k in keys]]
                    sums = (rows.T @ rows).astype(np.int64).ravel()
                    yield pa.RecordBatch.from_pydict({"dataset": pa.array([key[0]]), "label": pa.array([key[1]], pa.int32()),
                                                      "sums": pa.array([sums], pa.list_(pa.int64()))})

    sums = (train.select("dataset", "label", "signal").mapInArrow(products, "dataset string, label int, sums array<bigint>")
            .select("dataset", "label", F.posexplode("sums").alias("at", "sum"))
            .groupBy("dataset", "label", "at").agg(F.sum("sum").alias("sum")))
    # One row for each class and pair of samples.
    found = sums.toArrow().sort_by([("dataset", "ascending"), ("label", "ascending"), ("at", "ascending")])
    size = width + 1
    matrices = found["sum"].to_numpy().reshape(-1, size, size) / STEPS ** 2
    keys = list(zip(found["dataset"].to_pylist()[::size * size], found["label"].to_pylist()[::size * size]))
    labels, weights = {}, {}
    for dataset in sorted({d for d, _ in keys}):
        # The last number of a matrix is that of the beats, its last row their sum.
        means = [m / m[-1, -1] for (d, _), m in zip(keys, matrices) if d == dataset]
        labels[dataset] = [label for d, label in keys if d == dataset]
        weights[dataset] = np.linalg.solve(sum(means) + penalty * np.eye(size), np.array([m[-1] for m in means]).T)
    return BeatClasses(width, labels, weights)


def predict_classes(beats: DataFrame, model: BeatClasses, out: str = "predicted") -> DataFrame:
    """``beats`` with the label of the highest score in ``out``, null for datasets that the model doesn't know."""
    @arrow_udf("int")
    def predicted(dataset: pa.Array, signal: pa.Array) -> pa.Array:
        samples = _samples(signal.to_pylist(), model.width) / STEPS
        labels = np.zeros(len(samples), dtype=np.int32)
        names = np.array(dataset.to_pylist(), dtype=object)
        for name, weights in model.weights.items():
            rows = names == name
            labels[rows] = np.array(model.labels[name])[(samples[rows] @ weights).argmax(axis=1)]
        return pa.array(labels, mask=~np.isin(names, list(model.weights)))

    return beats.withColumn(out, predicted("dataset", "signal"))
