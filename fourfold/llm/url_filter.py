"""Which URLs to crawl or keep: reviewed rules first, then a model of what bad addresses look like.

The model is a logistic regression on hashed character n-grams of host and path, trained from a small
labelled table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.llm.ordinal import BITS, OrdinalModel, fit
from fourfold.llm.words import mix

GRAMS = (3, 4, 5)
#: Labelled URLs that a model is fitted on at most, taken in the order of their hashes.
MOST_LABELLED = 50_000


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for the URLs of ``place``, a host with the start of a path, and for its subdomains."""

    verdict: str
    place: str


def url_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``; both are empty for null and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(F.col(f"`{url}`"), pattern, i), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": part(2)})


def url_features(host: str, path: str) -> np.ndarray:
    """The distinct n-grams of host and path as feature numbers; those of the host are told from those of the path."""
    out = []
    for salt, part in ((1, host), (2, path)):
        data = np.frombuffer(f"^{part}$".encode(), np.uint8).astype(np.uint64)
        for n in GRAMS:
            if len(data) >= n:
                gram = np.full(len(data) - n + 1, 16 * salt + n, np.uint64)
                for k in range(n):
                    gram = gram * np.uint64(257) + data[k:k + len(gram)]
                out.append(mix(gram))
    return np.unique(np.concatenate([*out, np.zeros(1, np.uint64)]) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_urls(labelled: DataFrame, url: str = "url", good: str = "good") -> OrdinalModel:
    """A model from URLs labelled ``good`` or not; rows without a label are left out."""
    rows = (url_parts(labelled, url).where(F.col(good).isNotNull()).select("host", "path", F.col(good).cast("boolean").cast("int").alias("good"))
            .orderBy(F.xxhash64("host", "path"), "host", "path", "good").limit(MOST_LABELLED).collect())
    # Few addresses share an n-gram in a small table: all n-grams get a weight.
    return fit([url_features(r.host, r.path) for r in rows], np.array([r.good for r in rows], np.int64), least_apart=0)


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], model: OrdinalModel, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decided (or null), ``p_good`` and ``verdict``.

    Of the rules that fit, the longest decides; without one the model does: block below an even chance.
    Columns with these names are replaced. Nothing is shuffled.
    """
    @arrow_udf("double")
    def chance(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            yield pa.array([float(model.tails(url_features(h, p))[-1]) for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.float64())

    rows = url_parts(urls, url)
    fitting = []
    for r in rules:
        host, slash, path = r.place.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        fitting.append(F.when(fits, F.struct(F.lit(len(r.place)).alias("length"), F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    rows = rows.withColumns({"_best": best, "p_good": chance("host", "path")})
    verdict = F.coalesce("_best.verdict", F.when(F.col("p_good") < 0.5, "block").otherwise("allow"))
    return rows.withColumns({"rule": F.col("_best.rule"), "verdict": verdict}).drop("_best")
