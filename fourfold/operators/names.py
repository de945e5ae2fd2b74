"""Agency names that are almost the same, found without comparing every name with every other."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.operators.common import exact_sum

# Ship this module's code with its functions, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edits between the names of one agency.
EDITS = 2
#: Names longer than this are compared by long pieces, as they have too many shorter forms.
LONG_NAME = 200


def compared_form(name: Column) -> Column:
    """A name in lower case with one space for whatever stands between its letters and digits."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def shorter_forms(name: str) -> set[str]:
    """Texts of which two names share at least one if at most ``EDITS`` characters are to insert, delete or replace.

    They are the name without up to that many characters. Of two long names, so few edits leave a piece of a third of
    their length alone.
    """
    out = set()
    if len(name) <= LONG_NAME + EDITS:
        for n in range(EDITS + 1):
            for gone in combinations(range(len(name)), n):
                cuts = [-1, *gone, len(name)]
                out.add("".join(name[a + 1:b] for a, b in zip(cuts, cuts[1:])))
    if len(name) > LONG_NAME - EDITS:
        size = (LONG_NAME - 2 * EDITS) // (EDITS + 1)
        # Marked, so that pieces don't meet whole names.
        out |= {"\n" + name[i:i + size] for i in range(len(name) - size + 1)}
    return out


def similar_agency_names(t: DataFrame) -> DataFrame:
    """Pairs of different agency names of a state that are at most two edits apart, with the value booked under each.

    Names are compared in lower case and without punctuation. Only names that share a shorter form meet, so the work grows
    with the number of names, not with that of their pairs.
    """
    named = t.where(F.col("state").isNotNull() & F.col("agency_name").isNotNull())
    names = (named.groupBy("state", "agency_name").agg(exact_sum("acquisition_value").alias("value"))
             .withColumn("form", compared_form(F.col("agency_name"))))

    @arrow_udf("array<string>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sorted(shorter_forms(name)) for name in batch.to_pylist()], pa.list_(pa.string()))

    forms = names.select("state", "form").distinct()
    met = forms.select("state", "form", F.explode(keys("form")).alias("key")).select("state", "form", F.xxhash64("key").alias("key"))
    pairs = (met.join(met.withColumnRenamed("form", "other"), ["state", "key"]).where("form < other")
             .select("state", "form", "other").distinct()
             .withColumn("distance", F.levenshtein("form", "other", EDITS)).where("distance >= 0"))
    # A form is also like itself, for names that differ in case or punctuation only, and likeness goes both ways.
    alike = (forms.select("state", "form", F.col("form").alias("other"), F.lit(0).alias("distance")).unionByName(pairs)
             .unionByName(pairs.select("state", F.col("other").alias("form"), F.col("form").alias("other"), "distance")))
    a = names.select("state", "form", F.col("agency_name").alias("name_a"), F.col("value").alias("value_a"))
    b = names.select("state", F.col("form").alias("other"), F.col("agency_name").alias("name_b"), F.col("value").alias("value_b"))
    return (a.join(alike, ["state", "form"]).join(b, ["state", "other"]).where("name_a < name_b")
            .select("state", "name_a", "name_b", "distance", "value_a", "value_b"))
