"""Views over clean transcription records: search, specialty statistics and keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fourfold.functions.text import strip
from fourfold.operators.common import isin_or_all, keep_top_groups, top_k, where_all
from fourfold.operators.stats import box_stats

PAGE_COLUMNS = ("serial_no", "medical_specialty", "sample_name", "description", "transcription_length")

# Separators between the parts of a specialty name: slash, hyphen or Unicode white space.
_SPECIALTY_SEPARATORS = r"(?U)[/\-\s]+"


def search_transcriptions(r: DataFrame, specialties: Sequence[str] | None = None,
                          pattern: str | None = None) -> DataFrame:
    """Rows with a listed specialty whose keywords match ``pattern`` somewhere, ignoring case.

    The pattern is a Java regular expression, used as given. Empty arguments do not filter.
    """
    match = None
    if pattern:
        match = F.col("keywords").rlike("(?iu)" + pattern)
    return where_all(r, isin_or_all(F.col("medical_specialty"), specialties), match)


def specialty_stop_terms(r: DataFrame) -> DataFrame:
    """Lower-cased specialty names and their parts longer than 3 characters."""
    names = r.where(F.col("medical_specialty").isNotNull()).select(
        F.lower("medical_specialty").alias("name")).distinct()
    parts = F.filter(F.split("name", _SPECIALTY_SEPARATORS), lambda part: F.char_length(part) > 3)
    return names.select(F.explode(F.concat(F.array("name"), parts)).alias("term")).distinct()


def extract_keywords(r: DataFrame, stop_terms: DataFrame | None = None, min_len: int = 3,
                     max_len: int = 40, keep: Sequence[str] = ("serial_no",)) -> DataFrame:
    """Keyword occurrences per record, skipping the first entry and the specialty terms.

    Entries are split on every comma, stripped and lower-cased; lengths outside
    ``[min_len, max_len]`` are dropped. Repeats are kept. Returns the ``keep`` columns of
    the record, ``pos`` and ``term``. The stop terms, a few for each specialty, are one
    array that every task tests against, so common terms are never shuffled.
    """
    if stop_terms is None:
        stop_terms = specialty_stop_terms(r)
    stops = stop_terms.agg(F.collect_set("term")).scalar()
    entries = r.select(*keep, F.posexplode(F.split("keywords", ",")).alias("pos", "entry"))
    terms = entries.where(F.col("pos") > 0).select(
        *keep, F.col("pos").cast("int"), F.lower(strip("entry")).alias("term"))
    return terms.where(F.char_length("term").between(min_len, max_len) & ~F.array_contains(stops, F.col("term")))


def top_keywords(keywords: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most frequent terms by occurrences; ties go to the earliest first occurrence."""
    counts = keywords.groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("serial_no", "pos")).alias("_first"))
    return top_k(counts, k, [F.col("occurrences").desc(), F.col("_first").asc(), F.col("term").asc()]).select(
        F.col("rank").cast("int"), "term", F.col("occurrences").cast("long"))


def keyword_network(keywords: DataFrame) -> DataFrame:
    """Pairs of terms that records have in common, with the number of records of both and of each.

    A record's copies and a term's repeats within it count once. Pairs are made within a
    record only, so their number follows the lengths of the keyword lists.
    """
    records = keywords.groupBy("serial_no").agg(F.array_sort(F.collect_set("term")).alias("_terms"))
    firsts = records.select("_terms", F.posexplode("_terms").alias("_i", "term_a"))
    pairs = firsts.select("term_a", F.explode(F.slice("_terms", F.col("_i") + 2, F.size("_terms"))).alias("term_b"))
    pairs = pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("records"))
    totals = records.select(F.explode("_terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(totals.select(F.col("term").alias("term_a"), F.col("n").alias("records_a")), "term_a")
            .join(totals.select(F.col("term").alias("term_b"), F.col("n").alias("records_b")), "term_b")
            .select("term_a", "term_b", "records", "records_a", "records_b"))


def specialty_similarity(keywords: DataFrame) -> DataFrame:
    """Cosine similarity of every two specialties by the number of their records that have each term.

    ``keywords`` has ``medical_specialty``, ``serial_no`` and ``term``. Terms are counted per
    specialty first; what meets after that is one row for each specialty and term.
    """
    weights = (keywords.where(F.col("medical_specialty").isNotNull()).groupBy("medical_specialty", "term")
               .agg(F.count_distinct("serial_no").cast("double").alias("w")))
    norms = weights.groupBy("medical_specialty").agg(F.sum(F.col("w") * F.col("w")).alias("norm"))
    every = norms.agg(F.collect_list(F.struct("medical_specialty", "norm"))).scalar()
    grid = norms.select(F.col("medical_specialty").alias("specialty_a"), F.col("norm").alias("_a"), F.explode(every).alias("_b"))
    grid = grid.where(F.col("specialty_a") < F.col("_b.medical_specialty")).select(
        "specialty_a", F.col("_b.medical_specialty").alias("specialty_b"), "_a", F.col("_b.norm").alias("_b"))
    holders = weights.groupBy("term").agg(F.array_sort(F.collect_list(F.struct("medical_specialty", "w"))).alias("_held"))
    firsts = holders.select("_held", F.posexplode("_held").alias("_i", "_x"))
    shared = firsts.select("_x", F.explode(F.slice("_held", F.col("_i") + 2, F.size("_held"))).alias("_y"))
    shared = shared.groupBy(F.col("_x.medical_specialty").alias("specialty_a"), F.col("_y.medical_specialty").alias("specialty_b")).agg(
        F.count(F.lit(1)).alias("shared_terms"), F.sum(F.col("_x.w") * F.col("_y.w")).alias("_dot"))
    cosine = F.least(F.lit(1.0), F.coalesce(F.col("_dot"), F.lit(0.0)) / (F.sqrt("_a") * F.sqrt("_b")))
    return grid.join(shared, ["specialty_a", "specialty_b"], "left").select(
        "specialty_a", "specialty_b", F.coalesce("shared_terms", F.lit(0)).cast("long").alias("shared_terms"),
        cosine.alias("similarity"))


def approx_length_quantiles(r: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of transcription length per specialty (rank error at most ``1 / accuracy``).

    The sketches are merged map-side, so memory per specialty is fixed.
    """
    q = F.percentile_approx("transcription_length", [0.25, 0.5, 0.75], accuracy)
    return (r.where(F.col("medical_specialty").isNotNull()).groupBy("medical_specialty").agg(q.alias("_q"))
            .select("medical_specialty", *[F.col("_q")[i].cast("int").alias(n)
                                           for i, n in enumerate(["q1", "median", "q3"])]))


def lookup_transcription(r: DataFrame, serial_nos: Sequence[int]) -> DataFrame:
    """The transcription of each listed serial number present in the table."""
    return (r.where(F.col("serial_no").isin(list(serial_nos))).groupBy("serial_no")
            .agg(F.any_value("transcription").alias("transcription")))


def specialty_stats(r: DataFrame) -> DataFrame:
    """Rows and mean transcription length per specialty."""
    return (r.where(F.col("medical_specialty").isNotNull()).groupBy("medical_specialty")
            .agg(F.count(F.lit(1)).alias("volume"), F.avg("transcription_length").alias("avg_complexity")))


def length_box_stats(r: DataFrame, k: int = 15, method: str = "linear") -> DataFrame:
    """Box-plot statistics of transcription length for the ``k`` specialties with most rows."""
    kept = keep_top_groups(r, "medical_specialty", k, F.count(F.lit(1)))
    return box_stats(kept.select("medical_specialty", "transcription_length"), ["medical_specialty"],
                     "transcription_length", method)


def specialty_pareto(r: DataFrame, k: int = 20) -> DataFrame:
    """Specialties by volume with the running percentage of all rows; the first ``k``."""
    stats = specialty_stats(r)
    order = [F.col("volume").desc(), F.col("medical_specialty").asc()]
    # One row per specialty: the unpartitioned windows see a small table.
    running = F.sum("volume").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("volume").over(Window.partitionBy())
    ranked = stats.select("medical_specialty", "volume",
                          F.row_number().over(Window.orderBy(*order)).alias("rank"),
                          (F.lit(100.0) * running / total).alias("cum_pct"))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "medical_specialty", F.col("volume").cast("long"), "cum_pct")


def demand_quadrants(stats: DataFrame) -> DataFrame:
    """Each specialty's quadrant by volume and mean length against their medians (``>=``)."""
    # One row per specialty: the unpartitioned windows see a small table.
    every = Window.partitionBy()
    med = stats.select("medical_specialty", F.col("volume").cast("long").alias("volume"), "avg_complexity",
                       F.median(F.col("volume").cast("double")).over(every).alias("median_volume"),
                       F.median("avg_complexity").over(every).alias("median_complexity"))
    high_v = F.col("volume") >= F.col("median_volume")
    high_c = F.col("avg_complexity") >= F.col("median_complexity")
    quadrant = (F.when(high_v & high_c, F.lit("High Volume + Complex")).when(high_v, F.lit("High Volume"))
                .when(high_c, F.lit("Complex Cases")).otherwise(F.lit("Low Priority")))
    return med.select("medical_specialty", "volume", "avg_complexity", "median_volume", "median_complexity",
                      quadrant.alias("quadrant"))


def resource_index(stats: DataFrame, k: int = 20) -> DataFrame:
    """Specialties by ``100 * (0.5 * volume / max + 0.5 * length / max)``; null when a maximum is 0."""
    every = Window.partitionBy()
    max_v = F.max("volume").over(every).cast("double")
    max_c = F.max("avg_complexity").over(every)
    score = F.lit(100.0) * (F.lit(0.5) * F.try_divide(F.col("volume").cast("double"), max_v)
                            + F.lit(0.5) * F.try_divide(F.col("avg_complexity"), max_c))
    # One row per specialty: the unpartitioned window sees a small table.
    scored = stats.withColumn("score", F.when((max_v != 0) & (max_c != 0), score))
    return top_k(scored, k, [F.col("score").desc_nulls_last(), F.col("medical_specialty").asc()]).select(
        F.col("rank").cast("int"), "medical_specialty", F.col("volume").cast("long"), "avg_complexity", "score")


def records_page(r: DataFrame, predicate: Column | None = None, sort: Sequence[tuple[str, str]] = (),
                 page: int = 0, size: int = 10) -> DataFrame:
    """One page of records after the caller's predicate and sort.

    Rows are ordered by ``sort`` (column, ``asc``/``desc``), then serial number, then the
    other columns, nulls first; ``row_pos`` is the 0-based position. Spark keeps only
    ``(page + 1) * size`` candidate rows per partition.
    """
    rows = r.select(*PAGE_COLUMNS)
    if predicate is not None:
        rows = rows.where(predicate)
    order = []
    used = set()
    for name, direction in sort:
        c = F.col(name)
        order.append(c.desc_nulls_first() if str(direction).lower().startswith("d") else c.asc_nulls_first())
        used.add(name)
    for name in PAGE_COLUMNS:
        if name not in used:
            order.append(F.col(name).asc_nulls_first())
    start = page * size
    chosen = rows.orderBy(*order).offset(start).limit(size) if start else rows.orderBy(*order).limit(size)
    # At most ``size`` rows: numbering them needs no shuffle of the table.
    return chosen.select((F.lit(start) + F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias("row_pos"),
                         *PAGE_COLUMNS)
