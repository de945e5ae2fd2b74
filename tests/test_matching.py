"""Similar names, nearest places and ranked search on hand-made rows."""

from __future__ import annotations

import math
import random

from fourfold.operators import distances, names, search


def edits(a: str, b: str) -> int:
    """The edit distance, row by row."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_share_a_shorter_form_if_two_edits_apart():
    draw = random.Random(3)
    for n in (0, 1, 3, 12, 197, 199, 201, 203, 400):
        for _ in range(4):
            a = b = "".join(draw.choices("abcd ", k=n))
            for _ in range(2):
                i = draw.randint(0, len(b))
                b = draw.choice([b[:i] + b[i + 1:], b[:i] + "e" + b[i:], b[:i] + "e" + b[i + 1:]])
            assert edits(a, b) <= 2 and names.shorter_forms(a) & names.shorter_forms(b)


def test_similar_names(spark):
    # Made-up agencies.
    rows = [("TX", "Austin Police", 1.0), ("TX", "AUSTIN-POLICE", 2.0), ("TX", "Austin Polices", 4.0), ("TX", "Austin Pol", 8.0),
            ("CA", "Austin Police", 16.0), ("TX", "Austin Police", 32.0), (None, "Austin Police", 1.0), ("TX", None, 1.0)]
    t = spark.createDataFrame(rows, "state string, agency_name string, acquisition_value double")
    assert sorted(map(tuple, names.similar_agency_names(t).collect())) == [
        ("TX", "AUSTIN-POLICE", "Austin Police", 0, 2.0, 33.0), ("TX", "AUSTIN-POLICE", "Austin Polices", 1, 2.0, 4.0),
        ("TX", "Austin Police", "Austin Polices", 1, 33.0, 4.0)]


def test_nearest_places_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(distances, "CUBE_PLACES", 12)
    draw = random.Random(7)
    # Made-up places: a dense town, many rows at one point, both sides of the date line, a pole and lonely islands.
    places = ([(draw.gauss(40, 0.01), draw.gauss(-80, 0.01)) for _ in range(150)] + [(10.0, 10.0)] * 30
              + [(0.5, 179.9), (0.5, -179.9), (0.4, 180.0), (0.4, -180.0), (90.0, 0.0), (89.9, 120.0), (-60.0, 30.0), (-45.5, 170.2)])
    rows = [(i * 7 % 1000, *p) for i, p in enumerate(places)]

    def km(a, b):
        (x, y), (u, v) = [[math.radians(q) for q in p[1:]] for p in (a, b)]
        s = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(s)))

    got = {}
    for r in distances.nearest_places(spark.createDataFrame(rows, "id long, lat double, lon double"), 5).collect():
        got.setdefault(r.id, []).append((r.rank, r.neighbour_id, r.distance_km))
    assert len(got) == len(rows)
    for a in rows:
        want = sorted((km(a, b), b[0]) for b in rows if b is not a)[:5]
        found = sorted(got[a[0]])
        assert [rank for rank, *_ in found] == [1, 2, 3, 4, 5]
        assert all(abs(d - w) < 1e-6 for (*_, d), (w, _) in zip(found, want))
        if want[-1][0] == 0:
            assert [n for _, n, _ in found] == [n for _, n in want]


def test_only_the_nearest_of_each_list_are_sorted(spark, capsys):
    # Made-up places so few that they are searched at once, which leaves the search in the plan.
    places = spark.createDataFrame([(i, 0.0, 40.0 * i) for i in range(4)], "id long, lat double, lon double")
    found = distances.nearest_places(places, 3)
    assert found.count() == 12
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("Window") < plan.index("Generate explode(slice(")


def test_search_marks_words_and_ranks_records(spark):
    # Made-up records.
    texts = [(3, "Pain. Chest pain!", "a"), (3, "Pain. Chest pain!", "a"), (1, "No complaints of paint.", "b"), (2, "chest X-ray", "b"), (4, None, "a")]
    r = spark.createDataFrame(texts, "serial_no long, transcription string, medical_specialty string")
    found = search.fulltext_search(r, ["CHEST pain pain", "?", "absent"]).orderBy("rank").collect()
    assert [(x.search, x["rank"], x.serial_no) for x in found] == [("CHEST pain pain", 1, 3), ("CHEST pain pain", 2, 2)]
    assert found[0].highlighted == "<mark>Pain</mark>. <mark>Chest</mark> <mark>pain</mark>!"
    # Three records of 3, 4 and 3 words; both have "chest", one has "pain" twice.
    spread = 0.3 + 0.9 * 3 / (10 / 3)
    chest, pain = math.log(1 + 1.5 / 2.5), math.log(1 + 2.5 / 1.5)
    assert found[0].score == round(chest * 2.2 / (1 + spread) + pain * 4.4 / (2 + spread), 6)
    only_b = search.fulltext_search(r, ["pain chest"], specialties=["b"]).collect()
    assert [x.serial_no for x in only_b] == [2] and only_b[0].score == found[1].score
