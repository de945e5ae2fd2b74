"""Boundary rings of installations from hand-made shapes."""

from __future__ import annotations

from fourfold.operators.bases import installation_boundaries


def test_rings_of_every_shape(spark):
    # Shapes made up for the test, some of them broken on purpose.
    shapes = [
        (1, '{"coordinates": [[[1, 2], [3.5, 4], [1, 2]], [[9, 8], [7, 6]]], "type": "Polygon"}'),
        (1, '{"coordinates": [[[1, 2], [3.5, 4], [1, 2]], [[9, 8], [7, 6]]], "type": "Polygon"}'),
        (2, ' { "type" : "MultiPolygon", "coordinates":[[[[0,1],[2,3]]],[[[4,5,6]],[[-1.25,1e1]]]]}'),
        (3, None), (4, ""), (5, "no shape"), (6, '{"type": "Point", "coordinates": [1, 2]}'),
        (7, '{"type": "Polygon", "coordinates": [[[1, 2], [3]]]}'), (8, '{"type": "Polygon", "coordinates": [[[1, "x"]]]}'),
        (9, '{"type": "Polygon", "coordinates": [[[1, 2], [3, 4]'), (10, '{"type": "MultiPolygon", "coordinates": [[[1, 2], [3, 4]]]}'),
        (11, '{"type": "Polygon"}'), (12, '{"type": "Polygon", "coordinates": [[[1, null]]]}'),
        (13, "{'type': 'Polygon', 'coordinates': [[[1, 2]]]}"), (14, '{"type": "Polygon", "coordinates": [[[1, 2]]]} behind'),
        (15, '{"type": "Polygon", "coordinates": [[[1, 2]]]}, {}')]
    b = spark.createDataFrame([(i, "site", "Army Active", s) for i, s in shapes],
                              "objectid_1 long, site_name string, component string, geo_shape string")
    found = {(r.objectid_1, r.polygon_no, r.ring_no): (r.lons, r.lats) for r in installation_boundaries(b).collect()}
    assert found == {
        (1, 0, 0): ([1.0, 3.5, 1.0], [2.0, 4.0, 2.0]), (1, 0, 1): ([9.0, 7.0], [8.0, 6.0]),
        (2, 0, 0): ([0.0, 2.0], [1.0, 3.0]), (2, 1, 0): ([4.0], [5.0]), (2, 1, 1): ([-1.25], [10.0])}
    assert installation_boundaries(b).count() == 5
