"""The densest squares against a search of every square, and on rows at the edges of tiles."""

from random import Random

import duckdb
import pyarrow as pa
import pytest

from freqtab.operators.hot_spots import TILE, densest_squares
from freqtab.plans import insight

COLUMNS = "kind string, x bigint, y bigint"


EVERY_SQUARE = """
WITH cells AS (
  SELECT kind, CAST(floor(x / $cell) AS BIGINT) AS x, CAST(floor(y / $cell) AS BIGINT) AS y, count(*) AS n
  FROM placed WHERE kind IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), own AS (
  SELECT kind, side, x - i AS x, y - j AS y, sum(n) AS n
  FROM cells, range(1, $max_side + 1) s(side), range($max_side) a(i), range($max_side) b(j)
  WHERE i < side AND j < side GROUP BY ALL
), counted AS (
  SELECT *, sum(n) OVER (PARTITION BY side, x, y) AS n_all FROM own
), expected AS (
  SELECT c.*, total, total * n_all / (SELECT sum(n) FROM cells) AS e
  FROM counted c JOIN (SELECT kind, sum(n) AS total FROM cells GROUP BY kind) USING (kind)
), scored AS (
  SELECT *, n * ln(n / e) + CASE WHEN n < total THEN (total - n) * ln((total - n) / (total - e)) ELSE 0 END AS score
  FROM expected WHERE n > e
)
SELECT kind, x * $cell, y * $cell, side * $cell, n, n_all, e, score FROM scored
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY round(score, 9) DESC, side, x, y) = 1
"""


def every_square(rows, cell, max_side):
    """The best square of each kind, found by counting all squares that hold a row."""
    placed = pa.table(dict(zip(("kind", "x", "y"), map(list, zip(*rows)))))
    con = duckdb.connect()
    con.register("placed", placed)
    found = con.execute(EVERY_SQUARE, {"cell": cell, "max_side": max_side}).fetchall()
    return {r[0]: (*r[1:6], pytest.approx(r[6]), pytest.approx(r[7])) for r in found}


def squares(df, **options):
    return {r[0]: tuple(r)[1:] for r in densest_squares(df, "kind", "x", "y", **options).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_best_squares_match_a_search_of_all(spark, seed):
    random = Random(seed)
    edge = 10 * TILE
    rows = [(kind, int(random.gauss(middle, 60)), int(random.gauss(-middle, 40)))
            for kind, middle, n in (("a", 0, 80), ("b", edge, 60), ("c", edge - 50, 5), ("d", 300, 1)) for _ in range(n)]
    rows += [("a", edge, -edge)] * 9 + [(None, 1, 1), ("a", None, 1), ("e", 5, None)]
    assert squares(spark.createDataFrame(rows, COLUMNS), cell=10, max_side=5) == every_square(rows, 10, 5)


def test_edges_ties_and_kinds_without_a_square(spark):
    # Two squares of two cells hold both rows of "a" and no other; the upper edge of a cell belongs to the next one.
    rows = [("a", 0, 0), ("a", 1999, 999), ("b", 2000, 999), ("b", -1, -1)]
    got = squares(spark.createDataFrame(rows, COLUMNS))
    assert got == every_square(rows, 1000, 20)
    assert got["a"][:3] == (0, -1000, 2000)
    assert squares(spark.createDataFrame([("a", 5, 5), ("a", 9000, 5)], COLUMNS)) == {}
    assert squares(spark.createDataFrame([], COLUMNS)) == {}


def test_incident_hot_spots_match_a_search_of_all(spark, data_root):
    incidents = insight.curated(insight.current_incidents(spark, f"{data_root}/odd"))
    rows = [tuple(r) for r in incidents.select("primary_type", "x_coordinate", "y_coordinate").collect()]
    got = {r[0]: tuple(r)[1:] for r in insight.hot_spots_by_type(spark, f"{data_root}/odd").collect()}
    assert got and got == every_square(rows, 1000, 20)
