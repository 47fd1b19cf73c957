"""Density-based clusters of points in the plane, exact at any size and crowding.

Points are laid on a grid whose cells are so small that all points of a cell are neighbours. A cell
with enough points therefore has only core points, and only the few points of thin cells have to be
compared with the points around them. Clusters are joined cells: two cells belong together if any
of their core points are neighbours, which is found out by halving both cells again and again where
they could still touch, never by comparing all their points.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelens.operators.components import component_roots
from homelens.session import ensure_checkpoint_dir

# Side of a cell as a share of the radius: below 1 / sqrt(2), so a cell's diagonal is shorter than the radius.
CELL_SHARE = 0.7
# How many cells away a neighbour can lie along each axis.
REACH = 2


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _around(cell: str, forward: bool = False) -> Column:
    """The cells that can hold neighbours of a point in ``cell``; with ``forward`` each pair of cells only once."""
    steps = [(i, j) for i in range(-REACH, REACH + 1) for j in range(-REACH, REACH + 1) if not forward or (i, j) > (0, 0)]
    return F.array(*(F.struct((F.col(f"{cell}.i") + i).alias("i"), (F.col(f"{cell}.j") + j).alias("j")) for i, j in steps))


def _near_thin(thin: DataFrame, places: DataFrame, radius: float) -> DataFrame:
    """Every place of ``thin`` (columns ``px``, ``py``, ``cell``) with the places near it and their ``distance``.

    A place meets the few points of the thin cells around it, so the work grows with the places
    however crowded a cell is.
    """
    spread = thin.select("px", "py", F.explode(_around("cell")).alias("cell"))
    distance = _length(F.col("x") - F.col("px"), F.col("y") - F.col("py"))
    return places.join(spread, on="cell").withColumn("distance", distance).where(F.col("distance") <= radius)


def _boxes(points: DataFrame) -> DataFrame:
    """The outermost points of every node on its four sides."""
    xy, yx = F.struct("x", "y"), F.struct("y", "x")
    return points.groupBy("node").agg(F.min(xy).alias("left"), F.max(xy).alias("right"), F.min(yx).alias("low"), F.max(yx).alias("high"))


def _compared(pairs: DataFrame, boxes: DataFrame, radius: float) -> DataFrame:
    """Pairs of nodes ``a``, ``b`` that may hold neighbours; ``linked`` where some are known.

    The distance of two outermost points shows a link, the gap between the boxes rules one out.
    Rounding keeps the order of distances, so neither answer can be wrong.
    """
    sides = ("left", "right", "low", "high")
    for end in ("a", "b"):
        pairs = pairs.join(boxes.select(F.col("node").alias(end), F.struct(*sides).alias(f"box_{end}")), on=end)
    a, b = F.col("box_a"), F.col("box_b")
    closest = F.least(*(_length(a[s]["x"] - b[t]["x"], a[s]["y"] - b[t]["y"]) for s in sides for t in sides))
    gap = _length(F.greatest(F.lit(0.0), a["left"]["x"] - b["right"]["x"], b["left"]["x"] - a["right"]["x"]),
                  F.greatest(F.lit(0.0), a["low"]["y"] - b["high"]["y"], b["low"]["y"] - a["high"]["y"]))
    return pairs.where(gap <= radius).select("a", "b", (closest <= radius).alias("linked"))


def _cell_of(node: str) -> Column:
    return F.struct(F.col(f"{node}.i").alias("i"), F.col(f"{node}.j").alias("j"))


def linked_cells(core: DataFrame, radius: float) -> DataFrame:
    """Pairs of cells ``a``, ``b`` of which some core points are neighbours.

    ``core`` has ``cell``, ``x`` and ``y``. Undecided pairs of nodes are quartered at the middle of
    their boxes until they are linked, too far apart, or single points. A pair of cells is settled
    by its first link. What is left after each step is stored in the shared checkpoint folder.
    """
    points = core.select(F.struct("cell.i", "cell.j", F.lit("").alias("path")).alias("node"), "x", "y").checkpoint()
    boxes = _boxes(points)
    nodes = boxes.select("node", _cell_of("node").alias("cell"))
    ahead = nodes.select(F.col("node").alias("a"), F.explode(_around("cell", forward=True)).alias("cell"))
    pairs = _compared(ahead.join(nodes, on="cell").select("a", F.col("node").alias("b")), boxes, radius).checkpoint()
    found = []
    while True:
        links = pairs.where("linked").select(_cell_of("a").alias("a"), _cell_of("b").alias("b")).distinct()
        found.append(links)
        settled = links.select(F.col("a").alias("cell_a"), F.col("b").alias("cell_b"))
        same = (_cell_of("a") == F.col("cell_a")) & (_cell_of("b") == F.col("cell_b"))
        pairs = pairs.where(~F.col("linked")).join(settled, same, "left_anti").select("a", "b")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, found)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        x, y = F.col("x"), F.col("y")
        right = (x - F.col("left.x")) > (F.col("right.x") - x)  # parts the outermost points however close they are
        upper = (y - F.col("low.y")) > (F.col("high.y") - y)
        quarter = F.concat("node.path", right.cast("int").cast("string"), upper.cast("int").cast("string"))
        points = (points.join(boxes.join(wanted, on="node", how="left_semi"), on="node")
                  .select(F.col("node").alias("parent"), F.struct("node.i", "node.j", quarter.alias("path")).alias("node"), "x", "y")
                  .checkpoint())
        boxes = _boxes(points)
        parts = points.select("parent", "node").distinct()
        for end in ("a", "b"):
            pairs = (pairs.withColumnRenamed(end, "parent").join(parts, on="parent")
                     .drop("parent").withColumnRenamed("node", end))
        pairs = _compared(pairs, boxes, radius).checkpoint()
        points = points.drop("parent")


def density_clusters(df: DataFrame, x: str, y: str, label: str, radius: float, least: int) -> DataFrame:
    """``df`` with ``is_core`` and ``cluster``: areas where points lie close together.

    Points at most ``radius`` apart are neighbours, and each is its own. A core point has at least
    ``least`` neighbours. Core points linked by a chain of neighbours share a cluster, named by the
    smallest ``label`` among its core points. Another point with a core neighbour joins the nearest
    one's cluster (on a tie, the smaller name). The rest are noise, with a null ``cluster``, and so
    are points without both coordinates. Repeated rows count each; without rows there is no cluster.
    """
    ensure_checkpoint_dir(df.sparkSession)
    side = radius * CELL_SHARE
    at = {"x": F.col(x).cast("double"), "y": F.col(y).cast("double")}
    known = reduce(and_, (c.isNotNull() & ~F.isnan(c) for c in at.values()))
    rows = df.select(F.struct("*").alias("row"), *(F.when(known, c + 0.0).alias(name) for name, c in at.items())).checkpoint()
    places = (rows.where(F.col("x").isNotNull()).groupBy("x", "y").agg(F.count("*").alias("n"), F.min(f"row.{label}").alias("label"))
              .withColumn("cell", F.struct(F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"))))
    held = places.groupBy("cell").agg((F.sum("n") < least).alias("thin"))
    places = places.join(held, on="cell").checkpoint()

    thin = places.where("thin").select(F.col("x").alias("px"), F.col("y").alias("py"), "cell")
    crowd = _near_thin(thin, places, radius).groupBy("px", "py").agg((F.sum("n") >= least).alias("crowded"))
    crowd = crowd.select(F.col("px").alias("x"), F.col("py").alias("y"), "crowded")
    judged = (places.join(crowd, on=["x", "y"], how="left")
              .select("x", "y", "cell", "label", F.coalesce("crowded", ~F.col("thin")).alias("is_core")).checkpoint())
    core = judged.where("is_core")

    roots = component_roots(linked_cells(core, radius)).select(F.col("node").alias("cell"), "root")
    cells = core.groupBy("cell").agg(F.min("label").alias("label")).join(roots, on="cell", how="left")
    cells = cells.withColumn("root", F.coalesce("root", "cell"))
    names = cells.groupBy("root").agg(F.min("label").alias("cluster"))
    core = core.join(cells.join(names, on="root").select("cell", "cluster"), on="cell").select("x", "y", "cell", "cluster").checkpoint()

    others = judged.where(~F.col("is_core")).select(F.col("x").alias("px"), F.col("y").alias("py"), "cell")
    joined = _near_thin(others, core, radius).groupBy("px", "py").agg(F.min(F.struct("distance", "cluster"))["cluster"].alias("cluster"))
    clustered = core.select("x", "y", F.lit(True).alias("is_core"), "cluster").unionByName(
        joined.select(F.col("px").alias("x"), F.col("py").alias("y"), F.lit(False).alias("is_core"), "cluster"))
    return rows.join(clustered, on=["x", "y"], how="left").select("row.*", F.coalesce("is_core", F.lit(False)).alias("is_core"), "cluster")
