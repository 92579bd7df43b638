"""How many points lie near each way, or near any way of a group, without a row for every such pair.

Points and pieces of ways meet in grid cells, as in the radius join.  A point is in one
cell only, so the cell alone tells which ways it counts for, and only counts leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.geo import METRES_PER_DEGREE, finite_coordinates, lat_lon_cell, piece_cells, way_pieces

_CELL = ["cell_lat", "cell_lon"]
_ENDS = ["lat1", "lon1", "lat2", "lon2"]
# Points of one cell are held together up to so many (as a power of two).
_HELD_BITS = 14
# Distances that are measured at once.
_AT_ONCE = 1 << 15


def _near(lat: np.ndarray, lon: np.ndarray, ends: list[np.ndarray], radius_m: float) -> np.ndarray:
    """Whether each piece (row) is within the radius of each point (column), measured as ``point_segment_distance`` does."""
    lat1, lon1, lat2, lon2 = (e[:, None] for e in ends)
    east = METRES_PER_DEGREE * np.cos(np.radians(lat))
    ax, ay = (lon1 - lon) * east, (lat1 - lat) * METRES_PER_DEGREE
    dx, dy = (lon2 - lon1) * east, (lat2 - lat1) * METRES_PER_DEGREE
    length2 = dx * dx + dy * dy
    along = -(ax * dx + ay * dy) / np.where(length2 > 0, length2, 1.0)
    np.clip(along, 0.0, 1.0, out=along)
    ax += along * dx
    ay += along * dy
    return ax * ax + ay * ay <= radius_m * radius_m


def _lists(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All lists of a column end to end, and where each begins and the last one ends."""
    column = batch.column(name)
    bounds = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), bounds


def near_counts(points: DataFrame, ways: DataFrame, radius_m: float, group: str = "way_id") -> DataFrame:
    """(group, points, flagged): for each ``group`` of ways, the points within the radius of any of them.

    ``points`` has latitude, longitude and flag; each of its rows counts once for a group.
    ``ways`` has nodes, way_id and ``group``, a bigint.  Groups without a point are absent.
    """
    cell_deg = radius_m / METRES_PER_DEGREE
    pieces = way_pieces(ways, cell_deg, () if group == "way_id" else (group,))
    pieces = piece_cells(pieces, radius_m, cell_deg).groupBy(*_CELL).agg(F.array_sort(F.collect_set(F.struct(group, *_ENDS))).alias("p"))
    pieces = pieces.select(*_CELL, F.col(f"p.{group}").alias("of"), *[F.col(f"p.{c}").alias(c) for c in _ENDS])

    cell_lat, cell_lon = lat_lon_cell(F.col("latitude"), F.col("longitude"), cell_deg)
    held = points.where(finite_coordinates("latitude", "longitude")).select(
        "latitude", "longitude", F.coalesce("flag", F.lit(False)).cast("double").alias("flag"), cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")
    )
    # Neighbours in this order share a cell, so that only a crowded one is held in several parts.
    held = held.repartition(*_CELL).sortWithinPartitions(*_CELL)
    held = held.withColumn("part", F.shiftright(F.monotonically_increasing_id(), _HELD_BITS))
    point = F.collect_list(F.struct("latitude", "longitude", "flag")).alias("c")
    held = held.groupBy(*_CELL, "part").agg(point).select(*_CELL, "c.latitude", "c.longitude", "c.flag")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (lat, p), (lon, _), (flag, _) = (_lists(batch, c) for c in ("latitude", "longitude", "flag"))
            of, w = _lists(batch, "of")
            ends = [_lists(batch, c)[0] for c in _ENDS]
            found = []
            for p0, p1, w0, w1 in zip(p[:-1].tolist(), p[1:].tolist(), w[:-1].tolist(), w[1:].tolist()):
                own, here = of[w0:w1], [e[w0:w1] for e in ends]
                firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                counts, step = np.zeros((len(firsts), 2)), max(1, _AT_ONCE // len(own))
                for at in range(p0, p1, step):
                    to = min(at + step, p1)
                    near = _near(lat[at:to], lon[at:to], here, radius_m)
                    if len(firsts) < len(own):
                        near = np.logical_or.reduceat(near, firsts, axis=0)
                    counts[:, 0] += np.count_nonzero(near, axis=1)
                    if flag[at:to].any():
                        counts[:, 1] += np.count_nonzero(near[:, flag[at:to] > 0], axis=1)
                found.append((own[firsts], counts))
            if found:
                ids, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                counts = np.concatenate([f[1] for f in found])
                sums = [np.bincount(place, counts[:, i], len(ids)).astype(np.int64) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ids, *sums)], [group, "points", "flagged"])

    counted = held.join(pieces, _CELL).drop(*_CELL).mapInArrow(count, f"{group} long, points long, flagged long")
    return counted.where("points > 0").groupBy(group).agg(F.sum("points").alias("points"), F.sum("flagged").alias("flagged"))
