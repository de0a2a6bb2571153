"""Distance expressions for ``array<double>`` vector columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.literals import array_literal

Centroids = Mapping[int, Sequence[float]]


def coordinates(vector_col: str, dimensions: int) -> dict[str, Column]:
    """Expand a vector into scalar columns ``x0``, ``x1``, ..., using zeros for a null vector.

    Arithmetic on non-nullable columns generates far less code than array lookups do.
    """
    return {
        f"x{axis}": F.expr(f"coalesce({vector_col}[{axis}], 0D)")
        for axis in range(dimensions)
    }


def nearest_centroid(vector_col: str, centroids: Centroids) -> tuple[Column, Column]:
    """Return the nearest centroid's id and distance, breaking ties by smallest id. Requires :func:`coordinates`.

    Both are null if the vector is null or there are no centroids. Both reference each distance twice, so Spark
    compiles each distance into its own method. Inlining them would produce a method too large for the JIT compiler.
    """
    cluster_ids = sorted(centroids)
    distances_sql = ", ".join(
        " + ".join(
            f"pow(x{axis} - {float(value)!r}D, 2)"
            for axis, value in enumerate(centroids[cluster_id])
        )
        for cluster_id in cluster_ids
    )
    sq_dists, min_sq_dist = (
        F.expr(f"{func}({distances_sql or 'NULL'}, double(NULL))")
        for func in ("array", "least")
    )
    index = F.array_position(sq_dists, min_sq_dist).cast("int") - F.when(
        F.col(vector_col).isNotNull(), 1
    )
    return F.get(array_literal(cluster_ids, "bigint"), index), F.sqrt(
        F.get(sq_dists, index)
    )


def squared_distance_to_box(dimensions: int) -> Column:
    """Return the squared distance from :func:`coordinates` to the bounding box ``low0``, ... to ``high0``, ..."""
    gaps = (
        f"greatest(low{axis} - x{axis}, x{axis} - high{axis}, 0D)"
        for axis in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))
