"""Exact k-nearest-neighbour search within groups, by clusters and the triangle inequality.

Rows holding the same vector are searched once: each distinct vector keeps
only its ``k + 1`` smallest keys, so a vector copied over a third of all rows
costs no more than any other.  The search over distinct vectors:

1. draws about the square root of each group's vectors as centres (at most
   ``MOST_CENTRES`` in all, so they fit in every task) and puts each vector in
   the cluster of its nearest centre; dense regions get more centres;
2. finds the ``k`` nearest in a vector's own cluster.  The ``k``-th, or the
   ``k``-th nearest centre if that is closer, bounds how far the true ``k``
   nearest can be;
3. sends the vector only to clusters that can hold something closer: by the
   triangle inequality nothing in a cluster is nearer than the distance to its
   centre less its radius, nor than half of what its centre is farther away
   than the own one.  Each cluster answers with its ``k`` nearest at most.

Clusters hold about as many vectors as there are clusters, so the work of a
task grows with the square root of a group.  The result is exact, ties broken
by key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import cut

MOST_CENTRES = 20_000
#: Share of a vector's length by which rounding may misjudge a distance.
SLACK = 1e-6
#: Coordinates compared at once, to bound a task's memory.
AT_ONCE = 4_000_000


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def centre_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared = (x ** 2).sum(1)[:, None] + (centres ** 2).sum(1)[None] - 2 * x @ centres.T
    return np.sqrt(np.maximum(squared, 0))


class Clusters:
    """Centres of all groups, and once known the radius of each cluster."""

    def __init__(self, centres: dict[object, np.ndarray], radii: dict[tuple, float] | None = None):
        self.centres, self.radii = centres, radii

    def nearest(self, group: object, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cluster of each row of ``x`` and its distance from the centre; one cluster if the group has no centre."""
        if group not in self.centres:
            return np.zeros(len(x), int), np.full(len(x), np.inf)
        d = centre_distances(x, self.centres[group])
        at = d.argmin(1)
        return at, d[np.arange(len(x)), at]

    def to_visit(self, group: object, x: np.ndarray, own: np.ndarray, reach: np.ndarray, k: int) -> list[np.ndarray]:
        """The other clusters that may hold one of the ``k`` nearest of each row, none of which is beyond ``reach``."""
        if group not in self.centres:
            return [np.empty(0, int)] * len(x)
        d = centre_distances(x, self.centres[group])
        if d.shape[1] > k:
            # A centre is a vector too; one of them may be the row itself.
            reach = np.minimum(reach, np.partition(d, k, axis=1)[:, k])
        radius = np.array([self.radii.get((group, j), -np.inf) for j in range(d.shape[1])])
        least = np.maximum(d - radius, (d - d[np.arange(len(x)), own][:, None]) / 2)
        may = least <= (reach + SLACK * (1 + np.sqrt((x ** 2).sum(1))))[:, None]
        may[np.arange(len(x)), own] = False
        return [np.flatnonzero(row) for row in may]


def by_group(groups: pa.Array) -> list[tuple[object, np.ndarray]]:
    rows: dict[object, list[int]] = {}
    for i, g in enumerate(groups.to_pylist()):
        rows.setdefault(g, []).append(i)
    return [(g, np.array(at)) for g, at in rows.items()]


def closest(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """For every vector asked for, up to ``k`` nearest others of one cluster within its reach, ties by key."""
    held = held.sort_by("_vid")
    x, y = matrix(asked["_x"]), matrix(held["_x"])
    ids, keys, reach = asked["_vid"].to_pylist(), held["_vid"].to_pylist(), asked["_reach"].to_numpy()
    step, near = max(1, AT_ONCE // max(y.size, 1)), []
    for i in range(0, len(x) if len(y) else 0, step):
        part = x[i:i + step]
        d = np.zeros((len(part), len(y)))
        for c in range(y.shape[1]):
            d += (part[:, c, None] - y[None, :, c]) ** 2
        for q, row in enumerate(d, i):
            within = np.flatnonzero(row <= reach[q])
            if len(within) > k + 1:
                within = within[row[within] <= np.partition(row[within], k)[k]]
            best = within[np.argsort(row[within], kind="stable")]
            near.append([{"_d": row[j], "_nv": keys[j]} for j in best[:k + 1].tolist() if keys[j] != ids[q]][:k])
    near += [[]] * (len(x) - len(near))
    key = asked.schema.field("_vid").type
    return pa.table({"_vid": asked["_vid"], "_near": pa.array(near, pa.list_(pa.struct([("_d", pa.float64()), ("_nv", key)])))})


def nearest_vectors(vecs: DataFrame, asked: DataFrame, k: int, seed: int) -> DataFrame:
    """``_near``, the ``k`` nearest (squared distance, id) of each vector asked for; columns ``_vid``, ``_g`` and ``_x``."""
    spark, sizes = vecs.sparkSession, vecs.groupBy("_g").agg(F.count("*").alias("_n"))
    total = vecs.count()
    share = F.least(1 / F.sqrt("_n"), F.lit(MOST_CENTRES / max(total, 1)))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_vid"), F.lit(1 << 40)) < share * (1 << 40)
    centres: dict[object, list] = {}
    for group, x in vecs.join(sizes, "_g").filter(drawn).select("_g", "_x").collect():
        centres.setdefault(group, []).append(x)
    known = spark.sparkContext.broadcast(Clusters({g: np.array(x) for g, x in centres.items()}))

    @F.arrow_udf("struct<_c: int, _far: double>")
    def placed(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        x, at, far = matrix(vectors), np.zeros(len(groups), np.int32), np.zeros(len(groups))
        for g, rows in by_group(groups):
            at[rows], far[rows] = known.value.nearest(g, x[rows])
        return pa.StructArray.from_arrays([pa.array(at), pa.array(far)], ["_c", "_far"])

    points = vecs.join(asked.select("_vid", F.lit(True).alias("_asked")), "_vid", "left").withColumn("_p", placed("_g", "_x"))
    points = cut(points.select("_vid", "_g", "_x", "_asked", "_p._c", "_p._far"))
    radii = {(g, c): far for g, c, far in points.groupBy("_g", "_c").agg(F.max("_far")).collect()}
    sized = spark.sparkContext.broadcast(Clusters(known.value.centres, radii))

    kind = f"_vid {vecs.schema['_vid'].dataType.simpleString()}"
    found = f"{kind}, _near array<struct<_d: double, _nv: {vecs.schema['_vid'].dataType.simpleString()}>>"

    def in_own(rows: pa.Table) -> pa.Table:
        asked = rows.filter(rows["_asked"].is_valid())
        return closest(asked.append_column("_reach", pa.array(np.full(len(asked), np.inf))), rows, k)

    own = cut(points.groupBy("_g", "_c").applyInArrow(in_own, found))

    @F.arrow_udf("array<int>")
    def others(groups: pa.Array, vectors: pa.Array, at: pa.Array, reach: pa.Array) -> pa.Array:
        x, own, far, out = matrix(vectors), at.to_numpy(), reach.to_numpy(zero_copy_only=False), [None] * len(groups)
        for g, rows in by_group(groups):
            for i, clusters in zip(rows, sized.value.to_visit(g, x[rows], own[rows], far[rows], k)):
                out[i] = clusters
        return pa.array(out, pa.list_(pa.int32()))

    last = F.when(F.size("_near") >= k, F.sqrt(F.element_at("_near", k)["_d"])).otherwise(F.lit(float("inf")))
    visits = points.filter("_asked").join(own.select("_vid", last.alias("_r")), "_vid").select(
        "_vid", "_g", "_x", (F.col("_r") * F.col("_r") * (1 + SLACK)).alias("_reach"), F.explode(others("_g", "_x", "_c", "_r")).alias("_c"))
    visits = visits.toDF(*visits.columns)   # columns of its own, so that both sides of the grouping can be told apart
    far = visits.groupBy("_g", "_c").cogroup(points.groupBy("_g", "_c")).applyInArrow(lambda a, b: closest(a, b, k), found)
    return own.unionByName(far.filter(F.size("_near") > 0)).groupBy("_vid").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, k).alias("_near"))


def nearest_neighbours(points: DataFrame, key: str, group: str, vec: str, k: int,
                       queries: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of the same group for every query row (all rows when ``queries`` is None).

    ``points`` holds ``key`` (unique), ``group`` and ``vec`` (array<double>, one
    length).  ``queries`` is a frame of keys of ``points``.  Output: ``key`` and
    ``neighbours``, an array of ``(rank, key, vec, sq_dist)`` structs ordered
    by squared distance then key, excluding the row itself; shorter than ``k``
    only when the group is.  Rows with a null group, or a null, NaN or
    infinite coordinate, have no comparable distance: they are left out of
    the search and get an empty list.
    """
    finite = F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    points = points.filter(F.col(group).isNotNull() & F.col(vec).isNotNull() & finite).select(key, group, vec)
    asked = points.select(key) if queries is None else queries.select(key).distinct()

    # Copies: each distinct vector keeps its k + 1 smallest keys (limited before the shuffle).
    first = Window.partitionBy(group, vec).orderBy(key)
    kept = points.withColumn("_c", F.row_number().over(first)).filter(F.col("_c") <= k + 1)
    vecs = cut(kept.groupBy(group, vec).agg(F.array_sort(F.collect_list(key)).alias("_keys"))
               .withColumn("_vid", F.col("_keys")[0]))
    owner = (points.join(asked, key, "left_semi").join(vecs.select(group, vec, "_vid"), [group, vec])
             .select(key, "_vid"))
    named = vecs.select("_vid", F.col(group).alias("_g"), F.col(vec).alias("_x"))
    near = nearest_vectors(named, owner.select("_vid").distinct(), k, seed)

    rows = (near.select("_vid", F.explode("_near").alias("_n")).select("_vid", "_n.*")
            .join(vecs.select(F.col("_vid").alias("_nv"), F.col("_keys").alias("_nks"), F.col(vec).alias("_y")), "_nv")
            .select("_vid", F.explode(F.transform("_nks", lambda nk: F.struct(
                F.col("_d").alias("sq_dist"), nk.alias("key"), F.col("_y").alias("vec")))).alias("_row")))
    others = rows.groupBy("_vid").agg(F.collect_list("_row").alias("_others"))

    # Per key: own copies at distance 0, then the other vectors' rows; the k smallest by (distance, key).
    own = F.transform(F.filter("_keys", lambda nk: nk != F.col(key)), lambda nk: F.struct(
        F.lit(0.0).alias("sq_dist"), nk.alias("key"), F.col(vec).alias("vec")))
    empty = F.array().cast(others.schema["_others"].dataType)
    merged = F.slice(F.array_sort(F.concat(own, F.coalesce("_others", empty))), 1, k)
    ranked_rows = F.transform(merged, lambda s, i: F.struct(
        (i + 1).alias("rank"), s["key"].alias("key"), s["vec"].alias("vec"), s["sq_dist"].alias("sq_dist")))
    per_key = (owner.join(vecs.select("_vid", vec, "_keys"), "_vid").join(others, "_vid", "left")
               .select(key, ranked_rows.alias("neighbours")))
    out_type = per_key.schema["neighbours"].dataType
    return asked.join(per_key, key, "left").select(
        key, F.coalesce("neighbours", F.array().cast(out_type)).alias("neighbours"))
