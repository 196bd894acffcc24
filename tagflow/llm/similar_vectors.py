"""Groups of near-duplicate embeddings within a label, by cosine similarity.

Vectors are rotated onto the principal axes of the whole table, so that their
leading dimensions carry most of every product. Two vectors are compared by
those first; what the rest can still add is at most the product of the norms
of the rests, and a pair that cannot reach the threshold is dropped there. The
remaining pairs are decided by their full cosine in double precision.

A label's vectors are dealt over blocks of bounded size and every pair of
blocks is one small group, so a label of any size spreads over the cluster.
From a pair of blocks come only counts and one link per vector, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.operators.components import connected_components
from tagflow.session import stored

THRESHOLD = 0.93
BLOCK = 1024
#: Rounding of products of unit vectors stays far below this.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow or underflow."""
    x = vectors.astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The axes of the unit vectors of each length, strongest first, as columns.

    Only sums of products leave the tasks: dimension squared numbers each.
    """

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in batch.groupby("size")["embedding"]:
                x = unit(np.stack(part.to_numpy()))
                totals[size] = totals.get(size, 0) + x.T @ x
        for size, total in totals.items():
            yield pd.DataFrame({"size": size, "i": np.arange(total.size), "x": total.ravel()})

    sums = vectors.select("size", "embedding").mapInPandas(products, "size int, i long, x double").groupBy("size", "i").agg(F.sum("x").alias("x"))
    return {
        size: np.linalg.eigh(x.to_numpy().reshape(size, size))[1][:, ::-1]
        for size, x in sums.orderBy("size", "i").toPandas().groupby("size")["x"]
    }


def linked(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) of all unit vectors a[i], b[j] with a cosine of at least ``threshold``."""
    lead = max(1, a.shape[1] // 8)
    p, q = a @ axes, b @ axes
    rest = [np.sqrt((x[:, lead:] ** 2).sum(axis=1)) for x in (p, q)]
    i, j = np.nonzero(p[:, :lead] @ q[:, :lead].T + np.outer(*rest) >= threshold - SLACK)
    done = lead
    while done < a.shape[1] and len(i):
        lead, done = done, min(a.shape[1], 3 * done)
        kept = []
        for part in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
            x, y = p[i[part]], q[j[part]]
            so_far = np.einsum("ij,ij->i", x[:, :done], y[:, :done])
            bound = np.sqrt((x[:, done:] ** 2).sum(axis=1) * (y[:, done:] ** 2).sum(axis=1))
            kept.append(part[so_far + bound >= threshold - SLACK])
        i, j = (x[np.concatenate(kept)] for x in (i, j))
    exact = [np.einsum("ij,ij->i", a[i[x]], b[j[x]]) >= threshold for x in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1)]
    sure = np.concatenate(exact)
    return i[sure], j[sure]


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of n nodes over the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    ``n_links`` counts the other vectors of the same label with a cosine of at
    least ``threshold``; ``component_id`` is the smallest vec_id reachable over
    such links, and the vector with that id is kept. A vector that is null, empty,
    zero or holds a null, infinite or undefined component links with nothing, and
    so does one without a label. Vectors of different lengths are never compared.
    """
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", "embedding")
    good = rows.where(usable)
    # Equal vectors are one from here on, counted as often as they occur.
    distinct = stored(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("times"))
        .withColumn("size", F.size("embedding")), "vectors"
    )
    if distinct.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = principal_axes(distinct)
    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        x = unit(np.stack(tile["embedding"].to_numpy()))
        times, ids = tile["times"].to_numpy(), tile["id"].to_numpy()
        first = np.flatnonzero(tile["block"] == tile["low"])
        second = np.flatnonzero(tile["block"] == tile["high"])
        i, j = linked(x[first], x[second], axes[x.shape[1]], threshold)
        i, j = first[i], second[j]
        if tile["low"].iat[0] == tile["high"].iat[0]:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, times[j], len(x)) + np.bincount(j, times[i], len(x))
        found = np.flatnonzero(links)
        return pd.DataFrame({"src": ids[found], "dst": ids[_roots(len(x), i, j)[found]], "links": links[found].astype(np.int64)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    links = stored(
        tiles.select("label", "size", "low", "high", "block", "id", "times", "embedding")
        .groupBy("label", "size", "low", "high").applyInPandas(compare, f"src {kind}, dst {kind}, links long"),
        "links",
    )
    groups = connected_components(links).withColumnRenamed("v", "id")
    counts = links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    named = stored(distinct.join(counts, "id", "left").join(groups, "id", "left"), "named")
    found = good.join(named, ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
