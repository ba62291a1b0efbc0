"""Near-duplicate embeddings by tiled products of 8-bit vectors with error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages
from sealroll.llm.components import connected_components

#: Vectors of one side of a tile.
SLOT = 2048
#: Components whose products of 8-bit numbers add up exactly in single precision.
EXACT = 1024
PAIRS = 1 << 16


class Quantised:
    """Unit vectors as 8-bit numbers, with the length of what the rounding lost."""

    def __init__(self, vectors: np.ndarray) -> None:
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.units).max(axis=1) / 127
        self.whole = np.rint(self.units / self.scale[:, None]).astype(np.int8)
        rounded = self.whole * self.scale[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(self.units - rounded, axis=1)


def linked(a: Quantised, b: Quantised, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of ``threshold`` or more in double precision.

    The cosine differs from the 8-bit product by no more than the parts in
    which an error takes part. Only pairs that could reach the threshold within
    this bound are computed again from the full vectors.
    """
    product = np.zeros((len(a.whole), len(b.whole)))
    for at in range(0, a.whole.shape[1], EXACT):
        product += a.whole[:, at : at + EXACT].astype(np.float32) @ b.whole[:, at : at + EXACT].astype(np.float32).T
    product *= a.scale[:, None] * b.scale[None, :]
    product += a.length[:, None] * b.error[None, :] + a.error[:, None] * (b.length + b.error)[None, :]
    found = product >= threshold - 1e-9
    rows, columns = np.nonzero(found)
    for at in range(0, len(rows), PAIRS):
        i, j = rows[at : at + PAIRS], columns[at : at + PAIRS]
        found[i, j] = np.einsum("ij,ij->i", a.units[i], b.units[j]) >= threshold
    return found


def _tiles(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, tile in zip(*(batch.column(n) for n in range(3)), strict=True):
                rows, same = tile.values, i == j
                ids, slots, copies = (rows.field(n).to_numpy(zero_copy_only=False) for n in ("id", "slot", "copies"))
                vectors = rows.field("vector")
                vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
                left, right = np.flatnonzero(slots == i.as_py()), np.flatnonzero(slots == j.as_py())
                if not len(left) or not len(right):
                    continue
                a, b = Quantised(vectors[left]), Quantised(vectors[right])
                found = linked(a, b, threshold)
                if same:
                    np.fill_diagonal(found, False)
                links = np.zeros(len(ids), np.int64)
                links[left] = found @ copies[right]
                if not same:
                    links[right] = copies[left] @ found
                root = _roots(found, left, right, ids)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])], names=["id", "links", "root"])

    return run


def _roots(found: np.ndarray, left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of a tile reaches inside it."""
    root = ids.copy()
    i, j = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    found, left, right = found[np.ix_(i, j)], left[i], right[j]
    none = np.iinfo(np.int64).max
    before = None
    while len(i) and (before is None or (before != root).any()):
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(found, root[right][None, :], none).min(axis=1))
        root[right] = np.minimum(root[right], np.where(found, root[left][:, None], none).min(axis=0))
    return root


def near_vectors(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns per row ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable by links) and ``kept``, which
    is true for that smallest key. Vectors that are null, empty, zero or hold
    null or non-finite components, and rows whose label is null, link with
    nothing; so do vectors of different lengths. Equal vectors are compared
    once and counted as often as they occur; ``key`` is unique and not null.

    All pairs of a label are compared, in tiles of ``SLOT`` by ``SLOT``
    vectors, so that a label with many vectors is spread over many tasks. A
    tile returns counts and one root per vector, never its pairs.
    """
    stages = Stages(embeddings.sparkSession, "vectors")
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0)
    usable &= ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    alike = F.when(usable, F.struct(F.xxhash64("label", "vector"), F.hash("vector", "label"))).alias("alike")
    rows = rows.select("id", "vector", "label", alike)
    first = F.min_by(F.struct("vector", "label"), "id").alias("first")
    distinct = rows.where("alike is not null").groupBy("alike").agg(F.min("id").alias("id"), F.count("*").alias("copies"), first)
    distinct = stages.keep(distinct.select("alike", "id", "copies", "first.*", F.size("first.vector").alias("length")))

    sizes = distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / SLOT).alias("slots"))
    slotted = distinct.join(sizes, ["label", "length"]).withColumn("slot", F.pmod(F.xxhash64("id"), "slots"))
    slotted = slotted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
    tile = [F.col("label"), F.col("length"), F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j")]
    tiles = slotted.groupBy(*tile).agg(F.collect_list(F.struct("id", "slot", "copies", "vector")).alias("rows"))
    found = stages.keep(tiles.where("size(rows) > 1").select("i", "j", "rows").mapInArrow(_tiles(threshold), "id long, links long, root long"))

    roots = connected_components(found.select("id", "root"), stages)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.select("alike", "id", "copies").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    groups = groups.select("alike", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("root"))
    out = rows.select("id", "alike").join(stages.keep(groups), "alike", "left")
    component = F.coalesce("root", "id")
    return out.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
