"""Near-duplicate vectors by an exact range join in a metric space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import components, kept

CELL_ROWS = 4096
MOST_PIVOTS = 512
_SLACK = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(x, np.float64) for x in column.to_pylist()]
    width = max(map(len, rows), default=0)
    return np.stack([np.pad(r, (0, width - len(r))) for r in rows]) if rows else np.zeros((0, 0))


def _angles(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(x.shape[1], pivots.shape[1])
    fit = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    return np.arccos(np.clip(unit(fit(x)) @ unit(fit(pivots)).T, -1, 1))


def _cells(pivots: dict[int, np.ndarray], radius: float):
    """Deal vectors to the cells of the pivots of their label.

    A vector's home is its nearest pivot. Anything within ``radius`` of it is,
    by the triangle inequality, at most twice the radius nearer to its own
    pivot than this vector is; so the vector is also sent to every pivot less
    than twice the radius farther than its home.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, labels = _matrix(batch.column(3)), batch.column(0).to_numpy()
            row, cell, home = [], [], []
            for label in np.unique(labels):
                own = np.flatnonzero(labels == label)
                if (p := pivots.get(int(label))) is None:
                    row.append(own), cell.append(np.zeros(len(own), np.int64)), home.append(np.ones(len(own), bool))
                    continue
                away = _angles(x[own], p)
                nearest = away.argmin(1)
                i, j = np.nonzero(away <= away.min(1)[:, None] + 2 * radius + _SLACK)
                row.append(own[i]), cell.append(j), home.append(nearest[i] == j)
            if row:
                at = pa.array(np.concatenate(row))
                columns = [batch.column(k).take(at) for k in range(4)]
                yield pa.record_batch([*columns, pa.array(np.concatenate(cell).astype(np.int32)), pa.array(np.concatenate(home))],
                                      ["label", "id", "copies", "v", "cell", "home"])
    return deal


def _join_cell(cosine: float):
    def join(table: pa.Table) -> pa.Table:
        """Links from the home vectors of a block to all its others: their
        number for each, and edges that connect what is linked."""
        x, ids = _matrix(table["v"]), table["id"].to_numpy()
        copies, asks = table["copies"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        lengths = np.sqrt((x * x).sum(1))
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        count, root = np.zeros(len(ids), np.int64), ids.copy()
        pairs = []
        for a in range(0, len(left), 1024):
            own = left[a:a + 1024]
            near = x[own] @ x[right].T / lengths[own][:, None] / lengths[right] >= cosine
            near &= ids[own][:, None] != ids[right]
            count[own] = near @ copies[right]
            i, j = np.nonzero(near)
            i, j = own[i], right[j]
            # Spanning edges of this strip are enough.
            while len(i):
                least = np.minimum(root[i], root[j])
                if (root[i] == least).all() and (root[j] == least).all():
                    break
                np.minimum.at(root, i, least)
                np.minimum.at(root, j, least)
            pairs.append(np.unique(np.stack([np.concatenate([ids[i], ids[j]]), np.concatenate([root[i], root[j]])]), axis=1))
        edges = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
        counted = left[count[left] > 0]
        return pa.table({"a": np.concatenate([edges[0], ids[counted]]), "b": np.concatenate([edges[1], ids[counted]]),
                         "n": np.concatenate([np.zeros(edges.shape[1], np.int64), count[counted]])})
    return join


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of the same label with at least this cosine.

    ``vectors`` has columns vec_id, embedding and label. Returns vec_id,
    n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable by links, its own included) and kept (it is that one). Cosines
    are taken in double precision. A vector that is null, zero, or holds null
    or non-finite components links with nothing; so does a row without vec_id or
    label. Other columns are not read. An empty table gives no rows.

    Equal vectors form a class that is compared once. Labels of more than
    4096 classes are divided around pivots, about one for 2048 classes and at most
    512 in all: more would copy most vectors to most cells. Cells are
    joined in blocks of bounded size, each by itself. The angle between
    vectors is the metric.
    """
    keys = [F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "label", "embedding")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = rows.select("id", "label", "embedding", *(k.alias(f"k{i}") for i, k in enumerate(keys)), F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = kept(rows.where("usable").groupBy("k0", "k1", "label").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    large = classes.groupBy("label").count().where(F.col("count") > CELL_ROWS).orderBy(F.desc("count"), "label").limit(MOST_PIVOTS // 2)
    chosen = (classes.join(F.broadcast(large), "label").where(F.xxhash64("id") % max(1, CELL_ROWS // 2) == 0)
              .orderBy(F.xxhash64("id", F.lit(5))).limit(MOST_PIVOTS).select("label", "embedding").collect())
    pivots: dict[int, list] = {}
    for r in chosen:
        pivots.setdefault(r.label, []).append(r.embedding)
    pivots = {k: np.array(v) for k, v in pivots.items() if len({len(x) for x in v}) == 1}

    packed = classes.select("label", "id", "copies", "embedding").mapInArrow(_pack, "label long, id long, copies long, v binary")
    dealt = kept(packed.mapInArrow(_cells(pivots, acos(cosine)), "label long, id long, copies long, v binary, cell int, home boolean"))
    sizes = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("others"), F.ceil(F.count_if("home") / CELL_ROWS).alias("homes"))
    placed = dealt.join(sizes, ["label", "cell"])
    spot = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    asking = placed.where("home").select("*", F.lit(True).alias("asks"), spot("homes").alias("i"), F.explode(F.expr("sequence(0L, others - 1)")).alias("j"))
    asked = placed.where("homes > 0").select("*", F.lit(False).alias("asks"), F.explode(F.expr("sequence(0L, homes - 1)")).alias("i"), spot("others").alias("j"))
    columns = ["label", "cell", "i", "j", "asks", "id", "copies", "v"]
    found = kept(asking.select(columns).unionAll(asked.select(columns)).groupBy("label", "cell", "i", "j").applyInArrow(_join_cell(cosine), "a long, b long, n long"))

    roots = components(found.where("n = 0").select("a", "b"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = (classes.select("k0", "k1", "id", "copies").join(roots, "id", "left").join(counts, "id", "left")
             .select("k0", "k1", F.lit(True).alias("usable"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id")))
    out = rows.select("id", "k0", "k1", "usable").join(known, ["k0", "k1", "usable"], "left")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(x, np.float64).tobytes() for x in batch.column(3).to_pylist()]
        yield pa.record_batch([*batch.columns[:3], pa.array(vectors, pa.binary())], ["label", "id", "copies", "v"])
