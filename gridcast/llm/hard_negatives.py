"""Hard negatives: for an anchor and its positives, the best-scoring rows of another label that are not too close.

Anchors that point in a similar direction form a cluster. The angle between a
candidate and the cluster's centre, less the cluster's own width, bounds what
the candidate can score with any member. So the candidates of a cluster are
sorted by that bound once, and every member walks down this shared list until
the bound says that nothing further on can change its result.

Both sides are dealt out in bounded blocks; a task meets one block of anchors
with one block of candidates, and returns no more than the best few of each
anchor. A large cluster or label only makes more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridcast.session import checkpoint_dir

ANCHOR_BLOCK = 1 << 17
CANDIDATE_BLOCK = 1 << 15
CENTRES = 64            # clusters of anchors
CENTRE_SAMPLE = 4096    # anchors from which their centres are worked out
FIRST_STEP = 512        # candidates that a cluster looks at first; each further step is twice as long
STEP_SCORES = 1 << 22   # scores held at a time


def _matrix(vectors: pa.ChunkedArray, size: int = 0) -> np.ndarray:
    """Vectors as rows of at least ``size`` components; those that shorter ones lack count as 0."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(size, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _keep_first(group: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best entries of every group: higher scores first, then smaller ids."""
    order = np.lexsort((ids[row], -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < n]


def walk_shared_list(anchors: np.ndarray, candidates: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
                     allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best candidates for every score range of every anchor of one cluster.

    ``low`` and ``high`` hold a row per anchor and a column per range (an empty
    range where ``low > high``); ``allowed(anchor rows, candidate rows)`` says
    which may meet. Returns anchor, range, candidate row and score per find.
    """
    lengths = np.linalg.norm(candidates, axis=1)
    norms = np.linalg.norm(anchors, axis=1)
    centre = _directions(_directions(anchors).sum(axis=0, keepdims=True))[0]
    width = np.arccos(np.clip(_directions(anchors) @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(candidates @ centre / np.maximum(lengths, 1e-300), -1, 1))
    bound = lengths * np.cos(np.maximum(0, angle - width))
    order = np.argsort(-bound)
    # What the rest of the list can score at most with an anchor of length 1, with room for rounding.
    bound = bound[order] + 1e-6 * lengths.max(initial=0)

    ranges = low.shape[1]
    floor = np.where(low <= high, low, np.inf)  # the score an entry needs to enter a range
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]     # anchor * ranges + range, candidate, score
    active, at, step = np.arange(len(anchors)), 0, FIRST_STEP
    while at < len(order):
        active = active[(floor[active] <= norms[active, None] * bound[at]).any(axis=1)]
        if not len(active):
            break
        rows = order[at:at + max(1, min(step, STEP_SCORES // len(active)))]
        scores = anchors[active] @ candidates[rows].T
        meets = allowed(active, rows)
        for k in range(ranges):
            a, c = np.nonzero(meets & (scores >= floor[active, k, None]) & (scores <= high[active, k, None]))
            found = [np.append(f, x) for f, x in zip(found, (active[a] * ranges + k, rows[c], scores[a, c]))]
        best = _keep_first(found[0], found[2], found[1], ids, n)
        found = [f[best] for f in found]
        group, first, number = np.unique(found[0], return_index=True, return_counts=True)
        full = number >= n
        floor.reshape(-1)[group[full]] = found[2][first[full] + n - 1]
        at, step = at + len(rows), step * 2
    return found[0] // ranges, found[0] % ranges, found[1], found[2]


def cluster_centres(vectors: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Directions of at most ``CENTRES`` clusters of the vectors (spherical k-means)."""
    points = _directions(vectors)
    centres = points[:CENTRES]
    for _ in range(rounds if len(points) else 0):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = _directions(np.where(np.any(sums, axis=1, keepdims=True), sums, centres))
    return centres


def _with_cluster(anchors: DataFrame) -> DataFrame:
    """Add the ``cluster`` of every anchor."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select("vector").toArrow()
    centres = cluster_centres(_matrix(sample.column(0)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(pa.chunked_array([batch.column("vector")]), centres.shape[1])
            nearest = (vectors[:, :centres.shape[1]] @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], [*batch.schema.names, "cluster"])

    return anchors.mapInArrow(assign, StructType([*anchors.schema, StructField("cluster", IntegerType())]))


def _meet(anchors: DataFrame, candidates: DataFrame, blocks: DataFrame, bucket: Column, work: Callable,
          schema: str) -> DataFrame:
    """Apply ``work`` to every block of anchors with every block of candidates of the same ``bucket``."""
    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.withColumn("bucket", bucket).join(F.broadcast(blocks), "bucket")
                .withColumn(own, F.pmod(F.xxhash64("id"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .groupBy("bucket", "anchor_block", "candidate_block"))

    return (dealt(anchors, "anchor_block", "candidate_block").cogroup(dealt(candidates, "candidate_block", "anchor_block"))
            .applyInArrow(work, schema))


def _blocks(rows: DataFrame, bucket: Column) -> DataFrame:
    """In how many blocks the anchors and the candidates of every bucket are dealt."""
    return rows.groupBy(bucket.alias("bucket")).agg(F.ceil(F.count_if("is_anchor") / ANCHOR_BLOCK).alias("anchor_block"),
                                                    F.ceil(F.count(F.lit(1)) / CANDIDATE_BLOCK).alias("candidate_block"))


def _walk(anchors: pa.Table, candidates: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool,
          n: int) -> tuple[np.ndarray, ...]:
    """``walk_shared_list`` for every cluster of a block of anchors."""
    ids, anchor_ids = (t.column("id").to_numpy() for t in (candidates, anchors))
    codes = pa.chunked_array([*anchors.column("label").chunks, *candidates.column("label").chunks]).combine_chunks()
    codes = codes.dictionary_encode().indices.to_numpy()
    own, other = codes[:len(anchor_ids)], codes[len(anchor_ids):]
    vectors = _matrix(candidates.column("vector"))
    points = _matrix(anchors.column("vector"), vectors.shape[1])
    vectors = np.pad(vectors, ((0, 0), (0, points.shape[1] - vectors.shape[1])))
    cluster, found = anchors.column("cluster").to_numpy(), []
    for c in np.unique(cluster):
        members = np.flatnonzero(cluster == c)

        def allowed(a: np.ndarray, rows: np.ndarray) -> np.ndarray:
            a = members[a]
            return ((own[a, None] == other[rows]) == same_label) & (anchor_ids[a, None] != ids[rows])

        a, k, row, score = walk_shared_list(points[members], vectors, ids, low[members], high[members], allowed, n)
        found.append((members[a], k, row, score))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _first(df: DataFrame, keys: list[str], score: str, row: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Mine hard negatives for the anchors among ``rows`` (``id``, ``label``, ``vector``).

    Scores are inner products; components must be whole numbers, which keeps them
    exact. Higher scores come first, then smaller ids. The positives of an anchor
    are its first other rows of the same label. For each of them this returns the
    first rows of another label that score between ``least_percent`` and
    ``most_percent`` of what the positive scores: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Of rows that share an id the one with the smallest label
    counts, then the smallest vector. An anchor without positives, or a positive
    without such negatives, gives no row, and an empty table gives none. Other
    columns are ignored.
    """
    checkpoint_dir(rows.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (rows.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor"))
            .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*").checkpoint())
    candidates = rows.drop("is_anchor")
    anchors = _with_cluster(rows.where("is_anchor").drop("is_anchor"))

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()),
                             "positive_score": pa.array([], pa.int64())})
        free = np.full((len(left), 1), np.inf)
        a, _, row, score = _walk(left, right, -free, free, True, positives)
        return pa.table({"id": left.column("id").to_numpy()[a], "positive_id": right.column("id").to_numpy()[row],
                         "positive_score": score.astype(np.int64)})

    # Rows of one label share a bucket. There is a bucket per block of candidates, so their table is small.
    bucket = F.pmod(F.xxhash64("label"), F.lit(-(-rows.count() // CANDIDATE_BLOCK) or 1))
    near = _meet(anchors, candidates, _blocks(rows, bucket).where("anchor_block > 0"), bucket, find_positives,
                 "id long, positive_id long, positive_score long")
    near = (_first(near, ["id"], "positive_score", "positive_id", positives)
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near")))
    anchors = anchors.join(near.select("id", F.col("near.positive_id").alias("positive_ids"),
                                       F.col("near.positive_score").alias("positive_scores")), "id")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        scores = _matrix(left.column("positive_scores"), positives).astype(np.int64)
        ids = np.zeros(scores.shape, np.int64)
        there = np.arange(positives) < left.column("positive_ids").combine_chunks().value_lengths().to_numpy()[:, None]
        ids[there] = left.column("positive_ids").combine_chunks().flatten().to_numpy()
        low = np.where(there, -(-least_percent * scores // 100), np.inf)
        a, k, row, score = _walk(left, right, low, most_percent * scores // 100, False, negatives)
        return pa.table(dict(zip(names, (left.column("id").to_numpy()[a], ids[a, k], scores[a, k],
                                         right.column("id").to_numpy()[row], score.astype(np.int64)))))

    far = _meet(anchors, candidates, _blocks(rows, F.lit(0)), F.lit(0), find_negatives,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
