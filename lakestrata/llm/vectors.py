"""Near-duplicate embedding vectors, by search in a flat pruned graph.

Vectors are dealt into overlapping shards around cluster centres.  Each shard
links its members by robust pruning; the links that a vector gets in several
shards are united.  A greedy search from a shard's medoid then walks toward
every vector and expands to all that lie within the range.  Every hit is
verified in double precision, and the recall is audited against brute force.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import stored
from lakestrata.llm.components import connected_components

#: Vectors that a shard should have, and its greatest size before it is split.
SHARD, LARGEST_SHARD = 1000, 4000
#: Vectors from which the centres are drawn, and the greatest number of centres.
CENTRE_SAMPLE, MOST_CENTRES = 20_000, 4096
#: Links that pruning keeps, its slack, and the width of the search.
DEGREE, ALPHA, BEAM = 16, 1.2, 32
#: The audit searches the neighbours of one vector in ``AUDITED_SHARE`` by
#: brute force, but of at least ``LEAST_AUDITED`` if there are so many, and
#: holds ``AUDIT_BLOCK`` of them at a time.
AUDITED_SHARE, LEAST_AUDITED, AUDIT_BLOCK = 100, 200, 4096
RECALL = 0.9


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)


def centres_of(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means with the first ``count`` vectors as a start."""
    centres = vectors[:count].copy()
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def prune(distances: np.ndarray, between: np.ndarray) -> list[int]:
    """Which of the candidates, ordered by distance, a vertex keeps: each
    unless a kept one is closer to it, with some slack, than the vertex."""
    kept: list[int] = []
    alive = np.ones(len(distances), bool)
    for i in range(len(distances)):
        if alive[i]:
            kept.append(i)
            if len(kept) == DEGREE:
                break
            alive &= ALPHA * between[i] > distances
    return kept


def build_graph(ids: np.ndarray, x: np.ndarray) -> list[list[int]]:
    """Neighbours of each vector of a shard, with links in both directions."""
    near = 2 - 2 * np.clip(x @ x.T, -1, 1)
    count = min(len(x), 4 * DEGREE + 1)
    closest = np.argpartition(near, count - 1, axis=1)[:, :count]
    far = np.random.default_rng(len(x)).integers(0, len(x), (len(x), DEGREE))
    links: list[set[int]] = [set() for _ in ids]
    for i in range(len(x)):
        candidates = np.unique(np.concatenate((closest[i], far[i])))
        candidates = candidates[candidates != i]
        candidates = candidates[np.argsort(near[i, candidates], kind="stable")]
        for k in prune(near[i, candidates], near[np.ix_(candidates, candidates)]):
            links[i].add(int(candidates[k]))
            links[int(candidates[k])].add(i)
    return [[int(ids[k]) for k in sorted(found)] for found in links]


def range_search(query: np.ndarray, x: np.ndarray, links: list[np.ndarray], start: int, least: float, beam: int) -> np.ndarray:
    """All vectors that a greedy walk finds with a cosine of ``least`` or more.

    The walk keeps the ``beam`` best places; once it stands still, it expands
    every place within the range, however many there are.
    """
    seen = np.zeros(len(x), bool)
    seen[start] = True
    places, scores = np.array([start]), x[[start]] @ query
    done = np.zeros(1, bool)
    while True:
        order = np.argsort(-scores, kind="stable")
        places, scores, done = places[order], scores[order], done[order]
        open_ = np.flatnonzero(~done & ((np.arange(len(places)) < beam) | (scores >= least)))
        if not len(open_):
            return places[scores >= least]
        take = open_[: 4 if scores[open_[0]] < least else None]
        done[take] = True
        new = np.unique(np.concatenate([links[p] for p in places[take]]))
        new = new[~seen[new]]
        seen[new] = True
        places, scores = np.concatenate((places, new)), np.concatenate((scores, x[new] @ query))
        done = np.concatenate((done, np.zeros(len(new), bool)))


def _build(group: pa.Table) -> pa.Table:
    ids = group.column("id").to_numpy()
    return pa.table({"id": ids, "links": pa.array(build_graph(ids, _matrix(group.column("vector"))), pa.list_(pa.int64()))})


def _search(least: float, beam: int):
    def run(members: pa.Table, queries: pa.Table) -> pa.Table:
        out = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        if not members.num_rows or not queries.num_rows:
            return out.empty_table()
        ids, x = members.column("id").to_numpy(), _matrix(members.column("vector"))
        order = np.argsort(ids)
        ids, x = ids[order], x[order]
        # united lists also name vectors of other shards
        links = []
        found = members.column("links").combine_chunks().take(pa.array(order)).to_pylist()
        for named in found:
            named = np.array(named or [], np.int64)
            at = np.minimum(np.searchsorted(ids, named), len(ids) - 1)
            links.append(at[ids[at] == named])
        medoid = int((x @ x.mean(0)).argmax())
        pairs = []
        for query, vector in zip(queries.column("id").to_numpy(), _matrix(queries.column("vector"))):
            hits = range_search(vector, x, links, medoid, least, beam)
            hits = hits[ids[hits] != query]
            pairs.append(np.stack((np.full(len(hits), query), ids[hits]), 1))
        a, b = np.concatenate(pairs).T
        return pa.table([pa.array(a), pa.array(b)], schema=out)

    return run


def near_pairs(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float, beam: int = BEAM) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct unit vectors (``id``, ``vector``) whose
    cosine is ``least`` or more, both ways round, as far as the search finds
    them."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def nearest(batches):
        for batch in batches:
            if batch.num_rows:
                scores = _matrix(batch.column(1)) @ shared.value.T
                cells = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int64()))], names=["id", "vector", "cells"])

    dealt = vectors.mapInArrow(nearest, "id long, vector array<double>, cells array<long>")
    dealt = stored(dealt.select("id", "vector", F.explode("cells").alias("cell")))
    sizes = dealt.groupBy("cell").agg(F.ceil(F.count("*") / LARGEST_SHARD).alias("parts"))
    # a full cell is split into shards at random, and its vectors search them all
    members = dealt.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    built = members.groupBy("cell", "part").applyInArrow(_build, "id long, links array<long>")
    united = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    index = members.join(united, "id").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    queries = members.select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.col("part"), "id", "vector"
    ).toDF("cell", "part", "block", "id", "vector")
    found = (
        index.select("cell", "part", "block", "id", "vector", "links")
        .groupBy("cell", "part", "block")
        .cogroup(queries.groupBy("cell", "part", "block"))
        .applyInArrow(_search(least, beam), "a long, b long")
    )
    # each pair once through the shuffle, then both ways; a union would search twice
    pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def audit_recall(vectors: DataFrame, total: int, pairs: DataFrame, least: float) -> float:
    """The share of the true pairs of some of the ``total`` vectors that
    ``pairs`` has."""
    share = max(1, min(AUDITED_SHARE, total // LEAST_AUDITED))
    blocks = -(-total // (share * AUDIT_BLOCK))
    draw = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(share * blocks))
    hits = pairs_there = 0
    for block in range(blocks):
        drawn = vectors.where(draw == share * block).toArrow()
        ids = drawn.column("id").to_numpy()
        if not len(ids):
            continue
        shared = vectors.sparkSession.sparkContext.broadcast((ids, _matrix(drawn.column("vector"))))

        def exact(batches):
            for batch in batches:
                if batch.num_rows:
                    some, x = shared.value
                    row, column = np.nonzero(x @ _matrix(batch.column(1)).T >= least)
                    a, b = some[row], batch.column(0).to_numpy()[column]
                    yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

        true = vectors.mapInArrow(exact, "a long, b long")
        found = true.join(pairs.withColumn("found", F.lit(1)), ["a", "b"], "left").agg(F.count("found"), F.count("*")).first()
        hits, pairs_there = hits + found[0], pairs_there + found[1]
    return hits / pairs_there if pairs_there else 1.0


def audited_pairs(vectors: DataFrame, least: float, overlap: int) -> DataFrame:
    """``near_pairs`` of vectors of one length, searched wider until an audit
    finds at least 90 % of the true pairs: first with more shards for each
    vector, then with longer walks."""
    total = vectors.count()
    drawn = vectors.orderBy(F.xxhash64("id")).limit(CENTRE_SAMPLE).toArrow()
    count = min(MOST_CENTRES, max(1, total // SHARD), drawn.num_rows)
    centres = centres_of(_matrix(drawn.column("vector")), count)
    beam = BEAM
    while beam <= 4 * LARGEST_SHARD:
        pairs = stored(near_pairs(vectors, centres, min(overlap, count), least, beam))
        if audit_recall(vectors, total, pairs, least) >= RECALL:
            return pairs
        overlap, beam = (overlap * 2, beam) if overlap < count else (overlap, beam * 4)
    raise RuntimeError("the graph search misses too many neighbours")


def group_near_vectors(
    table: DataFrame, least: float = 0.9, overlap: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more and group them.

    Returns for each input row the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is its own).  Vectors that are null, empty, zero or
    hold a null or non-finite component link with nothing, and only vectors of
    one length link with each other.  Copies are searched once and counted
    as often as they occur; repeated rows are copies.  Rows with a null id are
    linked but never name a component.  Other columns are ignored.

    Each search is audited and runs again, wider, if it found fewer than 90 %
    of the true pairs.
    """
    spark = table.sparkSession
    table = table.select(F.col(id_col).alias("vec"), F.col(vector_col).cast("array<double>").alias("x"))
    square = F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)
    usable = F.coalesce(F.size("x") > 0, F.lit(False)) & F.coalesce((square > 0) & (square < float("inf")), F.lit(False))
    table = table.withColumn("x", F.when(usable, F.transform("x", lambda v: v / F.sqrt(square))))
    # a copy's number is that of its vector, whatever ids it has
    distinct = table.where("x IS NOT NULL").groupBy("x").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("id", F.xxhash64("x")))
    vectors = distinct.select("id", F.col("x").alias("vector"))
    # a vector that is alone with its length has no pairs
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()
    pairs = spark.createDataFrame([], "a long, b long")
    for row in lengths:
        pairs = pairs.unionByName(audited_pairs(vectors.where(F.size("vector") == row.n), least, overlap))
    linked = (
        pairs.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("links"))
    )
    reached = connected_components(pairs)
    groups = (
        distinct.join(linked, distinct["id"] == linked["a"], "left")
        .join(reached, distinct["id"] == reached["node"], "left")
        .select("x", "first", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = groups.join(names, "component").select("x", "n_links", "component_id")
    rows = table.join(labelled, "x", "left").select(
        F.col("vec").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec").alias("component_id"),
    )
    return rows.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
