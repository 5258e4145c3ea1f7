"""Near copies among embeddings, found on a robust-pruned neighbour graph.

Equal vectors are one class. Every vector is at home in the cluster of its nearest
centre, and is dealt to all others that can be home to a near copy of it. Clusters with
very many vectors of one label are cut into blocks, and each pair of blocks is searched
on its own. In each cluster or pair of blocks:

* a graph is built from overlapping parts. A vertex's candidates are its nearest
  vertices and some random ones; robust pruning drops those that a kept neighbour
  is much nearer to. The parts' adjacency lists are united, edges run both ways;
* a greedy search goes from the medoid to every vector at home there. Whatever it finds within the range is expanded too, until nothing new is;
* for one vector in a hundred the links found are compared with all there are; over
  its clusters and blocks, these are all links within its label. Below
  the wanted recall, the search starts again with a wider beam;
* links are verified by their cosine in double precision. Of the two vectors of a link, the
  one in the lesser cluster, or with the lesser id, has to find it; it counts for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.scratch import stored
from carepulse.llm.text import read_table, record
from carepulse.operators.components import connected_components

COSINE, RECALL = 0.93, 0.98
CLUSTER, CLUSTERS = 6000, 2048  # vectors of a label at home in a cluster, most clusters
BLOCK = 20_000  # vectors of a label searched at once
SAMPLE = 40_000  # vectors to fit the clusters' centres on, at most about
PART, DEGREE, RANDOM, ALPHA, BEAM = 2000, 32, 16, 1.2, 32


def unit_rows(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def centres_of(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` directions near which the rows of ``x`` gather."""
    rng = np.random.default_rng(k)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def _pruned(x: np.ndarray) -> np.ndarray:
    """Neighbours of each row after robust pruning, -1 where there are fewer."""
    n = len(x)
    away = np.sqrt(np.maximum(0, 2 - 2 * (x @ x.T)))
    np.fill_diagonal(away, np.inf)
    m = min(DEGREE, n - 1)
    near = np.argpartition(away, m - 1, axis=1)[:, :m]
    pool = np.hstack([near, np.random.default_rng(n).integers(0, n, (n, RANDOM))])
    own = np.take_along_axis(away, pool, 1)
    order = np.argsort(own, axis=1, kind="stable")
    pool, own = np.take_along_axis(pool, order, 1), np.take_along_axis(own, order, 1)
    alive = np.isfinite(own)
    for r in range(pool.shape[1] - 1):
        between = away[pool[:, r: r + 1], pool[:, r + 1:]]
        between[~np.isfinite(between)] = 0
        alive[:, r + 1:] &= ~(alive[:, r: r + 1] & (ALPHA * between <= own[:, r + 1:]))
    return np.where(alive, pool, -1)


def build_graph(x: np.ndarray) -> list[np.ndarray]:
    """The adjacency lists of a flat graph over the rows of ``x``."""
    edges = []

    def part(ids: np.ndarray) -> None:
        if len(ids) > PART:
            y = x[ids]
            near = y @ centres_of(y, 2, 4).T
            gap = near[:, 0] - near[:, 1]
            cut = np.quantile(gap, [0.45, 0.55])
            both = [np.flatnonzero(gap <= cut[1]), np.flatnonzero(gap >= cut[0])]
            if max(map(len, both)) == len(ids):  # nothing tells them apart
                both = [np.arange(len(ids) * 55 // 100), np.arange(len(ids) * 45 // 100, len(ids))]
            for b in both:
                part(ids[b])
        elif len(ids) > 1:
            out = _pruned(x[ids])
            a, b = np.nonzero(out >= 0)
            edges.append(np.stack([ids[a], ids[out[a, b]]]))

    part(np.arange(len(x)))
    if not edges:
        return [np.zeros(0, np.int64) for _ in x]
    src, dst = np.hstack(edges)
    pairs = np.unique(np.concatenate([src * len(x) + dst, dst * len(x) + src]))
    return np.split(pairs % len(x), np.searchsorted(pairs // len(x), np.arange(1, len(x))))


def search(x: np.ndarray, graph: list[np.ndarray], start: int, query: np.ndarray, beam: int, radius: float) -> np.ndarray:
    """The rows within ``radius`` of the vector ``query`` that a search from row ``start`` reaches."""
    like = np.full(len(x), -2.0)
    fresh = np.ones(len(x), bool)
    like[start] = x[start] @ query
    seen = np.array([start])
    while True:
        score = like[seen]
        bar = min(radius, np.partition(score, -beam)[-beam]) if len(seen) > beam else -2.0
        go = seen[fresh[seen] & (score >= bar)]
        if not len(go):
            return seen[score >= radius]
        go = go[np.argsort(-like[go])][: max(8, int((like[go] >= radius).sum()))]
        fresh[go] = False
        new = np.unique(np.concatenate([graph[i] for i in go]))
        new = new[like[new] == -2.0]
        like[new] = x[new] @ query
        seen = np.concatenate([seen, new])


def link_cluster(x: np.ndarray, queries: np.ndarray, audited: np.ndarray, cosine: float) -> list[np.ndarray]:
    """For each vector in ``queries``, the rows of ``x`` at ``cosine`` or more; ``audited`` are places in ``queries``."""
    graph = build_graph(x)
    start = int((x @ x.sum(axis=0)).argmax())
    beam = BEAM
    true = {q: np.flatnonzero(x @ queries[q] >= cosine) for q in audited.tolist()}
    while True:
        found = {q: search(x, graph, start, queries[q], beam, cosine - 1e-9) for q in true}
        if beam >= len(x) or sum(len(np.intersect1d(found[q], true[q])) for q in found) >= RECALL * sum(map(len, true.values())):
            break
        beam *= 2
    out = [found[i] if i in found else search(x, graph, start, q, beam, cosine - 1e-9) for i, q in enumerate(queries)]
    return [near[x[near] @ q >= cosine] for q, near in zip(queries, out, strict=True)]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Every row of ``vectors`` (vec_id, embedding, label) with its links to others of its label.

    Returns vec_id, n_links, component_id (smallest vec_id reachable by links) and
    kept (whether it is that one). Rows without label or embedding, and embeddings
    that are empty, zero or hold null or non-finite numbers, link with nothing;
    neither do those of different length. Repeated rows are vectors of their own, and
    link with each other. Labels are whole numbers.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(e, lambda v: v != 0)
    # Two hashes of 64 bits tell different vectors apart.
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(finite, F.lit(False)) & F.col("label").isNotNull(), e).alias("embedding"), "label").select(
        "*", F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding", "label").alias("h2"))
    valid = rows.where("embedding is not null")
    classes = stored(valid.groupBy("label", F.size("embedding").alias("width"), "h1", "h2").agg(
        F.min("vec_id").alias("one"), F.max(F.col("vec_id") % 100 == 0).alias("audited"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    n = classes.count()
    some = classes.where(F.pmod("h1", F.lit(max(1, n // SAMPLE))) == 0).select("width", "embedding").toPandas()
    largest = classes.groupBy("label", "width").count().agg(F.max("count")).first()[0] or 0
    k = min(CLUSTERS, -(-largest // CLUSTER))
    centres = {int(w): centres_of(unit_rows(np.stack(g.embedding)), max(1, k)) for w, g in some.groupby("width")}

    apart = {w: np.linalg.norm(c[:, None] - c[None], axis=2) for w, c in centres.items()}
    reach = (2 - 2 * cosine) ** 0.5 + 1e-9  # between near copies of length 1, at most

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's clusters, its home first.

        A near copy is no nearer to the vector's home than to its own. So the vector itself is nearer to
        its home by no more than ``reach`` times the distance of the two centres.
        """
        for batch in batches:
            clusters = []
            for width, v in zip(batch.column("width").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                near = [0]
                if width in centres:
                    like = centres[width] @ (np.array(v, float) / np.linalg.norm(np.array(v, float)))
                    home = int(like.argmax())
                    near = [home, *(c for c in np.flatnonzero(like[home] - like <= reach * apart[width][home]).tolist() if c != home)]
                clusters.append(near)
            yield batch.append_column("clusters", pa.array(clusters, pa.list_(pa.int32())))

    columns = ["one", "audited", "copies", "label", "width", "embedding"]
    dealt = classes.withColumn("label", F.col("label").cast("long")).withColumn("embedding", F.col("embedding").cast("array<double>")).select(columns).mapInArrow(
        deal, "one long, audited boolean, copies long, label long, width int, embedding array<double>, clusters array<int>").select(
        *columns, F.col("clusters")[0].alias("home"), F.explode("clusters").alias("cluster"))
    columns.append("home")
    sizes = dealt.groupBy("label", "width", "cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # A pair of blocks (i, j) has the vectors at home in i, whose links to all vectors of j are searched for.
    pairs = F.expr("""concat(
        transform(sequence(0, blocks - 1), x -> struct(x as i, block as j, true as target, home = cluster and x = block as query)),
        transform(filter(sequence(0, blocks - 1), x -> home = cluster and x != block), x -> struct(block as i, x as j, false as target, true as query)))""")
    blocks = dealt.join(sizes, ["label", "width", "cluster"]).withColumn("block", F.pmod(F.xxhash64("one"), "blocks").cast("int")).select(
        *columns, "cluster", F.explode(pairs).alias("pair")).select(*columns, "cluster", "pair.*")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("one", ignore_index=True)
        target, query = np.flatnonzero(rows.target), np.flatnonzero(rows["query"])
        one, home, copies, group = rows.one.to_numpy(), rows.home.to_numpy(), rows.copies.to_numpy(), np.arange(len(rows))
        count = np.zeros(len(rows), np.int64)
        if len(target) and len(query):
            x = unit_rows(np.stack(rows.embedding))
            for q, near in zip(query, link_cluster(x[target], x[query], np.flatnonzero(rows.audited.to_numpy()[query]), cosine), strict=True):
                near = target[near]
                near = near[(home[near] > home[q]) | (home[near] == home[q]) & (one[near] > one[q])]
                count[q] += copies[near].sum()
                count[near] += copies[q]
                own = np.unique(group[np.append(near, q)])
                if len(own) > 1:
                    group[np.isin(group, own)] = own[0]
        return pd.DataFrame({"one": one, "near": count, "group": one[group]})

    links = stored(blocks.groupBy("label", "width", "cluster", "i", "j").applyInPandas(link, "one long, near long, group long"), "links")
    groups = connected_components(links.where("one != group").select(F.col("one").alias("src"), F.col("group").alias("dst"))).withColumnRenamed("v", "one").withColumnRenamed("label", "smallest")
    known = classes.select("h1", "h2", "one", "copies").join(links.groupBy("one").agg(F.sum("near").alias("near")), "one").join(groups, "one", "left")
    found = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), F.col("h1")).alias("h1"), "h2").join(known, ["h1", "h2"], "left")
    component = F.coalesce("smallest", "one", "vec_id")
    return found.select("vec_id", F.coalesce(F.col("near") + F.col("copies") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their near copies of the same label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
