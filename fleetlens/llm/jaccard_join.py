"""Similarity join of texts on their sets of word shingles, and the classes it links.

The join is size-aware. Small sets are looked up by fixed-size subsets: two
similar sets share two of their first shingles, so each pair of these is a key.
Large sets have too many subsets; they scan the inverted lists of their first
shingles instead. The boundary is the size at which both cost the same. Shingles
are ordered with frequent ones last, so a line that many texts share is hardly
ever a key.

Texts with equal sets are one node. Within a list, all nodes are first compared
with the one whose key stands earliest; only nodes that this leaves in different
classes are then compared with each other. So a large group of near copies costs
about one comparison a member, and no link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import BROADCAST_IDS, map_batches, stored, with_ids
from fleetlens.llm.components import components

#: Most shingles in the list that tasks get of the frequent ones (8 bytes each). Others count as rare, which changes
#: the speed of the join and not its result.
FREQUENT = 1 << 18


def shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct hashes of its runs of ``words`` words, in
    which A-Z count as a-z. A text of fewer words has one run; one without words none."""
    for chunk in arrays.chunks(texts):
        starts, ends, bounds = arrays.word_spans(chunk, arrays.SPACED)
        hashes = arrays.word_hashes(arrays.LOWER[chunk.data], starts, ends)
        runs = arrays.run_hashes(hashes, words)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= words:
                yield np.unique(runs[first : last - words + 1])
            else:
                yield arrays.run_hashes(hashes[first:last], last - first)[:1] if last > first else hashes[:0]


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, float]:
    """The most frequent shingles, most frequent last, and the mean length of the others' inverted lists."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty(0, np.uint64), *shingles(batch.column(0), words)])
            found.sort()
            # A shingle that n texts hold stands here n - 1 times.
            values, counts = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
            once = len(found) - counts.sum() - len(values)
            yield pa.record_batch({"shingle": np.append(values.view(np.int64), 0), "n": np.append(counts + 1, 0), "once": np.append(np.zeros(len(values), np.int64), once)})

    counts = map_batches(docs.select("text"), count, "shingle long, n long, once long").groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("once").alias("once"))
    counts = stored(counts, "shingle-counts")
    top = counts.filter("n > 2").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    least = int(top["n"].min()) if len(top) == FREQUENT else 3
    rare = counts.select(F.when(F.col("n") < least, F.col("n")).otherwise(0).alias("n"), "once")
    squares, entries = rare.agg(F.sum(F.col("n") * F.col("n") + F.col("once")), F.sum(F.col("n") + F.col("once"))).first()
    return top["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64), (squares or 0) / max(1, entries or 0)


def _signatures(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, boundary: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set) and the set's keys, each with its
    place: how many earlier shingles a set sharing this key first can't share."""
    by_value = np.argsort(frequent)
    listed = frequent[by_value]

    def keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(found)
        spare = size - -(-percent * size // 100)
        at = np.minimum(np.searchsorted(listed, found), max(0, len(listed) - 1))
        rank = np.where(listed[at] == found, by_value[at] + 1, 0) if len(listed) else np.zeros(size, np.int64)
        ordered = found[np.lexsort((found, rank))[: spare + 2]]
        single, pairs = ordered[: spare + 1], ordered[:0]
        places = np.arange(len(single))
        if size <= boundary:
            i, j = np.triu_indices(len(ordered), 1)
            pairs = arrays.mixed(ordered[i] * np.uint64(arrays.MIX_1) + ordered[j])
            places = np.append(places, j - 1) if 100 * size >= percent * boundary else j - 1
            single = single if 100 * size >= percent * boundary else single[:0]
        return np.append(single, pairs), places

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            sizes, nodes, all_keys, all_places = [], [], [], []
            for found in shingles(batch.column(1), words):
                sizes.append(len(found))
                nodes.append(node_of(found))
                k, p = keys(found) if len(found) > 1 else (found[:0], found[:0])
                all_keys.append(k)
                all_places.append(p)
            ends = pa.array(np.cumsum([0, *map(len, all_keys)]), pa.int32())
            flat = lambda parts, kind: np.concatenate([np.empty(0, kind), *(part.astype(kind) for part in parts)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "keys": pa.ListArray.from_arrays(ends, pa.array(flat(all_keys, np.uint64).view(np.int64))),
                    "places": pa.ListArray.from_arrays(ends, pa.array(flat(all_places, np.int32))),
                }
            )

    return map_batches(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, node long, keys array<long>, places array<int>")


def node_of(found: np.ndarray) -> int:
    """64-bit hash of a set of shingles."""
    total = (arrays.mixed(found ^ np.uint64(arrays.BASE)).sum(dtype=np.uint64) + np.uint64(len(found)))[None]
    return int(arrays.mixed(total).view(np.int64)[0])


def _may_link(percent: int) -> Column:
    """Whether sets of these sizes can still overlap enough after their places."""
    need = F.ceil(percent * (F.col("size") + F.col("size_2")) / (100 + percent) - 1e-9)
    return (F.col("size") - F.col("place") >= need) & (F.col("size_2") - F.col("place_2") >= need) & (F.least("size", "size_2") >= need)


def _links(pairs: DataFrame, docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (nodes a, b) whose sets are similar, compared whole."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidate-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = signed.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = list(shingles(batch.column(0), words))
            parts = [np.bincount(x >> np.uint64(56), minlength=256) for x in found]
            yield pa.record_batch({"node": pa.array([node_of(x) for x in found], pa.int64()), "found": pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())), "parts": pa.array(parts, pa.list_(pa.int32()))})

    texts = with_ids(docs.select("doc_id", "text"), ids).select("text")
    whole = stored(map_batches(texts, sets, "node long, found array<long>, parts array<int>"), "candidate-sets")
    enough = lambda shared: 100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)

    def joined(pairs: DataFrame, column: str) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        used = whole.join(F.broadcast(nodes) if pairs.count() <= BROADCAST_IDS else nodes, "node", "left_semi")
        side = lambda name: used.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"), F.size("found").alias(f"size_{name}"))
        return pairs.join(side("b"), "b").join(side("a"), "a")

    # Sets can't share more than the lesser count in each of 256 parts; few unlike pairs get past that.
    most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    near = stored(joined(pairs, "parts").filter(enough(most)).select("a", "b"), "near-pairs")
    return joined(near, "found").filter(enough(F.size(F.array_intersect("found_a", "found_b")))).select("a", "b")


def similar_classes(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id bigint, text): doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to.

    Two texts link when their sets of ``words``-word shingles overlap by
    ``percent`` (50 to 99) percent of their union. Texts without words, or null,
    link with nothing. Rows with one doc_id count as one document if their texts
    are equal; a row without doc_id can't be linked to and is its class's only if
    all others lack one, too. Other columns are ignored.
    """
    frequent, length = _frequent(docs, words)
    # A set with s spare shingles has (s + 2)(s + 1) / 2 subsets, or s + 1 lists of this length to scan.
    boundary = int(100 * max(0, 2 * length - 2) / (100 - percent)) + 1
    signed = stored(_signatures(docs, words, percent, frequent, boundary), "signatures")
    entries = signed.select("node", F.col("n_shingles").alias("size"), F.inline(F.arrays_zip("keys", "places"))).toDF("node", "size", "key", "place")
    shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("key")
    lists = stored(entries.join(shared, "key", "left_semi").distinct(), "inverted-lists")

    first = lists.groupBy("key").agg(F.min(F.struct("place", "node", "size")).alias("x")).select("key", F.col("x.place").alias("place_2"), F.col("x.node").alias("b"), F.col("x.size").alias("size_2"))
    starred = lists.withColumnRenamed("node", "a").join(first, "key").filter("a != b").filter(_may_link(percent))
    links = stored(_links(starred, docs, signed, words, percent), "similar-pairs")

    rooted = lists.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("key")
    open_lists = stored(rooted.join(split, "key", "left_semi"), "open-lists")
    others = open_lists.select("key", *(F.col(c).alias(n) for c, n in (("node", "b"), ("size", "size_2"), ("place", "place_2"), ("root", "root_2"))))
    apart = open_lists.withColumnRenamed("node", "a").join(others, "key").filter((F.col("a") < F.col("b")) & (F.col("root") != F.col("root_2"))).filter(_may_link(percent))
    roots = components(links.unionByName(_links(apart, docs, signed, words, percent)))

    filled = signed.filter("n_shingles > 0").select("doc_id", "n_shingles", "node")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("first")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = nodes.join(least, "root").select("node", "component_id")
    empty = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(classes, "node").select("doc_id", "n_shingles", "component_id").unionByName(empty)
