"""How text filters interact: what every order of five filters keeps, removes and loses.

A document that fails some filters survives exactly those sets of filters that hold none
of them. There are 32 sets of five filters, so a document is one 32-bit word with a bit for
each set it survives. The sum of these words, bit by bit, is all that any order needs: what
is kept after some filters is the count of their set. Words are summed with carry-save
adders, which turn three words of one weight into two, so most of the work is on whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored

#: Under 200 words; under half of them distinct; over 3 % capitals; one of the marks; equal to an earlier text.
FILTERS = "ABCDE"
MARKS = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
COPY = 1 << FILTERS.index("E")
#: The word of a document by the filters it fails, as bits.
SURVIVAL = np.array([sum(1 << kept for kept in range(32) if not kept & failed) for failed in range(32)], np.uint32)
#: Rows without doc_id count as coming after all others.
LAST = (1 << 63) - 1
#: Documents that the counts are about; the last two are those a filter should keep, and should remove.
CLASSES = ("all", "good", "toxic")


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of these 32-bit words have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        bits = np.unpackbits(words.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried), 2 * weight
    return counts


def _failures(chunk: arrays.Chunk) -> np.ndarray:
    """Which of the first four filters each text fails, as bits."""
    starts, ends, bounds = arrays.word_spans(chunk, arrays.SPACED)
    words, texts = np.diff(bounds), np.arange(len(bounds) - 1)
    text_of = np.repeat(texts, words)
    by_text = arrays.span_hashes(chunk.data, starts, ends) ^ arrays.mixed(text_of.astype(np.uint64) * np.uint64(arrays.BASE))
    distinct = np.bincount(text_of[np.unique(by_text, return_index=True)[1]], minlength=len(texts))

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(found)])[chunk.offsets])

    characters = per_text((chunk.data & 0xC0) != 0x80)
    failed = [words < 200, 100 * distinct < 50 * words, 100 * per_text(CAPITALS[chunk.data]) > 3 * characters, per_text(MARKS[chunk.data]) > 0]
    return sum(f.astype(np.int8) << k for k, f in enumerate(failed))


def filter_failures(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``part`` (its lang) and ``failed``: bit k is set if it fails filter k of FILTERS.

    Whether a text is a copy takes one row of ids and hashes a document, not its text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = np.concatenate([np.empty(0, np.int8), *map(_failures, arrays.chunks(batch.column(2)))])
            texts = (blake2b(text.as_buffer() if text.is_valid else b"", digest_size=16).digest() for text in batch.column(2).cast(pa.large_binary()))
            digests = np.frombuffer(b"".join(texts), np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc_id": batch.column(0), "part": batch.column(1), "failed": failed.astype(np.int32), "high": digests[:, 0].copy(), "low": digests[:, 1].copy()})

    columns = (F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = stored(map_batches(docs.select(*columns), judge, "doc_id long, part string, failed int, high long, low long"), "filter-failures")
    first = judged.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    marked = judged.join(first, ["doc_id", "high", "low"], "left")
    return marked.select("doc_id", "part", F.col("failed").bitwiseOR(F.coalesce("first", F.lit(COPY))).alias("failed"))


def survivors(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` and ``counts``: for each of CLASSES, how many documents survive each of the 32 sets of filters."""
    known = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = failures.join(known, "doc_id", "left").select("part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            part, words = parts.indices.to_numpy(), SURVIVAL[batch.column(1).to_numpy()]
            members = (np.ones(len(part), bool), batch.column(2).to_numpy() == 1, batch.column(3).to_numpy() == 1)
            order = np.argsort(part, kind="stable")
            groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
            for rows in groups:
                counts = np.concatenate([positional_counts(words[rows[member[rows]]]) for member in members])
                yield pa.record_batch({"part": pa.array([parts.dictionary[part[rows[0]]].as_py()] * 96), "place": np.arange(96, dtype=np.int32), "n": counts})

    sums = map_batches(labelled, count, "part string, place int, n long").groupBy("part", "place").agg(F.sum("n").alias("n"))
    return sums.groupBy("part").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "n"))), lambda x: x["n"]).alias("counts"))


def _orders() -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """For every step of every order of the filters: the order, its filter, and the sets of filters before and after it."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = np.array([[FILTERS.index(f) for f in order] for order in orders])
    after = np.cumsum(1 << steps, axis=1)
    return [order for order in orders for _ in FILTERS], steps.ravel(), (after - (1 << steps)).ravel(), after.ravel()


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (a lang of ``docs``, null as empty text), order of the filters and step.

    ``kept`` and ``removed`` are the documents after and at the step, ``redundant`` those that fail
    its filter but went earlier, ``unique_fails`` those that fail no other filter, ``good_lost``
    and ``toxic_lost`` the removed ones that ``labels`` (doc_id, quality, toxic) marks, and
    ``shapley`` what the filter removes over all orders.

    A null text is an empty one. Rows that repeat a doc_id with its text are no copies of each
    other; a row without doc_id comes after all others. If a doc_id has several labels, one
    that says 1 counts. Without documents there are no rows; other columns are ignored.
    """
    order, filter_, before, after = _orders()
    alone, every = 1 << filter_, (1 << len(FILTERS)) - 1

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept = np.array(counts, np.int64).reshape(3, 32)
                removed = kept[:, before] - kept[:, after]
                total = np.bincount(filter_, removed[0]).astype(np.int64)
                yield pa.record_batch(
                    {
                        "part": pa.array([part] * len(order), pa.string()),
                        "filter_order": order,
                        "step": np.tile(np.arange(1, 6, dtype=np.int32), len(order) // 5),
                        "kept": kept[0, after],
                        "removed": removed[0],
                        "redundant": kept[0, 0] - kept[0, alone] - removed[0],
                        "unique_fails": kept[0, every - alone] - kept[0, every],
                        "good_lost": removed[1],
                        "toxic_lost": removed[2],
                        "shapley": total[filter_],
                    }
                )

    counts = survivors(filter_failures(docs), labels)
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return map_batches(counts, report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
