"""Removal of passages that repeat across or within texts, exact to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier. Equal
strings share their anchor, the least hash of the short strings inside them, so texts
are cut into runs of windows with one anchor, and runs meet by anchor. Equal runs
settle at once: all but the first go. Where different runs with one anchor are too long
to compare together, they are cut anew by anchors of longer strings, which fewer of them
share. The others are compared window by window: their suffixes are sorted into a Burrows-Wheeler
transform, and breadth-first backward extension of its intervals derives the common
prefixes of neighbours by increasing value. It stops at ``length``; neighbours without
a value by then start with equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored, with_ids
from fleetlens.llm.fm_index import suffix_order

#: Bytes of the strings whose hashes give a window its anchor, and of those that part crowded anchors in turn. The last is the window.
SEEDS = (24, 50, 75)
#: Bytes of different runs with one anchor that are compared together; more are parted by the next seed.
CROWD = 1 << 18
#: Bytes of texts or runs that are worked on together; arrays made from them take about 100 times that.
BLOCK_BYTES = 1 << 18

RUN = "anchor long, digest long, doc_id long, start int, windows int, twice boolean, later boolean"
SETTLED = "anchor long, doc_id long, start int, windows int, state string"


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _runs(chunk: arrays.Chunk, length: int, seed: int) -> dict[str, np.ndarray]:
    """All runs of consecutive windows with one anchor: text, start in the text, number of windows,
    anchor, whether it occurs twice (else the run can't repeat itself), and hash of the bytes."""
    sizes = np.maximum(np.diff(chunk.offsets) - length + 1, 0)
    at = _ranges(chunk.offsets[:-1], sizes)
    if not len(at):
        return {k: np.empty(0, np.int64) for k in ("twice", "text", "start", "windows", "anchor", "digest")}
    places = np.arange(len(chunk.data) - seed + 1)
    hashes, width = arrays.span_hashes(chunk.data, places, places + seed), length - seed + 1
    least, reach = hashes, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[: len(least) - reach], least[reach:]), 2 * reach
    anchor = np.minimum(least[at], least[at + width - reach])
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    new[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    new |= seed == length
    first = np.flatnonzero(new)
    windows, begin = np.diff(np.append(first, len(at))), at[first]
    text = np.searchsorted(chunk.offsets, begin, "right") - 1
    digest = arrays.span_hashes(chunk.data, begin, begin + windows + length - 1)
    inside = windows + length - seed
    holds = hashes[_ranges(begin, inside)] == np.repeat(anchor[first], inside)
    twice = np.add.reduceat(holds, np.cumsum(inside) - inside, dtype=np.int64) > 1
    return {"twice": twice, "text": text, "start": begin - chunk.offsets[text], "windows": windows, "anchor": anchor[first].view(np.int64), "digest": digest.view(np.int64)}


def _combined(runs: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """All ``runs`` as one set, in which those equal to an earlier one are ``later``, too. Later ones that follow each other in a text are joined."""
    run = {k: np.concatenate([r[k] for r in runs]) for k in runs[0]}
    open_ = np.flatnonzero(~run["later"])
    open_ = open_[np.lexsort([run[k][open_] for k in ("start", "doc_id", "digest", "anchor")])]
    again = _after_first({k: run[k][open_] for k in ("start", "doc_id", "digest", "anchor")})
    later = np.append(np.flatnonzero(run["later"]), open_[again])
    later = later[np.lexsort((run["start"][later], run["doc_id"][later]))]
    doc_id, start = run["doc_id"][later], run["start"][later]
    end = start + run["windows"][later]
    first = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1])])[: len(later)])
    joined = {k: v[later[first]] for k, v in run.items()} | {"later": np.ones(len(first), bool)}
    if len(first):
        joined["windows"] = np.maximum.reduceat(end, first) - start[first]
    return {k: np.append(v[open_[~again]], joined[k]) for k, v in run.items()}


def _find_runs(length: int, seed: int):
    """Runs of a task's texts, or parts of texts from ``start``. With a seed of ``length`` each window is a run.
    Of equal runs only a batch's first must meet others; the rest are ``later`` already, and take one row for each stretch of text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(batch.column(0).is_valid())
            ids, begins = known.column(0).to_numpy(), known.column(2).to_numpy()
            found = []
            for chunk in arrays.chunks(known.column(1), BLOCK_BYTES):
                run = _runs(chunk, length, seed)
                text = chunk.first + run.pop("text")
                found.append(_combined([run | {"doc_id": ids[text], "start": run["start"] + begins[text], "later": np.zeros(len(text), bool)}]))
            if not found:
                continue
            run = _combined(found)
            yield pa.record_batch(
                {
                    "anchor": run["anchor"],
                    "digest": run["digest"],
                    "doc_id": run["doc_id"],
                    "start": run["start"].astype(np.int32),
                    "windows": run["windows"].astype(np.int32),
                    "twice": run["twice"].astype(bool),
                    "later": run["later"],
                }
            )

    return find


def _after_first(run: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each of these sorted runs has an equal one at an earlier place."""
    new = np.ones(len(run["anchor"]), bool)
    new[1:] = (run["anchor"][1:] != run["anchor"][:-1]) | (run["digest"][1:] != run["digest"][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (run["doc_id"] != run["doc_id"][first]) | (run["start"] != run["start"][first])


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Batches sorted by their first column, regrouped so that no value of it is split."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.nbytes for b in kept) < least:
            continue
        table = pa.Table.from_batches(kept)
        key = table.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield table.slice(0, cut)
            kept = table.slice(cut).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort runs that met by anchor into removed ones, ones to compare, and ones whose anchor is too crowded for that."""
    for table in _whole_groups(batches, BLOCK_BYTES):
        run = {k: table.column(k).to_numpy() for k in ("anchor", "digest", "doc_id", "start", "windows")}
        later = table.column("later").to_numpy()
        removed = later | _after_first(run)
        group = np.concatenate([[0], np.cumsum(run["anchor"][1:] != run["anchor"][:-1])])
        kinds = np.bincount(group[~removed], minlength=group[-1] + 1)[group]
        compared = ~removed & ((kinds > 1) | table.column("twice").to_numpy())
        size = np.bincount(group, compared * (run["windows"] + length - 1.0))[group]
        state = np.where(removed, "removed", np.where(size > CROWD, "crowded", "compared"))
        keep = removed | compared
        yield pa.record_batch({k: run[k][keep] for k in ("anchor", "doc_id", "start", "windows")} | {"state": pa.array(state[keep], pa.string())})


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in sorted ``order``, the length of the prefix it shares with the one before, or -1 if that is ``limit`` or more.

    An interval holds the suffixes that start with one string. Putting each symbol that
    precedes them in front gives the intervals of longer strings; an end of one that has
    no value yet gets the length of the shorter string, and only such intervals go on.
    """
    n = len(symbols)
    last = symbols[order - 1]
    by_symbol = np.argsort(last, kind="stable")
    moved = np.empty(n, np.int64)
    moved[by_symbol] = np.arange(n)
    same = last[by_symbol[1:]] == last[by_symbol[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]
    shared = np.full(n + 1, -1)
    low, high = np.array([0]), np.array([n])
    for value in range(limit):
        rows = _ranges(low, high - low)
        ends, begins = np.repeat(high, high - low), np.repeat(low, high - low)
        new_high = np.sort(moved[rows[following[rows] >= ends]]) + 1
        new_low = np.sort(moved[rows[preceding[rows] < begins]])
        open_ = shared[new_high] < 0
        low, high = new_low[open_], new_high[open_]
        shared[high] = value
        if not len(low):
            break
    shared[0] = 0
    return shared[:n]


def repeated_spans(texts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_id, first byte and end of the parts of ``texts`` (pieces of documents, from ``starts``) that repeat an earlier window."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int64) + 2
    begins = np.cumsum(sizes + 1) - sizes - 1
    data[begins + sizes], data[-1] = 1, 0
    order = suffix_order(data, length + 28)
    group = np.cumsum(common_prefixes(data, order, length) >= 0)
    piece = np.searchsorted(begins, order, "right") - 1
    whole = order + length <= begins[piece] + sizes[piece]
    order, group, piece = order[whole], group[whole], piece[whole]
    place = starts[piece] + order - begins[piece]
    by_place = np.lexsort((place, doc_ids[piece], group))
    order, group, piece, place = order[by_place], group[by_place], piece[by_place], place[by_place]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], group[1:] != group[:-1]]), np.arange(len(group)), 0))
    again = (doc_ids[piece] != doc_ids[piece[first]]) | (place != place[first])
    at = np.sort(order[again])
    if not len(at):
        return np.empty(0, np.int64), at, at
    opens = np.concatenate([[True], at[1:] > at[:-1] + length])
    first, last = at[opens], at[np.append(np.flatnonzero(opens)[1:] - 1, len(at) - 1)]
    piece = np.searchsorted(begins, first, "right") - 1
    return doc_ids[piece], starts[piece] + first - begins[piece], starts[piece] + last - begins[piece] + length


def repeated_passages(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """doc_id and ``spans`` (first byte and end, sorted, apart) of what repeats in ``docs`` (doc_id, text), for documents with any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(arrays.slices(batches, 500), BLOCK_BYTES):
            found = repeated_spans(table.column("part").to_pylist(), table.column("doc_id").to_numpy(), table.column("start").to_numpy().astype(np.int64), length)
            yield pa.record_batch(dict(zip(("doc_id", "first", "end"), found)))

    spans, parts = [], docs.select("doc_id", "text", F.lit(0).alias("start"))
    for seed in (*(seed for seed in SEEDS if seed < length), length):
        # Runs that are later already only pass through, so they are dealt out evenly.
        key = F.when(F.col("later"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
        dealt = map_batches(parts, _find_runs(length, seed), RUN).withColumn("anchor", key).repartition("anchor")
        settled = stored(map_batches(dealt.sortWithinPartitions("anchor", "digest", "doc_id", "start"), partial(_settle, length=length), SETTLED), "settled-runs")
        end = (F.col("start") + F.col("windows") + length - 1).cast("long")
        spans.append(settled.filter("state = 'removed'").select("doc_id", F.col("start").cast("long").alias("first"), end.alias("end")))

        open_ = settled.filter("state != 'removed'")
        wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "state")).alias("runs"))
        texts = with_ids(docs.select("doc_id", "text"), open_).join(wanted, "doc_id").select("doc_id", "runs", F.col("text").cast("binary").alias("raw"))
        part = F.expr(f"substring(raw, run.start + 1, run.windows + {length - 1})")
        pieces = stored(texts.select("doc_id", "raw", F.explode("runs").alias("run")).select("run.anchor", "doc_id", "run.start", "run.state", part.alias("part")), "compared-runs")
        compared = pieces.filter("state = 'compared'").select("anchor", "doc_id", "start", "part").repartition("anchor").sortWithinPartitions("anchor")
        spans.append(map_batches(compared, compare, "doc_id long, first long, end long"))
        parts = pieces.filter("state = 'crowded'").select("doc_id", "part", "start")
        if parts.isEmpty():
            break
    merged = """aggregate(sort_array(collect_list(struct(first, end))), cast(array() AS array<struct<first: bigint, end: bigint>>), (done, x) ->
        CASE WHEN size(done) = 0 OR element_at(done, -1).end < x.first THEN array_append(done, x)
        WHEN element_at(done, -1).end >= x.end THEN done
        ELSE array_append(slice(done, 1, size(done) - 1), named_struct('first', element_at(done, -1).first, 'end', x.end)) END)"""
    return stored(reduce(DataFrame.unionByName, spans).groupBy("doc_id").agg(F.expr(merged).alias("spans")), "repeated-passages")


def without_repeats(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """``docs`` (doc_id, text, and any others) plus ``dedup``: n_bytes, n_removed, n_spans,
    kept_sha256 and ``kept``, the text that stays.

    A null text counts as empty. Rows with one doc_id must share their text and don't
    count as each other's copies; rows without doc_id stay whole. If a removed span cuts
    a character, ``kept`` lacks its other bytes, too. An input column named ``dedup`` is replaced.
    """
    spans = repeated_passages(docs, length=length)
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "dedup"]
    raw = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(raw).cast("long")
    report = lambda removed, count, kept, text: F.struct(size.alias("n_bytes"), removed.alias("n_removed"), count.alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"), text.alias("kept"))
    zero = F.lit(0).cast("long")
    whole = with_ids(docs, spans, "left_anti").select(*columns, report(zero, zero, raw, F.col("text")).alias("dedup"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, at, parts = text or b"", 0, []
                for span in spans:
                    parts.append(text[at : span["first"]])
                    at = span["end"]
                kept = b"".join([*parts, text[at:]])
                rows.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans), "kept_sha256": sha256(kept).hexdigest(), "kept": "".join(p.decode(errors="ignore") for p in [*parts, text[at:]])})
            last = batch.schema.get_field_index("spans")
            yield pa.RecordBatch.from_arrays([*batch.columns[:last], pa.array(rows, kind)], [*batch.schema.names[:last], "dedup"])

    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())])
    some = with_ids(docs, spans).join(spans, "doc_id").select(*columns, "spans")
    return whole.unionByName(map_batches(some, cut, whole.schema))
