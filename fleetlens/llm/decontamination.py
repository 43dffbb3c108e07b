"""Benchmark decontamination: find and remove passages of test items in a corpus.

Every shard of texts gets an FM-index of its words. All phrases of the benchmark
are searched in it backward at once, and what they cover is merged into spans.
Words that no test item uses can't be part of a match: they only separate the
passages that are indexed. Texts never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored
from fleetlens.llm.fm_index import FmIndex

#: Text of a shard, and of a block of test items that tasks get at once, in bytes.
SHARD_BYTES, BLOCK_BYTES = 4 << 20, 8 << 20
SPANS = "array<struct<first_word:long,end_word:long,first_byte:long,end_byte:long>>"


@dataclass
class Phrases:
    """Distinct windows of test items as rows of word numbers (from 1), each one's length, and the items they come from."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str]


def phrases(items: pa.Table, window: int) -> Phrases:
    """Windows of ``window`` consecutive words of every item; an item of fewer words is one window."""
    texts = items.column("text").combine_chunks()
    rows, owners = [], []
    for chunk in arrays.chunks(texts):
        starts, ends, bounds = arrays.word_spans(chunk, arrays.ALPHANUMERIC)
        hashes = arrays.word_hashes(arrays.LOWER[chunk.data], starts, ends)
        for item, (first, last) in enumerate(zip(bounds[:-1], bounds[1:]), chunk.first):
            for at in range(first, max(first + (last > first), last - window + 1)):
                rows.append(hashes[at : min(at + window, last)])
                owners.append(item)
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *rows]))
    padded = np.zeros((len(rows), window + 1), np.int64)
    for row, words in zip(padded, rows):
        row[: len(words)], row[window] = np.searchsorted(vocabulary, words) + 1, len(words)
    distinct, of = np.unique(padded, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([of.reshape(-1), np.array(owners, np.int64)], 1), axis=0)
    names = [str(x) for x in items.column("item_id").to_pylist()]
    return Phrases(vocabulary, distinct[:, :window], distinct[:, window], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1], names)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count, one after another."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def occurrences(hashes: np.ndarray, bounds: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence in texts whose words have ``hashes``; ``bounds`` are the texts' first words."""
    none = np.empty(0, np.int64)
    if not len(wanted.windows) or not len(hashes):
        return none, none
    at = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    symbols = np.where(wanted.vocabulary[at] == hashes, at + 1, 0)
    # Runs of words that items use, within one text and long enough for the shortest window.
    known = symbols > 0
    first = known & np.concatenate([[True], ~known[:-1]])
    first[bounds[bounds < len(known)]] = known[bounds[bounds < len(known)]]
    starts = np.flatnonzero(first)
    ends = np.minimum(np.append(starts[1:], len(known)), np.append(np.flatnonzero(~known), len(known))[np.searchsorted(np.flatnonzero(~known), starts)])
    long_enough = ends - starts >= wanted.lengths.min()
    starts, lengths = starts[long_enough], (ends - starts)[long_enough]
    if not len(starts):
        return none, none
    places = _ranges(starts, lengths + 1)
    ending = np.cumsum(lengths + 1) - 1
    text = symbols[np.minimum(places, len(symbols) - 1)] + 1
    text[ending], text[-1] = 1, 0
    index = FmIndex(text)
    low, high = index.search(wanted.windows + 1, wanted.lengths)
    return places[index.locate(_ranges(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def _search(wanted: Phrases, batch: pa.RecordBatch) -> Iterator[tuple[int, list, set]]:
    """For every text: number of words, covered spans, and names of the items found."""
    for chunk in arrays.chunks(batch.column("text"), SHARD_BYTES):
        starts, ends, bounds = arrays.word_spans(chunk, arrays.ALPHANUMERIC)
        hashes = arrays.word_hashes(arrays.LOWER[chunk.data], starts, ends)
        at, window = occurrences(hashes, bounds, wanted)
        depth = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + wanted.lengths[window], -1)
        inside = np.cumsum(depth)[:-1] > 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[bounds[bounds < len(inside)]] = inside[bounds[bounds < len(inside)]]
        first = np.flatnonzero(opens)
        text_of = np.searchsorted(bounds, first, "right") - 1
        outside = np.append(np.flatnonzero(~inside), len(inside))
        last = np.minimum(outside[np.searchsorted(outside, first)], bounds[text_of + 1])
        spans: dict[int, list] = {}
        for text, a, b in zip(text_of, first, last):
            base, zero = bounds[text], chunk.offsets[text]
            spans.setdefault(int(text), []).append((int(a - base), int(b - base), int(starts[a] - zero), int(ends[b - 1] - zero)))
        found: dict[int, set] = {}
        for text, w in np.unique(np.stack([np.searchsorted(bounds, at, "right") - 1, window], 1), axis=0):
            found.setdefault(int(text), set()).update(wanted.names[i] for i in wanted.items[wanted.first_item[w] : wanted.first_item[w + 1]])
        for text in range(len(bounds) - 1):
            yield int(bounds[text + 1] - bounds[text]), spans.get(text, []), found.get(text, set())


def _merged(spans: list[tuple]) -> list[tuple]:
    """Spans without overlaps, in order; those that touch stay apart only if a word lies between them."""
    out: list[tuple] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            if span[1] > out[-1][1]:
                out[-1] = (out[-1][0], span[1], out[-1][2], span[3])
        else:
            out.append(span)
    return out


def find_items(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """``docs`` (with a text column) plus ``overlap``: n_words, the spans that windows of
    ``benchmark`` items (item_id, text) cover, in words and bytes, and the items' ids, sorted as text.

    Words are runs of letters and digits, with A-Z read as a-z. Null texts have no
    words, items without words match nothing, and items with one id count once. Items are
    sent to tasks in blocks of bounded size, one pass over the texts for each block.
    An input column named ``overlap`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    columns = [c for c in docs.columns if c != "overlap"]
    kind = f"struct<n_words:long,spans:{SPANS},items:array<string>>"
    found = docs.select(*(F.col(f"`{c}`") for c in columns), F.lit(None).cast(kind).alias("overlap"))
    schema = found.schema
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        wanted = phrases(benchmark.filter(own).select("item_id", "text").toArrow(), window)

        def search(batches: Iterator[pa.RecordBatch], wanted: Phrases = wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for (n, spans, items), old in zip(_search(wanted, batch), batch.column("overlap").to_pylist()):
                    if old:
                        spans = spans + [tuple(x.values()) for x in old["spans"]]
                        items = items | set(old["items"])
                    rows.append({"n_words": n, "spans": [dict(zip(("first_word", "end_word", "first_byte", "end_byte"), x)) for x in _merged(spans)], "items": sorted(items)})
                place = batch.schema.get_field_index("overlap")
                yield batch.set_column(place, batch.schema.field(place), pa.array(rows, batch.schema.field(place).type))

        found = map_batches(found if not block else stored(found, "overlaps"), search, schema)
    return found


def overlap_report(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit (words covered), n_items,
    items_sha256 (of the comma-joined ids), contaminated, and the spans."""
    found = find_items(docs.select("doc_id", "text"), benchmark, window=window).select("doc_id", "overlap.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def remove_items(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """``docs`` without the passages that windows of ``benchmark`` items cover. A line
    break takes each one's place; texts without any stay as they are, null included."""
    raw = F.col("text").cast("binary")
    pieces = F.transform(
        F.concat(F.array(F.lit(0).cast("long")), F.transform("overlap.spans", lambda s: s["end_byte"])),
        lambda start, i: F.substring(raw, start.cast("int") + 1, (F.coalesce(F.get("overlap.spans", i)["first_byte"], F.octet_length(raw)) - start).cast("int")).cast("string"),
    )
    found = find_items(docs, benchmark, window=window)
    kept = F.when(F.size("overlap.spans") > 0, F.array_join(pieces, "\n")).otherwise(F.col("text"))
    return found.withColumn("text", kept).select(*(F.col(f"`{c}`") for c in docs.columns))
