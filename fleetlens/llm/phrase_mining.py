"""Phrases whose words stand together more often than apart, counted with weighted automata.

Texts are cut into shards, and each shard's sorted runs of up to three words become an
acyclic automaton: a path is a run, its weight the count, and states with the same
continuations are one. Runs that start with the same two words belong to one prefix range,
wherever they occur; the automata of a range are united and their weights summed. The paths
that reach the least count are the candidates. Composing these with the counts of their
parts, a join on the part, gives what the score needs.

A run with a rare word is rare, so words are counted first and shards leave out runs
that hold one whose count is too small. They look words up in a bit array of fixed
size; a word that shares a frequent one's bit is kept, which costs time and no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored
from fleetlens.session import ship_with_tasks

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
LETTERS = ~(BREAKS | np.isin(np.arange(256), list(b" \t")))
#: Bytes of text in one shard automaton, and in one prefix range.
SHARD_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
#: Runs that are sorted at a time, which takes about 100 bytes for each.
SORTED_RUNS = 1 << 18
#: Cells in which the pairs of words of a prefix range are counted.
CELLS = 1 << 20
#: Bits of the array of frequent words (8 MB), and how many of them one row holds.
BITS, ROW_BITS = 1 << 26, 1 << 15

COUNTS = "lang string, word string, symbol long, n long"
AUTOMATON = "lang string, range int, first array<long>, second array<long>, state array<int>, size array<int>, third array<long>, n array<int>"
PATHS = "lang string, first long, second long, third long, n long, pair long"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language (lang, text), SHARD_BYTES at a time."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).take(pa.array(np.flatnonzero(langs.indices.to_numpy() == k)))
            for shard in arrays.chunks(texts, SHARD_BYTES):
                yield lang, texts.slice(shard.first, shard.last - shard.first)


def _lowered(texts: pa.Array) -> Iterator[arrays.Chunk]:
    """A shard's texts in small chunks, as what is derived from a chunk is many times as large, with A-Z in lower case."""
    for chunk in arrays.chunks(texts):
        chunk.data = arrays.LOWER[chunk.data]
        yield chunk


def _lists(flat: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat, kind))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def word_counts(texts: DataFrame) -> DataFrame:
    """Count of every word of ``texts`` (lang, text) by language, with its 64-bit symbol."""

    def distinct(chunk: arrays.Chunk) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        starts, ends, _ = arrays.word_spans(chunk, LETTERS)
        symbols, where, counts = np.unique(arrays.word_hashes(chunk.data, starts, ends), return_index=True, return_counts=True)
        sizes = ends[where] - starts[where]
        letters = chunk.data[_ranges(starts[where], sizes)]
        ends_at = np.append(0, np.cumsum(sizes)).astype(np.int64)
        return symbols, counts, pa.LargeStringArray.from_buffers(len(symbols), pa.py_buffer(ends_at), pa.py_buffer(letters)).cast(pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in _shards(batches):
            symbols, counts, words = zip(*map(distinct, _lowered(shard)))
            symbols, where, same = np.unique(np.concatenate(symbols), return_index=True, return_inverse=True)
            n = np.zeros(len(symbols), np.int64)
            np.add.at(n, same, np.concatenate(counts))
            yield pa.record_batch({"lang": pa.array([lang] * len(symbols), pa.string()), "word": pa.concat_arrays(words).take(pa.array(where)), "symbol": symbols.view(np.int64), "n": n})

    return map_batches(texts, count, COUNTS).groupBy("lang", "word", "symbol").agg(F.sum("n").alias("n"))


def _frequent_bits(words: DataFrame) -> np.ndarray:
    """Bits (by the low bits of the symbol) of the words in ``words``: at most BITS / 8 bytes, in rows of ROW_BITS."""
    place = F.col("symbol").bitwiseAND(F.lit(BITS - 1))
    rows = words.select((place / ROW_BITS).cast("int").alias("row"), (place % ROW_BITS).alias("bit")).groupBy("row").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))
    bits = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, found in rows.toLocalIterator():
        bits[row] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _runs(chunk: arrays.Chunk, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First, second and third symbol (0 where the run ends before) of every run of two or three frequent words."""
    starts, ends, bounds = arrays.word_spans(chunk, LETTERS)
    symbols = arrays.word_hashes(chunk.data, starts, ends)
    place = symbols & np.uint64(BITS - 1)
    known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    piece = np.cumsum(BREAKS[chunk.data])[starts] + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    joined = (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
    at = np.flatnonzero(joined)
    longer = np.append(joined, [False, False])[at + 1]
    third = np.where(longer, np.append(symbols, np.uint64(0))[np.minimum(at + 2, len(symbols))], np.uint64(0))
    return symbols[at], symbols[at + 1], third


def _part(first: np.ndarray, second: np.ndarray, parts: int, seed: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of a hash each pair of words falls in."""
    place = arrays.mixed(first * np.uint64(arrays.MIX_1) + second + np.uint64(seed)) >> np.uint64(32)
    return (place * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def build_automata(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, ranges: int, seed: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Automata of sorted distinct runs with their counts, one for each prefix range that has any.

    The first two words lead to a state, whose arcs are the third words with their weights. States
    with equal arcs are kept once. Columns come as values and their number in each range.
    """
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(first)))
    part = _part(first[begin], second[begin], ranges, seed)
    arcs = arrays.mixed(third * np.uint64(arrays.MIX_2) + n.astype(np.uint64))
    content = arrays.mixed(np.add.reduceat(arcs, begin) + size.astype(np.uint64)) ^ arrays.mixed(part.astype(np.uint64) + np.uint64(1))
    _, kept, state = np.unique(content, return_index=True, return_inverse=True)
    by_part = np.argsort(part[kept], kind="stable")
    number = np.empty(len(kept), np.int64)
    number[by_part] = np.arange(len(kept))
    kept = kept[by_part]
    order = np.argsort(part, kind="stable")
    found, pairs = np.unique(part, return_counts=True)
    states = np.bincount(part[kept], minlength=ranges)[found]
    within = number[state[order]] - np.repeat(np.cumsum(states) - states, pairs)
    arcs_at = _ranges(begin[kept], size[kept])
    arc_counts = np.add.reduceat(size[kept], np.cumsum(states) - states)
    return {
        "range": (found, np.ones(len(found), np.int64)),
        "first": (first[begin][order], pairs),
        "second": (second[begin][order], pairs),
        "state": (within, pairs),
        "size": (size[kept], states),
        "third": (third[arcs_at], arc_counts),
        "n": (n[arcs_at], arc_counts),
    }


def sum_runs(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct runs in order, with the sum of their counts."""
    order = np.lexsort((third, second, first))
    first, second, third = first[order], second[order], third[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1]) | (third[1:] != third[:-1])
    begin = np.flatnonzero(new)
    sums = np.diff(np.append(begin, len(first))) if n is None else np.add.reduceat(n[order], begin)
    return first[begin], second[begin], third[begin], sums


def frequent_paths(texts: DataFrame, frequent: np.ndarray, ranges: int, least: int) -> DataFrame:
    """Runs of two words (``third`` is 0) and three that occur ``least`` times or more, with their
    count ``n`` and that of their first two words, ``pair``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"first": pa.int64(), "second": pa.int64(), "third": pa.int64(), "state": pa.int32(), "size": pa.int32(), "n": pa.int32()}
        signed = lambda x: x.view(np.int64) if x.dtype == np.uint64 else x
        for lang, shard in _shards(batches):
            runs = [np.concatenate(x) for x in zip(*(_runs(chunk, frequent) for chunk in _lowered(shard)))]
            seed, slices = sum(lang.encode()), len(runs[0]) // SORTED_RUNS + 1
            # Slices are ranges of the same hash, so few prefix ranges are in two of them.
            slice_of = _part(*runs[:2], slices, seed)
            for k in range(slices):
                mine = np.flatnonzero(slice_of == k)
                if not len(mine):
                    continue
                built = build_automata(*sum_runs(*(x[mine] for x in runs)), ranges, seed)
                parts, _ = built.pop("range")
                columns = {name: _lists(signed(built[name][0]), built[name][1], kinds[name]) for name in ("first", "second", "state", "size", "third", "n")}
                yield pa.record_batch({"lang": pa.array([lang] * len(parts), pa.string()), "range": parts.astype(np.int32), **columns})

    def automata(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """First and second word and state of every pair, and size and arcs of every state, of a few automata at a time."""
        for batch in table.to_batches():
            arcs = len(batch.column("third").flatten())
            for few in arrays.slices([batch], SORTED_RUNS * batch.num_rows // max(arcs, 1) + 1):
                first, second, state, size, third, n = (few.column(c).flatten().to_numpy() for c in ("first", "second", "state", "size", "third", "n"))
                pairs, states = (few.column(c).value_lengths().to_numpy() for c in ("state", "size"))
                yield first.view(np.uint64), second.view(np.uint64), state + np.repeat(np.cumsum(states) - states, pairs), size, third, n

    def frequent_runs(first: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        first, second, third, n = sum_runs(first, second, third, n)
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        begin = np.flatnonzero(new)
        pair = np.add.reduceat(n, begin)
        of_pair = np.repeat(pair, np.diff(np.append(begin, len(first))))
        long, short = (n >= least) & (third != 0), pair >= least
        both = lambda x, y: np.concatenate([x[long], y[short]])
        return both(first, first[begin]), both(second, second[begin]), both(third, np.zeros_like(pair)), both(n, pair), both(of_pair, pair)

    def unite(table: pa.Table) -> pa.Table:
        # A run is no more frequent than its first two words. Pairs are counted in cells first, which some
        # share, and only the runs of those whose cell reaches the least count are written out and sorted.
        cells = np.zeros(CELLS, np.int64)
        for first, second, state, size, _, n in automata(table):
            np.add.at(cells, _part(second, first, CELLS, 0), np.add.reduceat(n, np.cumsum(size) - size, dtype=np.int64)[state])
        flat = [[np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64)]]
        for first, second, state, size, third, n in automata(table):
            kept = np.flatnonzero(cells[_part(second, first, CELLS, 0)] >= least)
            sizes = size[state[kept]]
            at = _ranges((np.cumsum(size) - size)[state[kept]], sizes)
            flat.append([np.repeat(first[kept], sizes), np.repeat(second[kept], sizes), third[at], n[at].astype(np.int64)])
        runs = [np.concatenate(x) for x in zip(*flat)]
        del flat
        slices = len(runs[0]) // SORTED_RUNS + 1
        slice_of = _part(runs[1], runs[0], slices, 0)
        sliced = (np.flatnonzero(slice_of == k) for k in range(slices))
        found = [frequent_runs(*(x[mine] for x in runs)) for mine in sliced if len(mine)]
        first, second, third, n, pair = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64),) * 5
        lang = table.column("lang")[0].as_py()
        return pa.table({"lang": pa.array([lang] * len(n), pa.string()), "first": first.view(np.int64), "second": second.view(np.int64), "third": third, "n": n, "pair": pair})

    shards = map_batches(texts, build, AUTOMATON)
    ship_with_tasks()
    return stored(shards.groupBy("lang", "range").applyInArrow(unite, PATHS), "frequent-phrases")


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def collocations(docs: DataFrame, *, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of every language of ``docs`` (lang, text): lang,
    rank, phrase, a, l, r, n and score.

    Pieces end at ``.,;:!?`` and line ends, words at spaces and tabs, and A-Z count as a-z. ``a`` is
    the phrase's count, at least ``least``; ``l`` and ``r`` are those of the two parts at its weakest
    cut, ``n`` is that of all words, and the score floor(1000000 a a / (l r)), exact to any size. A
    phrase goes if a longer candidate holds it and has ``inside`` percent of its count. Equal scores
    are ordered by count, then phrase. A null lang is ``und``, a null text has no words, repeated
    rows count each, and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(texts), "word-counts")
    common = words.filter(F.col("n") >= least)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    paths = frequent_paths(texts, _frequent_bits(common), size // RANGE_BYTES + 1, least)

    word = lambda k, place: common.select("lang", F.col("symbol").alias(place), F.col("word").alias(f"word_{k}"), F.col("n").alias(f"n_{k}"))
    pairs = paths.filter("third = 0").select("lang", "first", "second", "n")
    rests = pairs.toDF("lang", "second", "third", "rest")
    triples = paths.filter("third != 0").join(rests, ["lang", "second", "third"])
    share = lambda whole: 100 * F.col("n") >= inside * F.col(whole)
    held = triples.filter(share("pair")).select("lang", "first", "second").union(triples.filter(share("rest")).select("lang", "second", "third"))
    pairs = pairs.join(held.distinct(), ["lang", "first", "second"], "left_anti")

    cut = lambda k, left, right: F.struct(F.expr(f"CAST(1000000 AS DECIMAL(7,0)) * a * a DIV ({left} * {right})").alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
    exact = lambda *names: [_exact(name).alias(name) for name in names]
    two = pairs.join(word(1, "first"), ["lang", "first"]).join(word(2, "second"), ["lang", "second"])
    two = two.select("lang", F.concat_ws(" ", "word_1", "word_2").alias("phrase"), _exact("n").alias("a"), *exact("n_1", "n_2"))
    two = two.select("lang", "phrase", "a", cut(1, "n_1", "n_2").alias("cut"))
    three = triples.join(word(1, "first"), ["lang", "first"]).join(word(2, "second"), ["lang", "second"]).join(word(3, "third"), ["lang", "third"])
    three = three.select("lang", F.concat_ws(" ", "word_1", "word_2", "word_3").alias("phrase"), _exact("n").alias("a"), *exact("n_1", "n_3", "pair", "rest"))
    three = three.select("lang", "phrase", "a", F.least(cut(1, "n_1", "rest"), cut(2, "pair", "n_3")).alias("cut"))

    scored = two.union(three).select("lang", "phrase", F.col("a").cast("long"), F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "cut.score")
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    # Each of 32 parts of a language keeps its best first, so no task ranks all of its phrases.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(32))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
