"""Packing of tokenized texts into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Pieces are placed from long to short, each into the
open sequence that meets every capacity and suits it best: the one left with the
smallest weighted norm of free capacity, or the one whose free capacity has the
largest weighted dot product with the piece. Pieces are dealt at random into
groups of bounded size, so the work is spread and only each group's last
sequences stay partly empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored
from fleetlens.session import ship_with_tasks

#: Pieces that one task packs at a time.
GROUP = 8192
#: Words that are tokenized as one line, each with this word after it, and lines that are tokenized at a time.
LINE, BAR, LINES = 256, "|", 32
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _words(chunk: arrays.Chunk) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts one after another, and where each text's begin, with the total at the end."""
    texts = pa.LargeStringArray.from_buffers(len(chunk.offsets) - 1, pa.py_buffer(chunk.offsets), pa.py_buffer(chunk.data))
    # The model reads capitals as small letters, except in its special tokens, and parts letters from what
    # follows them. Doing both here leaves fewer distinct words. İ becomes i with a dot above, which goes with what follows.
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    texts = pc.replace_substring_regex(texts, r"([^\PLİ])([!#$%&)*+,./:;=?@^-]+)(\s|$)", r"\1 \2\3")
    words = pc.ascii_split_whitespace(texts)
    return words.flatten().dictionary_encode(), np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])


def _word_ids(encode: Callable[..., list], words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of all ``words``, and where each word's begin among them and how many it has.
    Lines of words cost less than single words; words that hold a bar are tokenized alone."""
    alone = pc.match_substring(words, BAR).to_numpy(zero_copy_only=False)
    plain, lone = words.filter(pa.array(~alone)), words.filter(pa.array(alone))

    def lines() -> Iterator[list[str]]:
        yield [BAR]
        for first in range(0, len(plain), LINE * LINES):
            some = plain[first : first + LINE * LINES].to_pylist()
            yield [f" {BAR} ".join([*some[i : i + LINE], ""]) for i in range(0, len(some), LINE)]
        for first in range(0, len(lone), LINES):
            yield lone[first : first + LINES].to_pylist()

    # Encodings take about a hundred bytes an id, so only the ids outlast each call.
    bar, *found = (np.array(x.ids, np.uint32) for some in lines() for x in encode(some, add_special_tokens=False))
    count = -(-len(plain) // LINE)
    ids = np.concatenate([bar, *found])
    ends = np.flatnonzero(np.concatenate([bar, *found[:count]]) == bar[0])
    begins, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    begins[~alone], sizes[~alone] = ends[:-1] + 1, np.diff(ends) - 1
    sizes[alone] = [len(x) for x in found[count:]]
    begins[alone] = len(ids) - np.cumsum(sizes[alone][::-1])[::-1]
    return ids, begins, sizes


def token_pieces(docs: DataFrame, tokenizer: str, *, tokens: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Cut each text's ids into pieces of at most ``tokens``: doc_id, piece (from 0),
    start, length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, with
    ``keep_ids``, the ids.

    ``tokenizer`` is the path of a tokenizer file that ignores case and tokenizes runs of
    letters and of signs apart, with white space as nothing but a border and one id for a bar. ``end_id`` follows each text, so an empty or
    null text has one id. Only texts of more than ``tokens`` ids are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode = Tokenizer.from_str(model).encode_batch_fast
        for batch in batches:
            if not batch.num_rows:
                continue
            chunks = list(arrays.chunks(batch.column(1)))
            words, bounds = zip(*map(_words, chunks))
            # Each distinct word of the batch is tokenized once.
            words = pa.chunked_array(words).unify_dictionaries()
            ids, begins, sizes = _word_ids(encode, words.chunk(0).dictionary)
            for chunk, part, offsets in zip(chunks, words.chunks, bounds):
                word = part.indices.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[word])])
                rows: list[tuple] = []
                for doc_id, first, last in zip(batch.column(0)[chunk.first : chunk.last].to_pylist(), offsets[:-1], offsets[1:]):
                    own = word[first:last]
                    at = np.arange(ends[last] - ends[first]) + np.repeat(begins[own] - (ends[first:last] - ends[first]), sizes[own])
                    text = np.append(ids[at], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(text), tokens)):
                        cut_ids = text[start : start + tokens]
                        rows.append((doc_id, piece, start, len(cut_ids), crc32(cut_ids.tobytes()), *([cut_ids] if keep_ids else [])))
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.list_(pa.int64())] if keep_ids else [])]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return map_batches(docs.select("doc_id", "text"), cut, PIECE + ", ids array<long>" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece. ``capacity`` and ``weights`` are for tokens, documents and
    attention cost; weights apply to shares of the capacities. A piece over a capacity has a bin of its own."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, used = np.zeros((len(lengths), 3)), 0
    scale = weights / capacity**2
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[item], 1, float(lengths[item]) ** 2])
        rest = free[:used] - need
        fits = np.flatnonzero((rest >= 0).all(1))
        if len(fits):
            score = (rest[fits] ** 2) @ scale if rule == "norm" else -(free[fits] * need) @ scale
            chosen = fits[np.argmin(score)]
        else:
            chosen, used = used, used + 1
            free[chosen] = capacity
        bins[item], offsets[item] = chosen, capacity[0] - free[chosen, 0]
        free[chosen] -= need
    return bins, offsets


def pack(
    pieces: DataFrame,
    *,
    tokens: int = 4096,
    documents: int | None = None,
    attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
    rule: str = "norm",
) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, and any others).

    A piece goes where the least is left of the tokens, documents and attention cost (squared
    tokens) together, each as a share of its capacity and by its weight. By default only ``tokens``
    binds, since that many tokens can't exceed the other two capacities; set ``documents`` or
    ``attention`` to limit these as well. Pieces of one length go by doc_id, then piece; a null
    doc_id and repeated rows are placed like others, and no pieces give no rows.
    """
    ship_with_tasks()
    capacity = np.array([tokens, documents or tokens, attention or float(tokens) ** 2], float)
    pieces = stored(pieces, "pieces")
    groups = 1 + pieces.count() // GROUP

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity, np.array(weights), rule)
        return rows.assign(sequence_id=(rows["group"].to_numpy(np.int64) << 20) + bins, offset=offsets).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(place, schema)
