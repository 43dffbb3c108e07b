"""Quality classifier: kernel ridge regression on statistics of a text, with
random Fourier features in place of the Gaussian kernel.

Each partition of the labelled sample sums its part of the normal equations, and
the driver solves their total. Isotonic regression on other labelled rows turns
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches, stored

#: Most labelled rows that a fit takes, picked by a hash of doc_id.
SAMPLE_ROWS = 200_000
#: Fourier features, the kernel's width in standard deviations, and the ridge per row.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-4
#: Bytes whose share of a text is a statistic.
SIGNS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "|", "#$%&*", "<>{}[]\\/=_~^", ".", ",;:", "\n", "?\"'()-")


def _statistics(chunk: arrays.Chunk) -> np.ndarray:
    """One row of statistics for each text, whatever its length; an empty text has zeros."""
    sizes = np.diff(chunk.offsets)
    starts, ends, bounds = arrays.word_spans(chunk, arrays.SPACED)
    words = np.diff(bounds)
    hashes = arrays.word_hashes(arrays.LOWER[chunk.data], starts, ends)
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[chunk.offsets])
    shares = [count(np.isin(chunk.data, np.frombuffer(signs.encode(), np.uint8))) for signs in SIGNS]
    shares.append(count(chunk.data >= 128))
    text = np.repeat(np.arange(len(words)), words)
    runs = arrays.run_hashes(hashes, 3)
    per_word = lambda x: x / np.maximum(words, 1)
    columns = [np.log1p(words), np.log1p(per_word(sizes)), *(np.sqrt(x / np.maximum(sizes, 1)) for x in shares)]
    return np.stack([*columns, per_word(_distinct(text, hashes, len(words))), per_word(_distinct(text[: len(runs)], runs, len(words)))], 1)


def _distinct(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct values in each text."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    return np.bincount(text[new], minlength=texts)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``x``, the statistics of each row's whole text; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_statistics(chunk) for chunk in arrays.chunks(batch.column(1))]
            x = np.concatenate(rows) if rows else np.empty((0, 1))
            yield pa.record_batch({"doc_id": batch.column(0), "x": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))})

    return map_batches(docs.select("doc_id", "text"), measure, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: mean score and mean label of each pool, both rising."""
    pools: list[list[float]] = []
    for score, label in sorted(zip(scores, labels)):
        pools.append([score, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def scores(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out and score, from 0 to 1.

    ``labels`` holds doc_id and quality (1 for good texts). Rows whose crc32 of doc_id is
    a multiple of 5 are held out: their labels are never used. Of the others a fifth
    serves calibration. Without labels of both kinds every score is the share of good
    ones, or 0.5. Rows without doc_id are scored like others.
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    measured = stored(text_statistics(docs), "text-statistics")
    usable = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).filter(fold != 0)
    share = min(1.0, sample_rows / max(1, usable.count()))
    usable = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stored(measured.join(usable, "doc_id").select("x", "quality", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(25)) >= 20).alias("calibrates")).coalesce(16), "labelled-statistics")

    good, total = sample.agg(F.sum("quality"), F.count("*")).first()
    constant = (good or 0) / total if total else 0.5
    if constant in (0.0, 0.5, 1.0) and (not total or good in (0, total)):
        return measured.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), F.lit(float(constant)).alias("score"))

    width = len(sample.first()["x"])
    moments = sample.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.mean("v").alias("mean"), F.stddev_pop("v").alias("sd")).toPandas().sort_values("i")
    mean, sd = moments["mean"].to_numpy(), np.maximum(moments["sd"].to_numpy(), 1e-3)
    random = np.random.default_rng(seed)
    waves, phases = random.normal(0, 1 / WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)

    def features(x: np.ndarray) -> np.ndarray:
        z = np.clip((x - mean) / sd, -6, 6)
        return np.concatenate([np.cos(z @ waves + phases) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))], 1)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        yield pa.record_batch({"sums": pa.array([total.tobytes()])})

    parts = map_batches(sample.filter("NOT calibrates").select("x", "quality"), equations, "sums binary").toArrow().column(0)
    sums = sum(np.frombuffer(part.as_py()).reshape(FEATURES + 1, FEATURES + 2) for part in parts)
    ridge = RIDGE * max(1.0, sums[-1, -2]) * np.eye(FEATURES + 1)
    weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])

    held = sample.filter("calibrates").select("x", "quality").toArrow().combine_chunks()
    held = held if held.num_rows else sample.select("x", "quality").toArrow().combine_chunks()
    raw, level = isotonic(features(_matrix(held.column(0).chunk(0))) @ weights, held.column(1).to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(_matrix(batch.column(1))) @ weights if len(batch) else np.empty(0)
            # The last hundredth keeps the order of texts that share a calibrated level.
            yield pa.record_batch({"doc_id": batch.column(0), "score": 0.99 * np.interp(x, raw, level) + 0.01 / (1 + np.exp(-4 * (x - 0.5)))})

    return map_batches(measured, score, "doc_id long, score double").select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score")
