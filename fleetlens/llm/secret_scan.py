"""Secrets in texts: fixed patterns, and a network that reads every other candidate in its place.

A candidate is a run of characters as keys and passwords have them, with letters and
digits. A convolution over its characters and those around it is pooled to its strongest
answers, so a candidate of any length is read whole. Its score is calibrated on findings
kept back from training, and the threshold is the highest that still finds a stated share
of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm import arrays
from fleetlens.llm.common import map_batches
from fleetlens.llm.secret_examples import labelled_findings

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: Characters read on each side of a candidate.
AROUND = 24
#: Width of the convolution, its filters, and its symbols: ASCII and one for all else, apart for the candidate and its surroundings.
WIDTH, FILTERS, SYMBOLS = 5, 48, 258
#: Symbols that are convolved at a time; longer candidates are read in overlapping pieces.
PIECE = 1 << 12
#: Labelled findings to learn from.
EXAMPLES = 4000

Span = tuple[int, int]


def base_findings(text: str) -> dict[str, list[Span]]:
    """Spans that the fixed patterns find, by kind."""
    return {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 20],
        "hex": [m.span() for m in HEX.finditer(text)],
    }


def candidates(text: str) -> list[Span]:
    """Spans of all runs that could be a key or password."""
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(m[0]) and LETTER.search(m[0])]


def _symbols(text: str, span: Span) -> np.ndarray:
    """Symbols of a candidate and its surroundings, padded so that each place has WIDTH of them."""
    first, last = max(0, span[0] - AROUND), min(len(text), span[1] + AROUND)
    codes = np.frombuffer(text[first:last].encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.minimum(codes, 128).astype(np.int64)
    found[span[0] - first : span[1] - first] += 129
    return np.concatenate([found, np.full(WIDTH - 1, 128)])


@dataclass
class SecretModel:
    """Weights of the network, its calibration (slope and shift) and its threshold."""

    tables: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def pooled(self, windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's strongest answer of every filter, where it stands, and all symbols in a row."""
        symbols = np.concatenate(windows)
        size = len(symbols) - WIDTH + 1
        answers = sum(self.tables[k][symbols[k : k + size]] for k in range(WIDTH)) + self.bias
        ends = np.cumsum([len(w) for w in windows])
        best = np.array([first + answers[first : last - WIDTH + 1].argmax(axis=0) for first, last in zip(np.append(0, ends[:-1]), ends)])
        return np.maximum(np.take_along_axis(answers, best, 0), 0), best, symbols

    def margins(self, windows: list[np.ndarray]) -> np.ndarray:
        """What the network makes of each window, before calibration."""
        pieces, firsts = [], []
        for window in windows:
            firsts.append(len(pieces))
            pieces += [window[k : k + PIECE + WIDTH - 1] for k in range(0, len(window) - WIDTH + 1, PIECE)]
        answers = [self.pooled(pieces[k : k + 512])[0] for k in range(0, len(pieces), 512)]
        return np.maximum.reduceat(np.concatenate(answers), firsts) @ self.out[:-1] + self.out[-1] if answers else np.empty(0)

    def scores(self, windows: list[np.ndarray]) -> np.ndarray:
        """Probability from 0 to 1 that each candidate is a secret."""
        slope, shift = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * self.margins(windows) + shift, -30, 30)))


def train(findings: list[tuple[str, list[Span], int]], *, recall: float = 0.9, folds: int = 4) -> SecretModel:
    """Learn from texts, the spans of the secrets in them, and the number of the source each comes from.

    Each source is also scored by a network that has not seen it. These scores give the calibration,
    and the threshold: the highest at which a share of ``recall`` of the secrets is still found."""
    rows = [(_symbols(text, (start, end)), any(start < b and a < end for a, b in secrets), source % folds) for text, secrets, source in findings for start, end in candidates(text)]
    margins, truth = [], []
    for fold in range(folds):
        unseen = [row for row in rows if row[2] == fold]
        margins.append(_fit([row for row in rows if row[2] != fold]).margins([row[0] for row in unseen]))
        truth += [row[1] for row in unseen]
    model, secret = _fit(rows), np.array(truth)
    model.calibration = _calibrate(np.concatenate(margins), secret)
    slope, shift = model.calibration
    found = np.sort(slope * np.concatenate(margins)[secret] + shift)
    model.threshold = float(1 / (1 + np.exp(-found[int((1 - recall) * len(found))])))
    return model


def _fit(rows: list[tuple[np.ndarray, bool, int]], epochs: int = 5, seed: int = 1) -> SecretModel:
    """A network trained on windows and whether they are secrets, by gradient steps with momentum."""
    rng = np.random.default_rng(seed)
    model = SecretModel(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), np.append(rng.normal(0, 0.1, FILTERS), 0.0))
    weights = [model.tables, model.bias, model.out]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            truth = np.array([rows[k][1] for k in batch], float)
            pooled, best, symbols = model.pooled([rows[k][0] for k in batch])
            error = (1 / (1 + np.exp(-(pooled @ model.out[:-1] + model.out[-1]))) - truth) / len(batch)
            back = np.where(pooled > 0, error[:, None] * model.out[:-1], 0)
            tables = np.zeros_like(model.tables)
            for k in range(WIDTH):
                np.add.at(tables[k], (symbols[best + k], np.arange(FILTERS)), back)
            step += 1
            for w, gradient, m, v in zip(weights, (tables, back.sum(axis=0), np.append(error @ pooled, error.sum())), first, second):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _calibrate(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by Newton steps with a light penalty."""
    spread = float(margins.std()) or 1.0
    x, answer = np.stack([margins / spread, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ answer))
        answer = answer - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - truth) + answer)
    return float(answer[0]) / spread, float(answer[1])


def find_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """doc_id and ``findings`` of every row of ``docs`` (doc_id, text): kind, start and end (in
    characters, end exclusive) and score, ordered by start, then kind as in the patterns.

    Kinds are ``assign`` (a value given to a name such as password), ``access`` (cloud access
    keys), ``hex`` (24 or more digits) and ``learned``, which the network adds where no pattern
    matches. Each finding has the network's score; patterns count whatever it is. Null and
    empty texts have no findings, repeated rows each have theirs, other columns are ignored.
    """
    model = model or train(labelled_findings(EXAMPLES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            texts, found = [text or "" for text in batch.column(1).to_pylist()], []
            for row, text in enumerate(texts):
                base = [(start, end, kind) for kind, spans in base_findings(text).items() for start, end in spans]
                known = np.zeros(len(text) if base else 0, bool)
                for start, end, _ in base:
                    known[start:end] = True
                more = [(start, end, "learned") for start, end in candidates(text) if not known[start:end].any()]
                found += [(row, *finding) for finding in sorted(base + more, key=lambda x: x[0])]
            scores = model.scores([_symbols(texts[row], (start, end)) for row, start, end, _ in found])
            findings: list[list[dict]] = [[] for _ in texts]
            for (row, start, end, kind), score in zip(found, scores):
                if kind != "learned" or score >= model.threshold:
                    findings[row].append({"kind": kind, "start": start, "end": end, "score": float(score)})
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(findings, kind)], ["doc_id", "findings"])

    return map_batches(docs.select("doc_id", "text"), scan, "doc_id long, findings array<struct<kind: string, start: long, end: long, score: double>>")
