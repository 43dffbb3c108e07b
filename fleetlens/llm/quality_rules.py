"""Quality rules: fixed limits on counts of a text, then rejection of texts
whose statistics lie far from those of their language and source.

Centre and spread of each (language, source) group are minimum covariance
determinant estimates. They start from medians and quartiles; each
concentration step then takes the mean and covariance of the share of texts
nearest to the current centre, which never raises the determinant. Texts with a
large Mahalanobis distance from the result are rejected. A step is one pass
over narrow statistics: moments are summed per group and distance bin, so a
group holding a third of all texts costs each task one row per bin.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.common import WORD_GAP, let, stored

#: Words in a window that counts as repeated when a text holds it twice.
WINDOW = 8
#: Features of a text, on log scales (shares count per 100 words, which keeps rare signs near 0), and each one's
#: least standard deviation: in a group of texts that hardly differ, small differences don't make outliers.
FEATURES = {
    "ln(1 + n_words)": 0.5,
    "ln(1 + word_chars / greatest(n_words, 1))": 0.1,
    "ln(1 + 100 * n_symbols / greatest(n_words, 1))": 0.7,
    "ln(1 + 100 * n_dup_lines / greatest(n_words, 1))": 0.7,
    "ln(1 + 100 * n_repeat_words / greatest(n_words, 1))": 0.7,
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found at least twice."""

    def join_with(shift: int) -> Callable[[Column], Column]:
        """Hashes of runs, each joined with the run that starts ``shift`` words on."""
        later = lambda h: F.greatest(F.size(h) - shift, F.lit(0))
        return lambda h: F.zip_with(F.slice(h, F.lit(1), later(h)), F.slice(h, F.lit(shift + 1), later(h)), lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for shift in (1, 2, 4):  # runs of 2, 4 and 8 words
        hashes = let(hashes, join_with(shift))

    def covered(starts: Column) -> Column:
        empty = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts,
            empty,
            lambda acc, i: F.struct(
                (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")
            ),
            lambda acc: acc["n"],
        )

    def twice(pairs: Column) -> Column:
        same = lambda x, i: (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"])
        return covered(F.sort_array(F.transform(F.filter(pairs, same), lambda x: x["i"])))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(pairs, twice))

    return let(hashes, count)


def text_statistics(text: Column) -> Column:
    """Struct of whole-text counts (long): n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words. A null text has no words and counts 0 throughout."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "word_chars": lambda w: F.char_length(F.array_join(w, "")),
        "n_symbols": lambda w: F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": lambda w: let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words,
    }
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), *(f(w).cast("long").alias(k) for k, f in counts.items())
        ),
    )


def _whitening(groups: DataFrame, p: int) -> DataFrame:
    """From a group's means m_i and covariances c_i_j, its m_i and the inverse
    w_i_j of the covariance's Cholesky factor l_i_j."""
    for j in range(p):
        rest = lambda i: " - ".join([f"c_{i}_{j}", *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])
        groups = groups.selectExpr("*", f"sqrt(greatest({rest(j)}, 1e-9)) AS l_{j}_{j}")
        if j + 1 < p:
            groups = groups.selectExpr("*", *(f"({rest(i)}) / l_{j}_{j} AS l_{i}_{j}" for i in range(j + 1, p)))
    for i in range(p):
        row = [f"-({' + '.join(f'l_{i}_{k} * w_{k}_{j}' for k in range(j, i))}) / l_{i}_{i} AS w_{i}_{j}" for j in range(i)]
        groups = groups.selectExpr("*", *row, f"1 / l_{i}_{i} AS w_{i}_{i}")
    return groups.select("group", *(f"m_{i}" for i in range(p)), *(f"w_{i}_{j}" for i in range(p) for j in range(i + 1)))


def mahalanobis(
    rows: DataFrame,
    floors: Sequence[float],
    *,
    coverage: float = 0.75,
    consistency: float = 1.4,
    steps: int = 3,
    prior_rows: int = 60,
) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance of ``x`` within ``group``.

    ``rows`` holds ``group`` (never null) and ``x``, an array of as many doubles
    as ``floors`` has least standard deviations. Estimates rest on the nearest
    ``coverage`` of a group's rows, whole distance bins of 5 % width at a time,
    scaled by ``consistency`` to fit normal data. ``prior_rows`` rows of the
    average group are mixed into every group, so small groups borrow the common
    spread. Each of the ``steps`` reads ``rows`` once, so pass a stored table.
    """
    p = len(floors)
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    squares = [f"pow({' + '.join(f'w_{i}_{j} * (x[{j}] - m_{j})' for j in range(i + 1))}, 2)" for i in range(p)]
    distance = F.expr(" + ".join(squares))
    floor = lambda i, j: f"{floors[i] ** 2 if i == j else 0.0}D"

    quartiles = rows.groupBy("group").agg(*(F.expr(f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000)").alias(f"q_{i}") for i in range(p)))
    spread = lambda i, j: f"pow((q_{i}[2] - q_{i}[0]) / 1.349, 2) + {floor(i, i)}" if i == j else "0D"
    estimates = _whitening(quartiles.selectExpr("group", *(f"q_{i}[1] AS m_{i}" for i in range(p)), *(f"{spread(i, j)} AS c_{i}_{j}" for i, j in pairs)), p)

    sums = {"n": "count(*)"} | {f"s_{i}": f"sum(x[{i}])" for i in range(p)} | {f"s_{i}_{j}": f"sum(x[{i}] * x[{j}])" for i, j in pairs}
    group = Window.partitionBy("group")
    for _ in range(steps):
        near = rows.join(estimates, "group").select("group", "x", F.floor(20 * F.log(distance + 1e-3)).alias("bin"))
        bins = near.groupBy("group", "bin").agg(*(F.expr(v).alias(k) for k, v in sums.items()))
        until = F.sum("n").over(group.orderBy("bin")) - F.col("n")
        core = bins.withColumns({"until": until, "all": F.sum("n").over(group)}).filter(F.col("until") < coverage * F.col("all"))
        core = core.groupBy("group").agg(*(F.sum(k).alias(k) for k in sums))
        core = core.selectExpr("group", "n", *(f"s_{i} / n AS m_{i}" for i in range(p)), *(f"s_{i}_{j} / n - s_{i} * s_{j} / n / n AS v_{i}_{j}" for i, j in pairs))
        # The average group's covariance is one row: a sum over groups, joined to each of them.
        average = core.selectExpr("1 AS one", *(f"sum(n * v_{i}_{j}) / sum(n) AS a_{i}_{j}" for i, j in pairs))
        mixed = lambda i, j: f"{consistency}D * (n * v_{i}_{j} + {prior_rows} * a_{i}_{j}) / (n + {prior_rows}) + {floor(i, j)}"
        core = core.withColumn("one", F.lit(1)).join(F.broadcast(average), "one")
        estimates = _whitening(core.selectExpr("group", *(f"m_{i}" for i in range(p)), *(f"{mixed(i, j)} AS c_{i}_{j}" for i, j in pairs)), p)
        estimates = stored(estimates, "group-estimates")
    return rows.join(estimates, "group").withColumn("distance", distance).select(*rows.columns, "distance")


def quality_verdicts(docs: DataFrame, *, min_words: int = 20, max_repeat_percent: int = 30, cutoff: float = 30.0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source): the counts of
    :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed limits with fewer than ``min_words`` words or with
    over ``max_repeat_percent`` percent of them in repeated windows; it then has
    no distance and no part in the estimates. Others are kept up to a squared
    distance of ``cutoff`` (five features of normal data exceed 30 once in
    70,000 texts). Null texts fail, a null language or source counts as empty
    text, repeated rows are judged one by one, and other columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        F.to_json(F.array(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))).alias("group"),
        F.inline(F.array(text_statistics(F.col("text")))),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "quality-statistics")
    judged = counted.filter(~F.col("base_failed")).withColumn("x", F.expr(f"array({', '.join(FEATURES)})"))
    judged = mahalanobis(judged, tuple(FEATURES.values())).drop("x")
    rest = counted.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(rest).drop("group").withColumn("kept", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
