"""Log-line parsing and tokenizing against plain-Python versions on generated text."""

from __future__ import annotations

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators.ingest import LOG_LINE_PATTERN, TRACKING_FIELDS, ingest_lines
from fleetlens.operators.transforms import WORD_SEPARATOR, tokenize

# Pieces of made-up log lines, including the characters the pattern keys on.
PIECES = ["[[", "]]", " ", "  ", "*", " * ", "(", ")", "(+", "+", "-", "BMW", "GP1", "SPEED", "12", "4.5", ",", "x", "\t", "é", "[[t]]"]


@st.composite
def lines(draw):
    if draw(st.booleans()):
        ts, veh, grp, ev = draw(st.sampled_from(["t", "2026-03-01T00:00:00Z"])), draw(st.sampled_from(["BMW", "BIG VAN", "a b c"])), "GP1", "SPEED"
        loc = draw(st.sampled_from(["+42", "-7", "7", "45.5,44.3", "", "+"]))
        sep = draw(st.sampled_from([" * ", "  *  ", " *\t"]))
        msg = draw(st.text(alphabet="ab *()[]+-12", max_size=20))
        line = f"[[{ts}]] {veh} {grp}{sep}{ev}{sep}({loc}) {msg}"
        return draw(st.sampled_from(["", "WARN ", "[[x]] "])) + line + draw(st.sampled_from(["", "\r", " tail"]))
    return "".join(draw(st.lists(st.sampled_from(PIECES), max_size=25)))


def python_groups(line):
    # Java's "." excludes \r as well as \n; spell it out for Python's engine.
    pattern = LOG_LINE_PATTERN.replace(".", r"[^\n\r\x85\u2028\u2029]")
    m = re.search(pattern, line)
    return (True, m.groups()) if m else (False, (None,) * 6)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=120, max_size=120))
def test_log_lines_match_python_search(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "line_no bigint, line string")
    got = {r["line_no"]: (r["parsed"], tuple(r[f] for f in TRACKING_FIELDS)) for r in ingest_lines(df).collect()}
    for i, line in enumerate(batch):
        assert got[i] == python_groups(line), line


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="abcXYZ éÉüß_9-'., \t!çÇ", max_size=40), min_size=100, max_size=100))
def test_tokenize_matches_python_split(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id bigint, value string")
    got = {}
    for r in tokenize(df, "value", keep=("id",)).collect():
        got.setdefault(r["id"], []).append((r["pos"], r["word"]))
    for i, text in enumerate(batch):
        want = [w for w in regex.split(WORD_SEPARATOR, text.lower()) if w]
        assert [w for _, w in sorted(got.get(i, []))] == want, text
        assert [p for p, _ in sorted(got.get(i, []))] == list(range(len(want)))
