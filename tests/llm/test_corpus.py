"""Corpus operators against brute-force versions, on small made-up rows that
include nulls, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from datetime import datetime
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import (
    arrays,
    decontamination,
    html_extraction,
    jaccard_join,
    license_scan,
    packing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    url_filter,
)
from fleetlens.llm.fm_index import FmIndex

SPACED = r"[^\x20\x09-\x0D]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, source string, overlap string, dedup int, shard int"


def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 8))) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = write(120), write(40)
    near = [" ".join(w if rng.random() > 0.01 * k else "new" for w in base.split()) for k in range(1, 7)]
    mixed = [f"{write(30)}\n{passage}\n{write(30)}" for _ in range(6)]
    odd = [None, "", " \t\n", "one", "one", "Two words", "ha " * 300, "| " * 50, "İK ſ.\x0bx\x1cy", write(5000)]
    return [base, base, *near, *mixed, *odd, *(write(rng.randint(20, 80)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], "s", "x", 1, 2) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def words_of(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_repeated_windows_are_counted(docs):
    found = by_id(quality_rules.quality_verdicts(docs))
    assert len(found) == len(texts())
    for i, text in enumerate(texts()):
        words = re.findall(SPACED, text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_outliers_are_rejected_and_the_rest_kept(spark):
    plain = spark.range(600).selectExpr("'g' AS g", "id", "randn(1) AS a", "randn(2) AS b")
    rows = plain.selectExpr("g AS group", "id", "IF(id < 60, array(20D + a, b), array(a, b)) AS x")
    far = quality_rules.mahalanobis(rows, (0.1, 0.1)).filter("distance > 30").select("id").toPandas()["id"]
    assert set(far) == set(range(60))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_classes_hold_all_links(docs, words, percent):
    sets, root = {}, {}
    for i, text in enumerate(texts()):
        w = words_of(text, SPACED)
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
        root[i] = i
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = by_id(jaccard_join.similar_classes(docs, words=words, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 4, 500), 0)
    patterns = rng.integers(1, 5, (60, 4))
    lengths = rng.integers(1, 5, 60)
    index = FmIndex(text)
    for pattern, length, low, high in zip(patterns, lengths, *index.search(patterns, lengths)):
        want = [i for i in range(500) if list(text[i : i + length]) == list(pattern[:length])]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_benchmark_items_are_found_and_removed(spark, docs):
    passage = texts()[8].split("\n")[1]
    items = spark.createDataFrame([(1, re.sub("[a-z]", lambda m: m[0].upper(), passage)), (2, "two, WORDS"), (2, "one"), (3, None), (4, "")], "item_id long, text string")
    windows = {}
    for item, text in ((1, passage), (2, "two words"), (2, "one")):
        w = words_of(text, WORDS)
        for k in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    found = by_id(decontamination.overlap_report(docs, items))
    for i, text in enumerate(texts()):
        w, hit, names = words_of(text, WORDS), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(w), len(hit), len(names), bool(hit))
        assert row.items_sha256 == sha256(",".join(sorted(names)).encode()).hexdigest()
    cleaned = decontamination.remove_items(docs, items)
    assert cleaned.columns == docs.columns
    assert decontamination.overlap_report(cleaned, items).filter("contaminated").count() == 0


def test_license_rules_resolve_overlaps(spark):
    # Licence notices made up for the test.
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "MIT License! Then (again) the MIT   license"),
        (3, "Nothing here"),
        (4, None),
        (5, "Under CC BY-NC 4.0, or the GNU General Public License"),
    ]
    found = by_id(license_scan.license_verdicts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1].base_labels, found[1].labels, found[1].first_word) == ("apache", "apache,apache-2.0", 3)
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (2, 0, 5)
    assert (found[3].labels, found[3].score, found[3].first_word, found[4].n_words) == ("", 0.0, None, 0)
    assert found[5].labels == "cc-by,cc-by-nc,gpl"


def test_license_rules_know_short_names_texts_and_notices(spark):
    # Licence notices made up for the test, but for the quoted standard texts.
    expected = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: EPL-2.0 OR MIT": "epl-2.0,mit",
        "This tool is licensed under MIT.": "mit",
        "Released under\nthe ISC": "isc",
        "license: MIT": "mit",
        "Licensed under the Apache License": "apache",
        "CC BY 3.0": "cc-by,cc-by-3.0",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "lgpl-2.1",
        "see http://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "All rights reserved.": "all-rights-reserved",
        "Tous droits réservés": "all-rights-reserved",
        "Die Public License mit Anhang, a permit and a committee": "",
    }
    rows = list(enumerate(expected))
    found = by_id(license_scan.license_verdicts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {text: found[i].labels for i, text in rows} == expected
    assert all((found[i].score > 0) == (expected[text] != "") for i, text in rows)


def test_page_without_head_end_tag_keeps_its_text():
    # Pages made up for the test.
    model = html_extraction.train(html_extraction.PAGES)
    body = "<article><p>" + "The harbour was rebuilt after the storm, and ships came back in spring. " * 5 + "</p></article>"
    head = "<html><head><meta charset=utf-8><title>Harbour</title><script>var a = 1</script>"
    whole = html_extraction.main_text(f"{head}</head><body>{body}</body></html>", model)
    assert whole.startswith("The harbour")
    assert html_extraction.main_text(f"{head}<body>{body}</body></html>", model) == whole
    assert html_extraction.main_text(f"{head}<noscript><body>{body}</body></html>", model) == whole
    assert html_extraction.main_text(f"{head}{body}", model) == html_extraction.main_text(f"{head}</head>{body}", model)
    texts = lambda html: "".join(text for _, text in html_extraction.Page(html).pieces)
    assert texts(f"{head}Plain text") == "Plain text"


def shortest(pattern) -> str:
    """A short text that a parsed regular expression matches."""
    out = ""
    for kind, value in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "IN":
            out += "x" if str(value[0][0]) == "NEGATE" else chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])
        elif kind == "NOT_LITERAL":
            out += "x"
        elif kind == "BRANCH":
            out += shortest(value[1][0])
        elif kind == "SUBPATTERN":
            out += shortest(value[3])
        elif kind == "MAX_REPEAT":
            out += shortest(value[2]) * value[0]
    return out


def test_every_license_rule_passes_its_gates(spark):
    # A lookbehind that asks for words before the match can't be met by the match alone.
    rules = [r for r in license_scan.rules() if "(?<=" not in r[3]]
    rows = [(i, shortest(re._parser.parse(re.sub(r"\(\?<!.*?\) \)", "", pattern)))) for i, (_, _, _, pattern) in enumerate(rules)]
    found = by_id(license_scan.license_verdicts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)))
    assert [text for i, text in rows if not found[i].score] == []


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(2)
    write = lambda i: " ".join(("".join(rng.choices("etaoin", k=5)) + ("!!" if i % 4 == 0 else "")) for _ in range(rng.randint(5, 60)))
    docs = spark.createDataFrame([(i, write(i)) for i in range(800)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.range(800).selectExpr("id AS doc_id", "IF(id % 4 = 0, 0, 1) AS quality", "0 AS toxic")
    found = quality_classifier.scores(docs, labels).toPandas()
    held = found[found.held_out & (found.doc_id < 800)]
    assert len(found) == 802 and found.score.between(0, 1).all()
    assert ((held.score >= 0.3) == (held.doc_id % 4 != 0)).mean() > 0.95
    assert set(quality_classifier.scores(docs, labels.limit(0)).toPandas().score) == {0.5}


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeats_go_to_the_byte(docs, crowd, monkeypatch):
    monkeypatch.setattr(passage_dedup, "CROWD", crowd)
    found, seen = by_id(passage_dedup.without_repeats(docs)), set()
    for i, text in enumerate(texts()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(map(bool, bytes(gone).split(b"\0")))
        d = found[i].dedup
        assert (d.n_bytes, d.n_removed, d.n_spans, d.kept_sha256) == (len(raw), sum(gone), spans, sha256(kept).hexdigest())


def test_windows_that_many_texts_share_take_few_rows():
    """Made-up texts that mostly repeat one short pattern, each between words of its own."""
    parts = [f"{i:03} {'=-' * (200 + i % 7)} {i:03}" for i in range(400)]
    batch = pa.record_batch({"doc_id": np.arange(400), "part": parts, "start": np.full(400, 5)})
    found = pa.Table.from_batches(passage_dedup._find_runs(100, 100)(iter([batch]))).to_pandas()
    seen, again = set(), set()
    for i, part in enumerate(parts):
        for k in range(len(part) - 99):
            if part[k : k + 100] in seen:
                again.add((i, 5 + k))
            seen.add(part[k : k + 100])
    later = found[found.later]
    assert len(later) <= 2 * len(parts)
    assert {(r.doc_id, r.start + k) for r in later.itertuples() for k in range(r.windows)} == again
    assert (found[~found.later].windows == 1).all() and (~found.later).sum() == len(seen)


def test_shards_hold_every_row_once(docs):
    rows = sharding.shard_listing(docs, shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts())))
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert ((rows.grown_shard == rows.shard) | (rows.grown_shard == 4)).all()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_meets_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    bins, offsets = packing.best_fit(lengths, np.array([100, 5, 6000.0]), np.array([1.0, 0.2, 0.5]), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 5 and ((own**2).sum() <= 6000 or len(own) == 1)
        assert sorted(offsets[bins == b]) == sorted(np.cumsum(own[np.argsort(offsets[bins == b])]) - own[np.argsort(offsets[bins == b])])


def test_pieces_hold_the_ids_of_whole_texts(spark):
    """Words made up for the test, among them the bar that parts words while they are tokenized."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "|", "a | b|c || d", "It's we'll DON'T end. (x) [y]!", "<|endoftext|> a<|b", "na\u00efve \u00c9t\u00e9 \u0130 12,345.67 a...b e\u0301", "word " * 700 + "x|y", "z" * 5000]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path, tokens=64, keep_ids=True).orderBy("doc_id", "piece").collect()
    whole = Tokenizer.from_file(path)
    for doc_id, text in rows:
        pieces = [r for r in found if r.doc_id == doc_id]
        assert [x for r in pieces for x in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.start == 64 * r.piece and r.length == len(r.ids) <= 64 for r in pieces)


def test_main_text_of_unseen_pages():
    model = html_extraction.train(html_extraction.PAGES)
    page = (
        '<body><div class="navbar"><a href="/">Start</a></div><article><h1>A &amp; B</h1><p>One<br>two <i>th</i>ree.<p>Four.</article>'
        '<div class="comments"><div class="comment"><p>Great read, thanks for this.</p></div></div><footer>Imprint</footer>'
    )
    assert html_extraction.main_text(page, model) == "A & B One two three. Four."
    assert html_extraction.main_text("<script>x</script>", model) == ""


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda month, d=1: datetime(2026, month, d)
    changes = spark.createDataFrame(
        [("bad.org", "spam", True, day(2)), ("bad.org", "spam", False, day(4)), ("a.bad.org", "ads", True, day(3)), (None, "ads", True, day(1))],
        "domain string, category string, listed boolean, changed_at timestamp",
    )
    captures = [(1, "http://x.bad.org/p", day(1, 31)), (2, "https://BAD.org", day(2)), (3, "http://a.bad.org:80/", day(3, 9)), (4, "http://a.bad.org/", day(6)), (5, None, day(3)), (6, "http://notbad.org/", day(3)), (6, "http://bad.org/", None)]
    found = url_filter.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), changes).collect()
    assert Counter((r.page_id, ",".join(r.categories)) for r in found) == Counter([(1, ""), (2, "spam"), (3, "ads,spam"), (4, "ads"), (5, ""), (6, ""), (6, "")])


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (
        quality_rules.quality_verdicts(none),
        license_scan.license_verdicts(none),
        jaccard_join.similar_classes(none),
        decontamination.overlap_report(none, items),
        passage_dedup.without_repeats(none),
        sharding.shard_listing(none),
        quality_classifier.scores(none, none.select("doc_id", F.lit(1).alias("quality"))),
    ):
        assert df.count() == 0
    assert decontamination.overlap_report(docs, items).filter("contaminated").count() == 0


def test_pages_keep_short_main_text_and_survive_odd_marks(spark):
    line = "The harbour office said that boats may leave again from noon today, once the wind has dropped."
    menu, foot = '<nav><ul><li><a href="/">Home</a></li></ul></nav>', "<footer><p>About us and imprint.</p></footer>"
    bodies = {
        f"{menu}<article><p>{line}</p></article>{foot}": line,
        f"{menu}<h1>Boats</h1>{f'<p>{line}</p>' * 4}{foot}": " ".join(["Boats", *[line] * 4]),
        f'<article><h1>Boats</h1><p>{line}</p><p>Read <a href="/x">{line}</a></p></article>': f"Boats {line} Read {line}",
        f"<article><![ endif]><p>{line}</p><![photo 1]><![if x]><p>1 <math><mi>x</mi></math> {line}</p></article>": f"{line} 1 x {line}",
    }
    rows = [(k, f"u{k}", f"<html><head><title>t</title></head><body>{body}</body></html>", "x") for k, body in enumerate(bodies)]
    rows += [(9, None, None, "x"), (9, None, "", "x"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [(r.page_id, r.text, r.n_chars) for r in html_extraction.extract(pages).collect()]
    texts = [*bodies.values(), "", "", next(iter(bodies.values()))]
    assert found == [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    assert html_extraction.extract(pages.limit(0)).count() == 0


def test_no_mark_ends_the_parser():
    rng = random.Random(3)
    marks = ["<![", "<!", "<!--", "-->", "]]>", "]>", ">", "<?", "</", "<", "&#", "&#xD800;", "[CDATA[", "endif", "if gte mso 9", "\"", "=", "a", " ", "p", "<p>", "doctype"]
    for _ in range(5000):
        html_extraction.Page("".join(rng.choices(marks, k=12)))


def test_pieces_of_a_table_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "BU SERGİSİ. YENİ, ESKİ!"), (1, "BU SERGİSİ. YENİ, ESKİ!"), (2, None), (3, ""), (None, "one two"), (4, "word " * 9000), *((k, "tie tie") for k in range(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack(packing.token_pieces(docs, path, keep_ids=True)).collect()
    whole = Tokenizer.from_file(path).encode("BU SERGİSİ. YENİ, ESKİ!", add_special_tokens=False).ids
    assert [r.ids for r in pieces if r.doc_id == 1] == [[*whole, 1]] * 2
    sequences: dict = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-sum(r.length for r in pieces) // 4096)
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_tokenizing_many_words_holds_few_encodings_at_once():
    asked = []

    class Encoding:
        def __init__(self, text):
            self.ids = [1 if word == "|" else len(word) for word in text.split()]

    def encode(texts, add_special_tokens):
        asked.append(sum(len(text.split()) for text in texts))
        return [Encoding(text) for text in texts]

    words = pa.array([f"word{i}" for i in range(100_000)] + [f"|{i}" for i in range(1000)])
    ids, begins, sizes = packing._word_ids(encode, words)
    assert ids[begins].tolist() == [len(word) for word in words.to_pylist()] and set(sizes) == {1}
    assert max(asked) <= 2 * packing.LINE * packing.LINES < len(words)


def test_words_hashed_in_blocks_have_the_hashes_of_all_at_once():
    # Words made up for the test: short ones, and one longer than a block.
    text = " ".join(["ab", "é", "x" * (arrays.HASH_BYTES + 5), *(f"w{i}" for i in range(40_000))])
    (chunk,) = arrays.chunks(pa.array([text]))
    starts, ends, _ = arrays.word_spans(chunk, arrays.SPACED)
    assert (arrays.word_hashes(chunk.data, starts, ends) == arrays.span_hashes(chunk.data, starts, ends)).all()
    assert len(arrays.word_hashes(chunk.data[:0], starts[:0], ends[:0])) == 0
