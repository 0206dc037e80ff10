"""URL verdicts and licence labels against plain calculations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from loanflow.llm.licenses import PHRASES, scan_licenses
from loanflow.llm.url_filter import judge_pages, propagated
from loanflow.session import checkpoint_root
from tests.llm.conftest import documents

RULES = {"net/": "block", "example.com/de/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_rules_and_link_trust(spark):
    urls = [None, "", "no host", "HTTP://A.Example.NET/en/x?y#z", "http://a.example.net", "http://example.net/EN/", "//x.net/", "s://net/"]
    urls += ["http://b.example.com/de/1", "http://myexample.com/de/1", "http://c.org/fr/", "http://c.org/frx", "http://c.org:80/fr/", "http://farm.io/1"]
    link = '<a HREF="https://bad.net/x">x</a><a href=/local>y</a>'
    rows = [(i, u, link if u and "farm.io" in u else None, "x") for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://bad.net/{i}", "<p>", "x") for i in range(60)]
    for row in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect():
        url = dict((r[0], r[1]) for r in rows)[row.page_id] or ""
        m = re.search(r"://([^/?#]*)([^?#]*)", url)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (RULES[rule] if rule else "block" if "farm.io" in host else "allow")


def test_distrust_does_not_depend_on_size(spark):
    to = lambda *hosts: " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    # Links to hosts without pages count too. Distrust fades with distance: farther.io links to no blocked host itself.
    pages = {"bad.net": "", "farm.io": to("bad.net"), "farther.io": to("farm.io"), "mixed.io": to("bad.net", "a.io", "b.io", "c.io"), "fr.org": to("named.io"), "named.io": to("bad.net")}
    pages |= {"away.io": to("absent.net"), "www.lone.net": "", "lone.io": "", "www.lone.io": ""}
    rows = [(f"http://{host}/fr/{i}", html) for host, html in pages.items() for i in range(1 if host == "bad.net" else 40)]
    rows = [(i, *row) for i, row in enumerate(rows)]
    verdicts = {(r.host, r.verdict) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    blocked = {"bad.net", "farm.io", "away.io", "www.lone.net"}
    assert verdicts == {(host, "block" if host in blocked else "allow") for host in pages}


def test_ranks_equal_solved_pagerank(spark):
    r = np.random.default_rng(4)
    n, damping = 30, 0.85
    links = r.integers(1, 5, (n, n)) * (r.random((n, n)) < 0.1) * (1 - np.eye(n))
    forth = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    back = forth.T / np.where(forth.sum(axis=0) > 0, forth.sum(axis=0), 1)[:, None]
    judged = {"trust": (r.random(n) < 0.3) * 1.0, "distrust": r.random(n)}
    expected = {}
    for kind, moves in (("trust", forth), ("distrust", back)):
        brought = [np.linalg.solve(np.eye(n) - damping * moves.T, start) - start for start in (judged[kind], np.ones(n))]
        expected |= {(kind, str(i)): brought[0][i] / brought[1][i] for i in range(n) if brought[1][i] > 1e-9}
    edges = [(str(i), str(j), float(forth[i, j])) for i, j in zip(*np.nonzero(links))]
    seeds = [(str(i), float(judged["trust"][i]), float(judged["distrust"][i])) for i in range(n)]
    checkpoint_root(spark)
    found = propagated(spark.createDataFrame(seeds, "host string, trust double, distrust double"), spark.createDataFrame(edges, "host string, linked string, share double"))
    assert {(x.kind, x.host): x.share for x in found.collect()} == pytest.approx(expected, abs=0.01)


def test_pages_empty_repeated_and_very_long(spark):
    schema = "page_id long, url string, html string, distrust double, share int"
    assert judge_pages(spark.createDataFrame([], schema)).count() == 0
    long = '<a href="//x.net/y">n</a>' * 50_000
    rows = [(1, "http://a.io/", long, 1.0, 1)] * 2 + [(None, None, None, None, None), (2, "http://b.io", "", None, 1)]
    found = sorted((r.page_id or 0, r.verdict) for r in judge_pages(spark.createDataFrame(rows, schema)).collect())
    assert found == [(0, "allow"), (1, "block"), (1, "block"), (2, "allow")]


def test_license_phrases_and_notices(spark, odd_texts):
    r = random.Random(10)
    parts = ["Under the MIT License", "cc-by-nc", "CC BY", "nc", "Apache License, Version 2.0", "the", "é", "K", "\n", "...", "under the mit"]
    texts = [*odd_texts, *(" ".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(300))]
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts += [notice, f"words before. {notice} And {notice}", "All rights reserved.", "general public version license gnu"]
    rows = {row.doc_id: row for row in scan_licenses(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at = [k for k, _ in places]
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word) == (len(words), len(at), min(at, default=None), max(at, default=None)), text
        assert rows[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(",")) | {""}
        assert 0 <= rows[i].score <= 1
    assert [rows[len(texts) - k].labels for k in (4, 3, 2, 1)] == ["gpl-3", "gpl-3", "all-rights-reserved", ""]


def test_gnu_file_headers(spark):
    header = """
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License{} as published by
 * the Free Software Foundation{}
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {}General Public License for more details."""
    later = "either version {} of the License, or\n * (at your option) any later version."
    headers = [
        ("gpl-3", header.format(":", "", "", ", " + later.format(3), "")),
        ("gpl-2", header.format(";", "", "", "; " + later.format(2), "")),
        ("gpl-2", header.format(";", "", "", "; version 2 of the License.", "")),
        ("gpl-2", header.format(";", "", " version 2", ".", "")),
        ("lgpl", header.format(";", "Lesser ", "", "; " + later.format("2.1"), "Lesser ")),
        ("lgpl", header.format(":", "Lesser ", "", ", " + later.format(3), "Lesser ")),
        ("", header.format(":", "Affero ", "", ", " + later.format(3), "Affero ")),
    ]
    found = {row.doc_id: row.labels for row in scan_licenses(documents(spark, [text for _, text in headers])).collect()}
    assert [found[i] for i in range(len(headers))] == [label for label, _ in headers]


def test_notices_need_their_phrase_in_place(spark):
    notice = "this work is licensed under the gnu general public license version 3"
    far = "word " * 60
    texts = [
        "this work is licensed under the gnu general public licence version 3. " + far + "gnu general public license version 3",  # phrase elsewhere
        far * 300 + notice + " " + far * 300,
        notice.removeprefix("this work is "),
        f"{notice} {notice} all rights reserved",
        "as gnu general public license version 3 says",  # names the licence only
        "license " * 5000,
        None,
    ]
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == ["", "gpl-3", "gpl-3", "all-rights-reserved,gpl-3", "", "", ""]
    assert scan_licenses(documents(spark, [])).count() == 0
