"""Operators on vectors and pages, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm.pages import main_text
from tasador.llm.topk import top_k
from tasador.llm.vectors import PAIRS, joined, lattice_cells, near_pairs, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16)).astype(np.float32)
    near = base[:20] + rng.normal(scale=0.12, size=(20, 16)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 % 2, "x") for i, v in enumerate([*base, *near, *base[:6], *base[:6]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(200 + i, v, 1, "x") for i, v in enumerate(odd)] + [(300, base[0].tolist(), None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def usable(rows):
    return [r for r in rows if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]


def test_top_k_matches_all_products(spark, vectors):
    rows = usable(vectors.collect())
    whole = {r["vec_id"]: np.floor(1024 * np.array(r["embedding"], float)).astype(int) for r in rows}
    expected = set()
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(vectors, F.col("vec_id") % 5 == 0, 7).collect()} == expected
    assert top_k(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0


def test_near_vectors_match_all_pairs(spark, vectors):
    rows = [r for r in usable(vectors.collect()) if r["label"] is not None and any(r["embedding"])]
    unit = {r["vec_id"]: np.array(r["embedding"], float) / np.linalg.norm(r["embedding"]) for r in rows}
    label = {r["vec_id"]: r["label"] for r in rows}
    links = {a: {b for b in unit if a != b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93} for a in unit}
    got = {r["vec_id"]: r for r in near_vectors(vectors, 0.93).collect()}
    assert len(got) == vectors.count()
    found = sum(r["n_links"] for r in got.values())
    expected = sum(map(len, links.values()))
    assert 0.9 * expected <= found <= expected
    assert all(r["n_links"] <= len(links.get(i, ())) for i, r in got.items())
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_at_the_limit_share_a_cell():
    rng = np.random.default_rng(11)
    one, other = np.linalg.qr(rng.normal(size=(10_000, 64, 2)))[0].transpose(2, 0, 1)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    shared = (lattice_cells(one)[:, :, None] == lattice_cells(near)[:, None, :]).any(axis=(1, 2))
    assert shared.mean() >= 0.9998


def test_near_pairs_come_in_bounded_portions():
    rng = np.random.default_rng(3)
    unit = np.concatenate([np.tile(rng.normal(size=8), (600, 1)), rng.normal(size=(100, 8))])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    part = rng.integers(0, 2, len(unit))
    for parts in (np.zeros(len(unit), int), part):
        portions = list(near_pairs(unit, 0.93, parts))
        assert len(portions) > 1 and max(len(a) for a, _ in portions) <= PAIRS
        expected = np.triu(unit @ unit.T >= 0.93, 1)
        if parts is part:
            expected &= part[:, None] != part
        assert sorted(zip(*map(np.concatenate, zip(*portions)))) == sorted(zip(*np.nonzero(expected)))
    root = np.arange(7)
    for a, b in (([5, 1], [6, 2]), ([2, 3], [6, 4])):
        root = joined(root, np.array(a), np.array(b))
    assert root.tolist() == [0, 1, 1, 3, 3, 1, 1]


def test_article_without_what_stands_around_it():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <header><p>Site name, with a slogan, and more</p></header><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies, as others do, on this site.</p></div>
      <div id="content"><h1>A  title</h1><p>First &amp; best,<br>with a <b>bold</b> word, and <a href="x">a link</a>.
      <p>Second one, which isn't closed, and goes on for a while.</div>
      <aside><p>Read this too, or that, or nothing at all.</p></aside>
      <section class="comments"><p>I agree, I disagree, and so on, and on, and on.</p></section>
      <form><p>Your name, please</p></form><footer>&copy; nobody</footer></body></html>"""
    assert main_text(page) == (
        "A title\nFirst & best, with a bold word, and a link.\nSecond one, which isn't closed, and goes on for a while."
    )
    assert main_text("") == main_text("<p>") == main_text("<script>x</script>") == ""
    assert main_text("just text") == "just text"
