"""Manifest, periodic runs and edit fingerprints on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tasador.llm.edits import edit_fingerprint, likeness
from tasador.llm.manifest import digest, merkle_manifest
from tasador.llm.periods import Grammar, find_periodic_runs, run_summary

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, block int, runs string, root int"


def table(spark, texts, ids=None):
    rows = [(i, t, None, "en" if i % 3 else None, None, 0, "other", 7) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_blocks_of_any_size_give_the_same_tree(spark, block_levels):
    docs = table(spark, [f"text {i}" for i in range(700)] + ["same"] * 30, [*range(700), *[9] * 30])
    rows = merkle_manifest(docs.repartition(5), block_levels=block_levels).collect()
    trees = {}
    for r in rows:
        trees.setdefault(r["subroot"], []).append((r["doc_id"], r["leaf"]))
    assert len(rows) == 730 and len(trees) == 2
    assert all(root_of([leaf for _, leaf in sorted(leaves)]) == subroot for subroot, leaves in trees.items())
    null_first = sorted(trees, key=lambda subroot: min(trees[subroot])[0])
    assert {r["root"] for r in rows} == {root_of(null_first)}
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in rows)


def test_manifest_of_one_and_of_no_document(spark):
    one = merkle_manifest(table(spark, ["alone"])).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof_sha256"] == digest("")
    assert merkle_manifest(table(spark, [])).collect() == []


def test_changed_and_missing_values_do_not_verify(spark):
    docs = table(spark, ["a", "b", None, "d"]).withColumn("copy", F.when(F.col("doc_id") == 1, "B").when(F.col("doc_id") == 2, "").otherwise(F.col("text")))
    found = merkle_manifest(docs, received={"text": "copy"}).collect()
    assert {r["doc_id"]: r["verified"] for r in found} == {0: True, 1: False, 2: False, 3: True}


def test_grammar_measures_agreement():
    rng = random.Random(5)
    for size in (2, 3, 40, 700):
        for letters in (1, 2, 5):
            plain = [rng.randrange(letters) for _ in range(size)]
            plain[size // 2 :] = plain[: size - size // 2]
            symbols = np.array([letters, *plain, letters + 1], np.int32)
            pairs = [(rng.randrange(size + 2), rng.randrange(size + 2)) for _ in range(300)]
            one, other = np.array([p for p in pairs if p[0] != p[1]]).T
            found = Grammar(symbols).agreement(one, other)
            for a, b, n in zip(one.tolist(), other.tolist(), found.tolist()):
                same = symbols[a : a + n].tolist() == symbols[b : b + n].tolist()
                assert same and symbols[a + n] != symbols[b + n]


def test_runs_of_odd_rows(spark):
    loop = "so on and " * 5
    docs = table(spark, [None, "", "\x0b \x0c", "a b c", "x " * 6, f"he said {loop}then left", "x " * 5, loop * 4000, "x " * 6], [0, 1, 2, 3, 4, 5, 6, 7, 4])
    found = find_periodic_runs(docs).collect()
    assert len(found) == 9
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in found}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 6, 1)], 5: [(2, 15, 3)], 6: [], 7: [(0, 60_000, 3)]}
    texts = {r["doc_id"]: r["collapsed"] for r in found}
    assert texts[4] == "x" and texts[5] == "he said so on and then left" and texts[7] == "so on and" and texts[0] == ""
    assert find_periodic_runs(docs.limit(0)).collect() == []
    line = run_summary(find_periodic_runs(docs.where("doc_id = 5"))).first()
    assert (line["n_runs"], line["start"], line["length"], line["period"], line["exponent_milli"]) == (1, 2, 15, 3, 5000)


def test_words_shared_with_another_text_make_no_run(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    texts = [f"{shared} x{i}" for i in range(40)] + ["so it " * 30]
    found = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in find_periodic_runs(table(spark, texts).coalesce(1)).collect()}
    assert found == {i: [] for i in range(40)} | {40: [(0, 60, 2)]}


def signed(number):
    return number - (1 << 64) if number >> 63 else number


def chained(values, seed=42):
    """Spark's hash of several values: each one's hash is the next one's seed."""
    for v in values:
        data = v.encode() if isinstance(v, str) else v.to_bytes(8 if abs(v) >> 31 or v < 0 else 4, "little", signed=True)
        seed = xxhash.xxh64_intdigest(data, seed)
    return signed(seed)


def long_hash(*values, seed=42):
    for size, v in values:
        seed = xxhash.xxh64_intdigest(v.to_bytes(size, "little", signed=True), seed)
    return signed(seed)


def plain_fingerprint(text):
    """Each entry's two smallest occurrence-numbered runs, found by looking at all of them."""
    words = text.split()
    if not words:
        return ""
    seen, items = {}, []
    for at in range(max(len(words) - 3, 0) + 1):
        run = chained(words[at : at + 3]) >> 24
        again = seen.get(run, 0)
        items.append((long_hash((8, run), (4, again)) >> 24 if again else run, at))
        seen[run] = seen.get(run, 0) + 1
    entries = []
    for i in range(64):
        point = (i * (1 << 64) // 64 - (1 << 63)) >> 24
        least = sorted(items, key=lambda item: (item[0] - point) % (1 << 40))
        chosen = sorted((least * 2)[:2], key=lambda item: item[1])
        entries.append(f"{long_hash(*((8, run) for run, _ in chosen)) & 0xFFFF:04x}")
    return "".join(entries)


def test_fingerprint_selects_the_smallest_runs_in_text_order(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "one two", "x " * 50, "a b a b a b a b c"] + [
        " ".join(rng.choices(["a", "é", "cc", "d"], k=rng.randint(1, 120))) for _ in range(40)
    ]
    found = table(spark, texts).select("text", edit_fingerprint(F.col("text")).alias("print")).collect()
    for r in found:
        assert r["print"] == plain_fingerprint(r["text"] or ""), r["text"]


def test_likeness_falls_with_edits_and_with_order(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(500)}" for _ in range(600)]
    some, half = list(words), words[300:] + words[:300]
    for at in range(0, 600, 60):
        some[at] = "new"
    texts = [words, some, half, [f"v{i}" for i in range(600)], []]
    rows = table(spark, [" ".join(t) for t in texts]).select("doc_id", edit_fingerprint(F.col("text")).alias("print"))
    first = rows.where("doc_id = 0").select(F.col("print").alias("first"))
    near = {r[0]: r[1] for r in rows.crossJoin(first).select("doc_id", likeness(F.col("print"), F.col("first"))).collect()}
    assert near[0] == 1 and 0.8 < near[1] < 1 and 0.5 < near[2] < 0.9 and near[3] < 0.2 and near[4] == 0
