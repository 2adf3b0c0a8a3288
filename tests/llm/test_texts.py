"""Operators on documents against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tasador.llm.languages import PIECE_MODEL, PieceTrie, forward, identify_languages, train_languages, vocabulary
from tasador.llm.lines import dedup_lines
from tasador.llm.mixing import mix_sources
from tasador.llm.packing import best_fit, local_search, pack_documents
from tasador.llm.scoring import PRIOR, score_texts
from tasador.llm.simhash import simhash_groups
from tasador.llm.substrings import _by_single_strings, _cut_out, _sorted_out, remove_repeated_strings
from tasador.llm.suffixes import sort_suffixes

SCHEMA = "doc_id long, text string, source string, lang string, size string, root int"


def texts(seed: int) -> list[str | None]:
    """Made-up texts: odd ones, copies, near copies, and a long one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared = "\n".join(line(12) for _ in range(3))
    plain = ["\n".join(line(rng.randint(1, 15)) for _ in range(rng.randint(1, 8))) for _ in range(25)]
    mixed = [f"{a}\n{shared}\n{b}" for a, b in zip(plain[:4], plain[4:])]
    odd = [None, "", " \t\n", "Word", "two WORDS", "aaaa " * 60, "x" * 500, "\n\n\n", "é" * 70, "<|endoftext|> it's 12, ok"]
    return odd + plain + mixed + plain[:3] + [plain[5] + " end", line(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, random.Random(i).choice(["a", "b", "é", None]), None, "extra", 0) for i, t in enumerate(texts(1))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_packing_holds_every_token_once(docs, empty, tokenizers):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json").encode
    expected, total = {}, 0
    for r in docs.collect():
        ids = np.array(encode(r["text"] or "", add_special_tokens=False).ids + [1], "<u4")
        total += len(ids)
        for i, at in enumerate(range(0, len(ids), 256)):
            part = ids[at : at + 256]
            expected[r["doc_id"], i] = at, len(part), zlib.crc32(part.tobytes())
    packed = pack_documents(docs, tokenizers, 256).toPandas()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed.itertuples()}
    assert got == expected
    packed = packed.sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 256
    assert packed["sequence_id"].nunique() <= -(-total // 256) + 1
    assert pack_documents(empty, tokenizers, 256).count() == 0


def test_ids_of_any_mix_of_characters(tokenizers):
    from tokenizers import Tokenizer

    from tasador.llm.tokens import WordEncoder

    path, rng = f"{tokenizers}/word_bpe_49k.json", random.Random(2)
    plain, own = Tokenizer.from_file(path), WordEncoder(path)
    fixed = ['... yes". this). a,, 1. é. e\u0301. it\'s. \'. ., \u4e2d. x\u00a0. \u00bd,', "", " \n", None]
    texts = fixed + ["".join(rng.choices("aB1é.,'\"() \n-s", k=60)) for _ in range(1500)]
    ids, ends = own.encode(pa.array(texts).slice(1))
    for text, start, end in zip(texts[1:], ends, ends[1:]):
        assert ids[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
    assert own.encode(pa.array(fixed[:1]))[0].tolist() == plain.encode(fixed[0], add_special_tokens=False).ids


def test_local_search_empties_bins_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # 30 in all: three bins of 10, where best fit needs four
    bins = best_fit(lengths, 10)
    better = local_search([list(b) for b in bins], lengths, 10)
    assert sorted(p for b in better for p in b) == list(range(7))
    assert max(lengths[b].sum() for b in better) <= 10
    assert len(better) <= len(bins)
    exchanged = local_search([[0, 1], [2, 3], [4]], np.array([5, 4, 5, 4, 2]), 10)
    assert len(exchanged) == 2


def test_local_search_tries_every_bin():
    rng = np.random.default_rng(4)
    for high in (40, 400, 1000):
        lengths = rng.integers(1, high, 600)
        bins = best_fit(lengths, 1000)
        better = local_search([list(b) for b in bins], lengths, 1000)
        assert sorted(p for b in better for p in b) == list(range(600))
        assert max(lengths[b].sum() for b in better) <= 1000
        assert -(-lengths.sum() // 1000) <= len(better) <= len(bins)


def roots(nodes, near):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("max_bits", [2, 3])
def test_simhash_groups_match_all_pairs(docs, empty, max_bits):
    prints = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        prints[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = roots(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    got = by_id(simhash_groups(docs, 3, max_bits))
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert simhash_groups(empty).count() == 0


def without_repeats(rows, length):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(part)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return result


@pytest.mark.parametrize("length, anchor", [(40, 16), (100, 32)])
def test_repeated_strings_match_a_scan_of_all(docs, empty, length, anchor):
    expected = without_repeats([(r["doc_id"], r["text"]) for r in docs.collect()], length)
    got = by_id(remove_repeated_strings(docs, length, anchor=anchor))
    assert {i: tuple(r)[1:5] for i, r in got.items()} == expected
    assert sum(x[1] for x in expected.values()) > 0
    assert remove_repeated_strings(empty, length).count() == 0


def test_crowded_anchors_give_the_same_spans(spark, docs):
    rows = docs.where("text is not null")
    places = rows.selectExpr("doc_id", "0 as start", "octet_length(text) as end", "1L as anchor")
    cut = _cut_out(rows.selectExpr("doc_id", "cast(text as binary) as text"), places)
    covered = lambda df: {(r["doc_id"], i) for r in df.collect() for i in range(r["start"], r["end"])}
    assert covered(_sorted_out(cut, 40)) == covered(_by_single_strings(cut, 40)) != set()


def test_suffixes_are_sorted():
    rng = random.Random(3)
    text = bytes(rng.choices(b"ab", k=400)) * 2 + b"a" * 200
    starts = np.arange(len(text) - 60)
    order, same = sort_suffixes(text, starts, 60)
    found = [text[i : i + 60] for i in order]
    assert found == sorted(found)
    assert same.tolist() == [i > 0 and found[i] == found[i - 1] for i in range(len(found))]


def test_repeated_lines_go_and_short_ones_stay(spark, empty):
    run = "one two three\nfour five six\nseven eight"
    rows = [(1, f"start\n{run}\nend", 5), (2, f"other\n{run}\n", 6), (3, None, 7), (4, "one two three\nelse", 8), (5, f"{run}\n{run}", 9)]
    kept = by_id(dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), min_words=6))
    assert {i: r["text"] for i, r in kept.items()} == {1: rows[0][1], 2: "other\n", 3: None, 4: rows[3][1], 5: ""}
    assert kept[2]["lines_removed"] == 3 and kept[2]["runs_removed"] == 1 and kept[2]["n_chars"] == 6
    assert dedup_lines(empty).count() == 0


def test_a_short_line_of_many_documents_stays_once(spark):
    line = "we use cookies to make this site work better"  # made up, as are the texts around it
    rows = [(i, f"text number {i}\n{line}\nend {i}") for i in range(30)]
    kept = by_id(dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in kept.items()} == {i: text if i == 0 else f"text number {i}\nend {i}" for i, text in rows}


def test_line_removal_keeps_columns_of_any_name(spark):
    names = ["_runs", "run", "first", "last", "fingerprint", "around", "earliest", "n"]
    rows = [(i, "the same line in both texts", *names) for i in (1, 2)]
    got = dedup_lines(spark.createDataFrame(rows, ["doc_id", "text", *names]))
    assert got.columns == ["doc_id", "text", *names, "lines_removed", "runs_removed"]
    assert sorted(map(tuple, got.collect())) == [(*rows[0], 0, 0), (2, "", *names, 1, 1)]


def test_mix_comes_near_its_targets(spark, empty):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a"] * 6 + ["b", None])) for i in range(3000)] + [(3000, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").toPandas())
    by = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(by["size"].sum())
    assert (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert (abs(by["taken"] - by["target"]) <= 9).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    assert sorted(mix_sources(docs.repartition(5)).collect()) == sorted(mix_sources(docs).collect())
    assert mix_sources(empty).count() == 0


def test_scores_of_held_out_texts_beat_single_words(docs, empty):
    import math
    from collections import Counter

    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, own in words.items() if i % 4 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    got = by_id(score_texts(docs, docs.doc_id % 4 != 0))
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i]["train_tokens"] == total and got[i]["score"] <= 0
    held = [r for i, r in got.items() if i % 4 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_texts(empty, empty.doc_id > 0).count() == 0


def test_scores_follow_the_trigram_formula(docs):
    import math
    from collections import Counter

    runs, after, shares = Counter(), Counter(), Counter()
    words = {r["doc_id"]: ["<", "<", *(r["text"] or "").encode().lower().split(), ">"] for r in docs.collect()}
    for own in words.values():
        for v, u, w in zip(own, own[1:], own[2:]):
            runs.update([(v, u, w), (u, w)])
            after.update([(v, u), u])
            shares[w] += 1
    total, once, twice = sum(shares.values()), *(sum(n == k for n in shares.values()) for k in (1, 2))
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    got = by_id(score_texts(docs, docs.doc_id >= 0))
    for i, own in words.items():
        expected = sum(
            math.log10((runs[v, u, w] + runs[u, w] + PRIOR * (shares[w] - discount) / total) / (after[v, u] + after[u] + PRIOR))
            for v, u, w in zip(own, own[1:], own[2:])
        )
        assert got[i]["score"] == pytest.approx(expected, abs=0.001 * len(own))


def test_languages_of_held_out_texts(spark, empty, tokenizers):
    rng = random.Random(7)
    syllables = {"en": ["the", "ing", "sh", "ow"], "fr": ["eau", "que", "é", "oi"]}  # made-up languages
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 40)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizers)
    new = [(i, text(lang), lang) for i, lang in enumerate(["en", "fr"] * 10)] + [(20, None, "und"), (21, "12 !?", "und"), (22, "", "und")]
    found = by_id(identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model))
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: lang for i, _, lang in new}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_languages(empty, train_languages(empty, tokenizers)).count() == 0


def test_all_segmentations_count_whatever_the_length_of_a_piece():
    pieces = {p: i for i, p in enumerate(["a", "b", "ab", "ba", "abababab", "babababababababa"])}
    chances = np.append(np.arange(1, len(pieces) + 1) / 30, [1e-7, 0.0])

    def summed(text):
        return sum(chances[i] * summed(text[len(p) :]) for p, i in pieces.items() if text.startswith(p)) if text else 1.0

    parts = ["ab" * 9, "abababab", "b" + "ab" * 6, "a"]
    found, lengths = PieceTrie(pieces).lattice(parts)
    got = forward(found, chances[:, None])[lengths, np.arange(len(parts)), 0]
    assert got == pytest.approx([summed(part) for part in parts], rel=1e-12)


def test_the_vocabulary_holds_every_piece(tokenizers):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/{PIECE_MODEL}")
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    assert vocabulary(f"{tokenizers}/{PIECE_MODEL}").keys() == pieces
