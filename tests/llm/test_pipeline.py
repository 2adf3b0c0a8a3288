"""The stages that turn documents into training sequences, on small made-up documents."""

import os
import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def table(spark):
    def build(*rows):
        full = [(i, text, lang, source, None if text is None else len(text)) for i, text, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


def kept(df):
    return sorted((r["doc_id"], r["text"]) for r in df.collect())


def test_documents_of_repeated_lines_alone_go(spark, table):
    line = "one line of six whole words"
    docs = table(
        (1, f"{line}\nand something of its own", "en", "a"), (2, line, "en", "a"), (3, f"\n{line}\n \t\n\n", None, None),
        (4, f"{line}\nnew words", "en", "a"), (6, "", "en", "a"), (7, "\n\n", "en", "a"),
    )
    got = pipeline.remove_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    rows = {r["doc_id"]: r for r in got.collect()}
    assert sorted(rows) == [1, 4, 6, 7]  # the last two had no line that stands earlier
    assert rows[4]["text"].strip() == "new words" and rows[4]["n_chars"] == len(rows[4]["text"])


def test_one_of_near_copies_stays(spark, table):
    words = " ".join(f"w{i}" for i in range(400))
    docs = table((5, words, "en", "a"), (3, words.upper(), None, None), (9, "other words altogether", "en", "b"), (9, "other words altogether", "en", "b"))
    got = pipeline.keep_one_of_near_copies(spark, docs, "")
    assert got.columns == docs.columns and kept(got) == [(3, words.upper()), (9, "other words altogether")]


def test_the_mix_repeats_whole_documents(spark, table):
    docs = table(*((i, "five words in each text", "en", "big" if i % 10 else None) for i in range(60)), (60, None, None, "big"))
    got = pipeline.mix_by_source(spark, docs, "")
    times = {}
    for i, text in kept(got):
        times[i] = times.get(i, 0) + 1
        assert text == "five words in each text"
    assert got.columns == docs.columns and max(times.values()) <= 3
    assert {i for i in times if i % 10 == 0} == set(range(0, 60, 10))  # the small source has the greater weight


def test_all_stages_in_a_row(spark, table):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    syllables = {"en": ["the", "ing", "sh", "ow"], "fr": ["eau", "que", "é", "oi"]}  # made-up languages
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang, lang) for i, lang in enumerate(["en", "fr"] * 30)]
    rows += [(100, rows[0][1], "en", "en"), (101, None, "en", "en"), (102, "", None, None), (103, "12 !?", "en", "en")]
    folder = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    table(*rows).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} <= set(range(60)) and len({r["doc_id"] for r in pieces}) > 40
    places = {}
    for r in pieces:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096

    docs = table()
    for name, stage in pipeline.STAGES:
        got = stage(spark, docs, folder)
        assert got.count() == 0, name
        assert name == "packing" or got.columns == docs.columns
