"""Scores texts with a trigram language model that grows with its corpus.

With c counts in training texts and p(w) a word's discounted share, a word w
after v and u has probability (c(v, u, w) + c(u, w) + m p(w)) / (c(v, u) + c(u) + m).
Its logarithm is a sum of terms that each need the counts of runs that end in
one word only: p(w), what c(u, w) and c(v, u, w) add to it, and the divisor
that w and the word before it bring as the context of the next word. So
the corpus is dealt out by word once; each shard counts its words, keeps them
as a compact trie, and scores its share of every text. The shares of a batch
of texts come back together and are added up there.

Words that make up 1/65,536 of the corpus or more (there can't be more than
65,536 of them) are dealt out by word and context together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm.scratch import Scratch
from tasador.llm.trie import Trie

END = np.uint64(2)  # not a word; hashes of words are above it
PRIOR = 300.0
FREQUENT = 1 << 16
#: Tokens of all texts that are scored together; a shard's arrays take some 300 bytes for each.
SHARD_TOKENS = 600_000
BATCH_TOKENS = 1_000_000
CACHED_WORDS = 500_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Parts of one that sums of logarithms are rounded to on the way back from the shards.
FINE = 1 << 32
#: What a shard adds up for each text, and the step it is counted in.
SUMS = {"n_tokens": 1, "n_known": 1, "base": 1 / FINE, "score": Trie.STEP}


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, their first bytes together, then their second ones and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class WordHashes(dict):
    """64-bit numbers of words, remembered up to ``CACHED_WORDS``."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        number = self[word] = max(3, xxhash.xxh3_64_intdigest(word) >> 1)
        return number


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents some at a time: ids, training flags, lengths, and all tokens in a row."""
    hashes = WordHashes()
    ids, learn, parts, held = [], [], [], 0
    for batch in batches:
        for doc, training, text in zip(batch["doc_id"].to_pylist(), batch["training"].to_pylist(), batch["text"]):
            words = (text.as_py() or b"").lower().split()
            parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            ids.append(doc)
            learn.append(training)
            held += len(words) + 1
            if held >= BATCH_TOKENS:
                yield _joined(ids, learn, parts)
                ids, learn, parts, held = [], [], [], 0
    if ids:
        yield _joined(ids, learn, parts)


def _joined(ids: list[int], learn: list[bool], parts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(p) + 1 for p in parts])
    tokens = np.full(lengths.sum(), END)
    tokens[np.delete(np.arange(len(tokens)), np.cumsum(lengths) - 1)] = np.concatenate(parts)
    return np.array(ids, np.int64), np.array(learn, bool), lengths, tokens


def _word_counts(texts: DataFrame) -> DataFrame:
    """Each ``word`` with its counts ``n`` in training texts and ``tokens`` in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learn, lengths, tokens in _tokens(batches):
            words, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            n = np.bincount(at[np.repeat(learn, lengths)], minlength=len(words))
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(n), pa.array(counts)], ["word", "n", "tokens"])

    counts = texts.mapInArrow(run, "word long, n long, tokens long").groupBy("word")
    return counts.agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))


def _dealt(texts: DataFrame, frequent: np.ndarray, ranks: np.ndarray, shards: int) -> DataFrame:
    """Tokens with the two words before each, packed in a row for each shard and batch.

    A word before another is known by its rank (from 1) among the frequent
    words, or else by 32 bits of its hash; the start of a text is 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (ids, learn, lengths, tokens) in enumerate(_tokens(batches)):
            at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
            common = frequent[at] == tokens
            short = np.where(common, ranks[at], np.maximum(tokens.astype(np.uint32), np.uint32(FREQUENT + 1)))
            starts = np.cumsum(lengths) - lengths
            before = np.concatenate([[0], short[:-1]]).astype(np.uint32)
            before[starts] = 0
            second = np.concatenate([[0], before[:-1]]).astype(np.uint32)
            second[starts] = 0
            key = (np.where(common, tokens ^ ((before + np.uint64(1)) * MIXER), tokens) * MIXER) >> np.uint64(32)
            shard = ((key * np.uint64(shards)) >> np.uint64(32)).astype(np.int32)
            order = np.lexsort((tokens, shard))
            doc = np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)[order]
            words, before, second = tokens[order], before[order], second[order]
            at = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for s in np.flatnonzero(np.diff(at)).tolist():
                part = slice(at[s], at[s + 1])
                own, docs = np.unique(doc[part], return_inverse=True)
                data = (np.diff(ids[own], prepend=0), learn[own], docs.astype(np.uint32), np.diff(words[part], prepend=np.uint64(0)))
                rows.append((s, task + number, *map(_packed, (*data, before[part], second[part]))))
            kinds = [pa.int32(), pa.int64()] + [pa.binary()] * 6
            names = ["shard", "batch", "ids", "learn", "docs", "words", "before", "second"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "shard int, batch long, ids binary, learn binary, docs binary, words binary, before binary, second binary"
    return texts.mapInArrow(run, schema)


def _added_up(frame: pd.DataFrame) -> pd.DataFrame:
    """The sums of each text of a batch over all shards; ids come as differences."""
    ids, place = np.unique(np.concatenate([np.cumsum(_unpacked(x, np.int64)) for x in frame["ids"]]), return_inverse=True)
    sums = {c: np.bincount(place, np.concatenate([_unpacked(x, np.int64) for x in frame[c]])) * step for c, step in SUMS.items()}
    return pd.DataFrame({"doc_id": ids} | sums).astype({"n_tokens": "int64", "n_known": "int64"})


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of those where ``training`` is true.

    A-Z are lower-cased, words split at ASCII white space; each text has an end
    after its words, which counts as a token. Returns a row for each
    ``doc_id``: ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score`` (the trigram model, in
    which all unseen words share one probability). Null texts count as empty;
    the figures of rows that share a ``doc_id`` are added up.
    """
    scratch = Scratch(docs.sparkSession, "scoring")
    texts = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), F.col(text).cast("binary").alias("text"))
    counts = scratch.put(_word_counts(texts), "words")
    of_n = [F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)]
    total, tokens, distinct, once, twice = (x or 0 for x in counts.agg(F.sum("n"), F.sum("tokens"), *of_n).first())
    starts = docs.where(training).count()
    common = counts.where(F.col("tokens") * FREQUENT >= tokens).orderBy("word").collect()
    frequent = np.array([r["word"] for r in common] or [0], np.uint64)
    frequent_n = np.array([r["n"] for r in common] or [0], np.int64)
    ranks = np.empty(len(frequent), np.uint32)
    ranks[np.argsort([-r["tokens"] for r in common] or [0], kind="stable")] = np.arange(1, len(frequent) + 1)
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    unseen = np.log10(discount * distinct / total) if total else 0.0
    shards = max(1, round(tokens / SHARD_TOKENS))

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        learn, docs, before, second = (
            [_unpacked(x, kind) for x in frame[c]]
            for c, kind in (("learn", bool), ("docs", np.uint32), ("before", np.uint32), ("second", np.uint32))
        )
        first = np.cumsum([0] + [len(x) for x in learn])
        doc = np.concatenate([d + np.uint32(f) for d, f in zip(docs, first)])
        words = np.concatenate([np.cumsum(_unpacked(x, np.uint64)) for x in frame["words"]])
        learn = np.concatenate(learn)
        contexts = np.concatenate(before).astype(np.uint64) << np.uint64(32) | np.concatenate(second)
        del docs, before, second
        order = np.lexsort((contexts, words))
        doc, words, contexts = doc[order], words[order], contexts[order]
        new_word = np.append(True, words[1:] != words[:-1])
        before = (contexts >> np.uint64(32)).astype(np.uint32)
        new_pair = new_word | np.append(True, before[1:] != before[:-1])
        triple = np.flatnonzero(new_word | np.append(True, contexts[1:] != contexts[:-1]))
        pair = np.flatnonzero(new_pair)
        triple_pair = np.cumsum(new_pair[triple]) - 1
        seen_triples = np.add.reduceat(learn[doc].astype(np.int64), triple)  # c(v, u, w)
        seen = np.bincount(triple_pair, seen_triples).astype(np.int64)  # c(u, w)
        pair_word = np.cumsum(new_word[pair]) - 1
        n = np.bincount(pair_word, seen).astype(np.int64)  # c(w)
        distinct_words = words[new_word]
        at = np.minimum(np.searchsorted(frequent, distinct_words), len(frequent) - 1)
        n = np.where(frequent[at] == distinct_words, frequent_n[at], n)

        share = (n - discount) / max(total, 1)
        is_end = distinct_words == END
        as_context = np.where(is_end, 0.0, np.log10(PRIOR / (n + PRIOR)))
        known = n > 0
        place = np.cumsum(known) - 1
        pairs, triples = np.flatnonzero(seen > 0), np.flatnonzero(seen_triples > 0)
        of, under = pair_word[pairs], triple_pair[triples]
        pair_place = np.cumsum(seen > 0) - 1
        second = (contexts[triple] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        numbered, number = np.unique(np.concatenate([before[pair], second]), return_inverse=True)
        first_number, second_number = number[: len(pair)], number[len(pair) :]
        # A pair's value is what it adds as an end of a run, less what it adds to the divisor of the next word.
        pair_as_context = np.where(is_end[of], 0.0, np.log10(1 + seen[pairs] / (n[of] + PRIOR)))
        prior = PRIOR * share[pair_word[under]]
        trie = Trie(
            distinct_words[known],
            np.log10(share[known]) + as_context[known],
            [
                (place[of], first_number[pairs], np.log10(1 + seen[pairs] / (PRIOR * share[of])) - pair_as_context),
                (pair_place[under], second_number[triples], np.log10(1 + seen_triples[triples] / (seen[under] + prior))),
            ],
        )
        found, value = trie.find(distinct_words)
        at, more = trie.below(1, found[pair_word], first_number)
        _, most = trie.below(2, at[triple_pair], second_number)
        each = np.diff(np.append(triple, len(words)))
        word = pair_word[triple_pair]
        is_known = np.repeat(found[word] >= 0, each)
        scores = np.repeat(np.where(found[word] >= 0, value[word] + more[triple_pair] + most, 0.0), each)
        base = np.repeat(np.log10(1.0 + n[word]), each)
        sums = zip(SUMS.items(), (None, is_known, base, scores))
        counted = {c: np.rint(np.bincount(doc, x, first[-1]) / step).astype(np.int64) for (c, step), x in sums}
        packed = {c: [_packed(part) for part in np.split(x, first[1:-1])] for c, x in counted.items()}
        return pd.DataFrame({"batch": frame["batch"], "ids": frame["ids"]} | packed)

    shares = _dealt(texts, frequent, ranks, shards).groupBy("shard").applyInPandas(
        score, "batch long, ids binary, n_tokens binary, n_known binary, base binary, score binary"
    )
    parts = shares.groupBy("batch").applyInPandas(_added_up, "doc_id long, n_tokens long, n_known long, base double, score double")
    unknown = F.col("n_tokens") - F.col("n_known")
    sums = parts.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + unknown * F.lit(float(unseen)) + F.lit(float(np.log10(PRIOR / (2 * starts + PRIOR))))).alias("score"),
    )
