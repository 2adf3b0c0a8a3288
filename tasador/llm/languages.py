"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to split it into pieces, found by
a forward pass; a text's is the product over its words. The prediction is the
language under which the text is likeliest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"
#: Longer words are scored in parts of so many characters.
LONGEST_WORD = 40
#: Probability of a single character outside the vocabulary, in any language.
UNKNOWN = 1e-7
CACHED_WORDS = 800_000
#: Words are segmented so many parts at a time.
BLOCK_PARTS = 8192
#: Texts are scored together up to so many characters.
CHUNK_CHARS = 500_000
MARKS = ".,;:!?|()[]\"'*#"
UNDETERMINED = "und"


def vocabulary(path: str) -> dict[str, int]:
    """Lower-case pieces of a sentencepiece model, numbered from 0."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i))
    return {p: i for i, p in enumerate(dict.fromkeys(pieces))}


def words_of(text: str) -> list[str]:
    return text.lower().split()


def parts_of(word: str) -> list[str]:
    """What of a word is segmented: no outer punctuation, cut if very long."""
    word = word.strip(MARKS)
    if not any(map(str.isalpha, word)):
        return []
    word = WORD_START + word
    return [word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


class PieceTrie:
    """A vocabulary as a trie of characters that many words walk at once.

    ``unknown`` numbers a character that is no piece, ``none`` a length at
    which no piece fits.
    """

    def __init__(self, pieces: dict[str, int]):
        self.unknown, self.none = len(pieces), len(pieces) + 1
        self.longest = max(map(len, pieces))
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[n[:-1]] << 21 | ord(n[-1]), node, pieces.get(n, self.none)) for n, node in nodes.items() if n)
        self._steps, self._nodes, self._numbers = np.array(steps, np.int64).T.copy()

    def lattice(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece of each length that starts at each character of each part, and the parts' lengths.

        The first array goes by piece length - 1, place and part.
        """
        lengths = np.array([len(part) for part in parts])
        n, width = len(parts), int(lengths.max())
        letters = np.array(parts, f"U{width}").view(np.uint32).reshape(n, width).T.ravel().astype(np.int64)
        inside = (np.arange(width)[:, None] < lengths).ravel()
        longest = min(self.longest, width)
        found = np.full((longest, width * n), self.none, np.int32)
        start = np.flatnonzero(inside)
        node = np.zeros(len(start), np.int64)
        for longer in range(longest):
            goes_on = start + longer * n < width * n
            start, node = start[goes_on], node[goes_on]
            step = node << 21 | letters[start + longer * n]
            place = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            known = self._steps[place] == step
            start, place = start[known], place[known]
            node = self._nodes[place]
            found[longer, start] = self._numbers[place]
        found[0, inside & (found[0] == self.none)] = self.unknown
        return found.reshape(longest, width, n), lengths


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each prefix, by its length, part and column of ``chances``."""
    longest, width, n = found.shape
    sums = np.zeros((width + 1, n, chances.shape[1]))
    sums[0] = 1.0
    none = len(chances) - 1
    for end in range(1, width + 1):
        for length in range(1, min(longest, end) + 1):
            piece = found[length - 1, end - length]
            fits = np.flatnonzero(piece != none)  # few parts have a long piece at the same place
            if len(fits):
                sums[end, fits] += sums[end - length, fits] * chances[piece[fits]]
    return sums


def expected_pieces(found: np.ndarray, lengths: np.ndarray, n: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected in parts that occur ``n`` times, over all segmentations."""
    longest, width, parts = found.shape
    ahead = forward(found, chance[:, None])[:, :, 0]
    each = np.arange(parts)
    scale = n / ahead[lengths, each]
    behind = np.zeros((width + 1, parts))
    behind[lengths, each] = 1.0
    used = np.zeros(found.shape)
    for start in reversed(range(width)):
        for length in range(1, min(longest, width - start) + 1):
            onward = chance[found[length - 1, start]] * behind[start + length]
            behind[start] += onward
            used[length - 1, start] = ahead[start] * onward * scale
    return np.bincount(found.ravel(), used.ravel(), len(chance))


def in_blocks(parts: list[str]) -> Iterator[np.ndarray]:
    """Places of parts of like length, a bounded number at a time."""
    order = np.argsort([len(part) for part in parts], kind="stable")
    return (order[i : i + BLOCK_PARTS] for i in range(0, len(order), BLOCK_PARTS))


def fit_pieces(counts: dict[str, int], trie: PieceTrie, rounds: int = 3) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its word counts.

    The last two entries are those of an unknown character and of no piece.
    """
    parts = [(part, n) for word, n in counts.items() for part in parts_of(word)]
    texts, n = [part for part, _ in parts], np.array([n for _, n in parts], float)
    blocks = [(*trie.lattice([texts[i] for i in block]), n[block]) for block in in_blocks(texts)]
    chance = np.full(trie.none + 1, 1.0 / trie.unknown)
    chance[-2:] = UNKNOWN, 0.0
    for _ in range(rounds):
        expected = sum((expected_pieces(*block, chance) for block in blocks), np.full(len(chance), 0.05))
        chance[:-2] = expected[:-2] / expected[:-2].sum()
    return chance


@dataclass
class LanguageModel:
    """Piece probabilities by language, over one vocabulary."""

    trie: PieceTrie
    chances: dict[str, np.ndarray]

    def score(self, words: list[str]) -> np.ndarray:
        """Words' log probabilities, a row for each word and a column for each language; zeros without a letter."""
        parts = [(i, part) for i, word in enumerate(words) for part in parts_of(word)]
        owner, texts = np.array([i for i, _ in parts], int), [part for _, part in parts]
        chances = np.stack(list(self.chances.values()), axis=1)
        scores = np.zeros((len(words), len(self.chances)))
        for block in in_blocks(texts):
            found, lengths = self.trie.lattice([texts[i] for i in block])
            whole = forward(found, chances)[lengths, np.arange(len(block))]
            np.add.at(scores, owner[block], np.log(np.maximum(whole, 1e-300)))
        return scores


def train_languages(labelled: DataFrame, tokenizer_dir: str, sample_docs: int = 500, text: str = "text") -> LanguageModel:
    """Fit a model on a sample of about ``sample_docs`` documents of each language.

    ``labelled`` has ``doc_id``, ``lang`` and the text; rows with a null in
    one of these don't count. The sample is the same in every run. Only its
    word counts, bounded by ``sample_docs``, come to the driver.
    """
    rows = labelled.select("doc_id", "lang", F.col(text).alias("text")).dropna()
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share")))  # as many as the model has languages
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(share, "lang").where(draw < F.col("share"))
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    counts: dict[str, dict[str, int]] = {}
    for lang, word, n in words.groupBy("lang", "word").count().orderBy("lang", "word").collect():
        counts.setdefault(lang, {})[word] = n
    trie = PieceTrie(vocabulary(os.path.join(tokenizer_dir, PIECE_MODEL)))
    return LanguageModel(trie, {lang: fit_pieces(known, trie) for lang, known in counts.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Predict the language of each whole text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the language's probability given the text, all languages
    being equally likely before. Texts that are null or have no letter, and
    all texts of a model without languages, give ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed vocabulary times the languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, score = list(shared.value.chances), shared.value.score
        known: dict[str, int] = {}
        table = np.zeros((CACHED_WORDS, len(names)))

        def totals(texts: list[str]) -> np.ndarray:
            """Log probabilities of some texts in each language."""
            words = [words_of(text) for text in texts]
            new = set().union(*words).difference(known)
            if len(known) + 2 * len(new) > CACHED_WORDS:
                known.clear()
                new = set().union(*words)
            if 2 * len(new) > CACHED_WORDS:  # a text longer than the cache
                return np.array([sum(score(w[i : i + 10_000]).sum(axis=0) for i in range(0, len(w), 10_000)) for w in words])
            if new:
                bare = {word: word.strip(MARKS) for word in new}
                cores = list(set(bare.values()).difference(known))
                table[len(known) : len(known) + len(cores)] = score(cores)
                known.update(zip(cores, range(len(known), len(known) + len(cores))))
                known.update((word, known[core]) for word, core in bare.items())
            return np.array([table[[known[w] for w in own]].sum(axis=0) for own in words])

        for batch in batches:
            pred, sure = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows
            rows, texts, size = [], [], 0
            for i, value in enumerate(chain(batch["text"], [None])):
                text = value.as_py() if value is not None else None
                if names and text and any(map(str.isalpha, text)):
                    rows.append(i)
                    texts.append(text)
                    size += len(text)
                if texts and (value is None or size > CHUNK_CHARS):
                    for row, total in zip(rows, totals(texts)):
                        best = int(total.argmax())
                        pred[row], sure[row] = names[best], float(1 / np.exp(total - total[best]).sum())
                    rows, texts, size = [], [], 0
            yield pa.record_batch(
                [batch["doc_id"], pa.array(pred, pa.string()), pa.array(sure, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    schema = "doc_id long, lang_pred string, score double"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(run, schema)
