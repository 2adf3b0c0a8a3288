"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    A text's ids are then those of its words in a row, so each different word
    is encoded once and looked up afterwards. The cache starts anew when it
    holds ``CACHED_WORDS`` words, which bounds a worker's memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._ids: dict[bytes, bytes] = {}
        self._marks = {mark: self._one(mark) for mark in (b".", b",")}

    def _one(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _bare(self, word: bytes) -> bytes:
        """The word without a last mark that is a token of its own: one that follows a letter or digit."""
        if word[-1:] in self._marks and word[:-1].decode("utf-8", "replace")[-1:].isalnum():
            return word[:-1]
        return word

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; plain ones of letters many at a time."""
        bare = {self._bare(w) for w in words}
        texts = {w: w.decode("utf-8", "replace") for w in bare if w not in self._ids}
        plain = [w for w, text in texts.items() if text.isalpha()]
        if plain:
            line = " ".join(texts[w] for w in plain)
            ids = np.array(self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(plain):
                data, start = ids.tobytes(), 0
                for word, end in zip(plain, (ends * 4).tolist()):
                    self._ids[word] = data[start:end]
                    start = end
        for word in texts:
            if word not in self._ids:
                self._ids[word] = self._one(word)
        for word in words:
            if word not in self._ids:
                self._ids[word] = self._ids[word[:-1]] + self._marks[word[-1:]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin and the last ones end.

        Each different word is looked up once, and its ids are copied to all its places. A null text has no ids.
        """
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        places = split.flatten().dictionary_encode()
        words = [word.encode() for word in places.dictionary.to_pylist()]
        if new := set(words).difference(self._ids):
            if len(self._ids) + len(new) > CACHED_WORDS:
                self._ids.clear()
                new = set(words)
            self._learn(new)
        known = [self._ids[word] for word in words]
        ids = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first = np.cumsum(sizes) - sizes
        word = places.indices.to_numpy()
        counts = sizes[word]
        ends = np.append(0, np.cumsum(counts))
        copied = ids[np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], counts)]
        return copied, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which keeps the words of earlier tasks."""
    return WordEncoder(path)
