"""Token ids of whole Arrow text columns, with a tokenizer whose words are encoded apart from each other."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mixtab.llm.words import Words

#: A control character that is one token wherever it stands alone; it parts the words of one call.
MARK = "\x01"
#: Different words a Python process remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Text bytes encoded at a time; a word needs some 50 times its own size while it is looked up.
ENCODED_BYTES = 1_000_000


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The tokenizer of this Python process, so that later tasks know the words of earlier ones."""
    # Spark gives each task one core; threads of the tokenizer's own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(tokenizer_json)


class WordTokenizer:
    """Encodes each different word once and looks the others up by hash.

    Valid for tokenizers that drop white space and never join characters across it, so that a text's ids are its
    words' ids in order.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        (self._mark,) = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._first, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one more entry than texts)."""
        words = Words(texts)
        coded = pc.dictionary_encode(pa.array(words.hashes()))
        hashes, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        # Codes are given in order of appearance, so each new one exceeds all before it.
        where = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)) if len(which) else which
        order = np.argsort(hashes)
        self._learn(words, hashes[order], where[order])
        at = np.searchsorted(self._hashes, hashes)[which]
        count = self._count[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], count)
        return self._ids[np.repeat(self._first[at], count) + within], ends[words.row_starts]

    def _learn(self, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[place] != hashes
        new |= place == len(self._hashes)
        if not new.any():
            return
        where, place, data = where[new], place[new], words.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist())]
        ids, count = self._encode_words(spelled)
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, ids])
        self._hashes = np.insert(self._hashes, place, hashes[new])
        self._first = np.insert(self._first, place, first)
        self._count = np.insert(self._count, place, count)

    def _encode_words(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words in order, and how many each word has.  Many words go into one text."""
        odd = {i: self._tokenizer.encode(w, add_special_tokens=False).ids for i, w in enumerate(spelled) if MARK in w}
        plain = ["" if i in odd else w for i, w in enumerate(spelled)] if odd else spelled
        texts = [f" {MARK} ".join([*plain[i : i + 1000], ""]) for i in range(0, len(plain), 1000)]
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = np.flatnonzero(ids == self._mark)
        count = np.diff(ends, prepend=-1) - 1
        ids = ids[ids != self._mark]
        for i, own in odd.items():
            ids = np.insert(ids, int(count[:i].sum()), own)
            count[i] = len(own)
        return ids, count
