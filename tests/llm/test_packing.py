import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from mixtab.llm.packing import SEQUENCE_TOKENS, packed, plan, word_tokenizer_json
from tests.conftest import data_dir


def check(docs, slack):
    """Every piece against ids that the tokenizer gives for whole texts; every sequence without gaps."""
    tokenizer = Tokenizer.from_str(word_tokenizer_json())
    want = []
    for r in docs.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
            part = np.array(ids[start : start + SEQUENCE_TOKENS], "<u4")
            want.append((r.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = packed(docs, word_tokenizer_json()).collect()
    assert sorted((tuple(r[:5]) for r in rows), key=repr) == sorted(want, key=repr)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= SEQUENCE_TOKENS
    least = -(-sum(w[3] for w in want) // SEQUENCE_TOKENS)
    assert len(sequences) <= least * (1 + slack) + 1
    return len(sequences), least


def test_table(spark):
    check(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"), 0.01)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "a b"), (4, "x " * 5000), (5, "don't\x01 <|endoftext|> \x01 É")]
    check(spark.createDataFrame(rows, "doc_id long, text string"), 0.5)
    assert packed(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer_json()).count() == 0


def test_plan_uses_every_piece_once():
    rng = random.Random(3)
    for histogram in ({}, {2048: 5}, {1025: 7}, {1500: 1000, 548: 990}, {rng.randint(1, 2048): rng.randint(1, 900) for _ in range(300)}):
        used = {}
        for config, times in plan(histogram):
            assert times > 0 and sum(n * k for n, k in config.items()) <= SEQUENCE_TOKENS
            for n, k in config.items():
                used[n] = used.get(n, 0) + k * times
        assert used == histogram
