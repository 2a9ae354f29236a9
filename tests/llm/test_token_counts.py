import base64
from collections import defaultdict

import tiktoken

from pyspark.sql import functions as F

from mixtab.llm.token_counts import SPLIT, byte_ranks, section_tokens
from tests.conftest import data_dir


def encoding():
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, byte_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def by_walking_bytes(text, enc):
    """Give every token to the section with most of its bytes, one byte at a time."""
    sections = text.encode().split(b"\n")
    sizes = [len(s) + 1 for s in sections[:-1]] + ([len(sections[-1])] if sections[-1] or len(sections) == 1 else [])
    of_byte = [i for i, n in enumerate(sizes) for _ in range(n)]
    counts, at = [0] * len(sizes), 0
    for token in enc.encode_ordinary(text):
        own = of_byte[at : at + len(enc.decode_single_token_bytes(token))]
        at += len(own)
        counts[max(sorted(set(own)), key=own.count)] += 1
    return list(zip(sizes, counts))


def compare(spark, rows):
    enc, got = encoding(), defaultdict(list)
    for r in section_tokens(spark.createDataFrame(rows, "doc_id long, text string"), byte_ranks()).collect():
        got[r.doc_id].append((r.section, r.n_bytes, r.n_tokens))
    for doc_id, text in rows:
        assert [x[1:] for x in sorted(got[doc_id])] == by_walking_bytes(text or "", enc)


def test_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    compare(spark, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_odd_texts(spark):
    texts = [None, "", "\n", "a\n\n\n\nb", "  \n   \n  x", "é\r\nü\n", "\n\n\n", "日本\n語 🎉\n", "x" * 3000 + "\n"]
    compare(spark, list(enumerate(texts)))
    assert section_tokens(spark.createDataFrame([], "doc_id long, text string"), byte_ranks()).count() == 0


def test_long_white_space(spark):
    """Long runs are tokenised as the pattern would split them, and a million characters don't end the job."""
    blanks = [" " * 3000, "\t " * 600 + "\n" * 1200, " " * 1001, "\x1c" * 1500 + " " * 1000]
    compare(spark, list(enumerate([t for b in blanks for t in (b, b + "x", "x" + b + "é", f"a{b}b{b}", b + "\x1cx")])))
    rows = [(i, s * 1_000_000 + end) for i, (s, end) in enumerate([(" ", ""), (" ", "x"), ("\n", "x")])]
    found = section_tokens(spark.createDataFrame(rows, "doc_id long, text string"), byte_ranks())
    assert {r.doc_id: r.n for r in found.groupBy("doc_id").agg(F.sum("n_bytes").alias("n")).collect()} == {0: 1_000_000, 1: 1_000_001, 2: 1_000_001}
