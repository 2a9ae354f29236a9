"""Secrets in texts: known patterns, and strings that a primed compressor finds new in a sensitive context."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixtab.llm.words import sliced

KINDS = ("assign", "access", "hex", "novel")
#: A keyword, an assignment and its value of 12 characters or more; keywords in either case.
ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KEYWORD = re.compile(r"(?ai:pass(?:word|wd)|secret|token|api_?key)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Words that make a string near them suspicious, and how many characters before it are searched for them.
SENSITIVE = re.compile(r"(?ai:password|passwd|pwd|secret|token|api.?key|private.?key|credential|authorization|bearer|signature)")
NEAR = 40
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_=.-]{14,}[A-Za-z0-9+/_=-]")
#: Compressed bytes that each character must add. Random hex digits add 0.5, names and paths in the dictionary far less.
NOVELTY = 0.45
#: The same for strings without digits: random letters add about 1, names in program code mostly 0.4 to 0.8.
NOVELTY_OF_LETTERS = 0.85
DIGIT = re.compile("[0-9]")
#: What code and configuration hold beside secrets: the compressor knows these strings beforehand.
IDENTIFIERS = """
password passwd secret token api_key apikey access_key private_key public_key client_id client_secret credential
authorization bearer signature certificate username user_name account session cookie header content-type
application/json text/html charset=utf-8 https://www. http://localhost:8080/api/v1/ https://github.com/ .example.com
/usr/local/bin/ /home/user/ /etc/config/ /var/log/ index.html README.md requirements.txt package.json version
return function const static public class import from export default true false null none undefined string integer
boolean get_value set_value read_file write_file created_at updated_at max_length min_length test_case example_
your_password_here changeme placeholder 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
2020-01-01T00:00:00Z 00000000-0000-0000-0000-000000000000 127.0.0.1 192.168.0.1 xxxxxxxxxxxxxxxx ----------------
""".strip()


class Novelty:
    """Bytes for each character that a string adds to the compressed size of the text around it.

    Other copies of the string there are blanked first: a secret used twice is as new as one used once.
    """

    def __init__(self):
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=6, dict_data=known, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        string, n = text[start:end], end - start
        copy = string.strip("+/_=.-") or string
        blank = " " * len(copy)
        # Looked for a string's length further out, so that copies across the border are found too.
        before = text[max(0, start - 200 - n) : start].replace(copy, blank)[-200:]
        around = before + text[end : end + 200 + n].replace(copy, blank)[:200]
        whole = around + string
        size = lambda s: len(self._compressor.compress(s.encode(errors="replace")))
        return (size(whole) - size(around)) / n


def spans(text: str, novelty: Novelty) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of everything reported in one text, in order."""
    found = []
    if KEYWORD.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    reached, covered = 0, None
    for word in SENSITIVE.finditer(text):
        if covered is None:
            covered = bytearray(len(text))
            for start, _, end in found:
                covered[start:end] = b"x" * (end - start)
        # A candidate begins within NEAR characters after the word and is taken whole.
        at = max(reached, word.end())
        while at <= word.end() + NEAR:
            m = CANDIDATE.match(text, at)
            if m is None:
                at += 1
                continue
            at = reached = m.end()
            least = NOVELTY if DIGIT.search(m[0]) else NOVELTY_OF_LETTERS
            if covered.find(b"x", m.start(), m.end()) < 0 and novelty(text, m.start(), m.end()) >= least:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts of each kind, ``base_sha256`` of the pattern spans, and all ``spans``.

    Spans are kind:start:end in code points, end exclusive, by start and then kind, joined by commas.  Kinds are
    ``assign`` (a keyword with a value), ``access`` (access key ids), ``hex`` (long hexadecimal strings) and ``novel``
    (strings near a sensitive word that neither the text around them nor common identifiers explain).  A null text
    counts as empty and has no spans.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            for part in sliced(batch, "text"):
                columns = [[] for _ in names[1:]]
                for text in part.column("text").to_pylist():
                    found = spans(text or "", novelty)
                    told = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
                    base = ",".join(t for t, f in zip(told, found) if f[1] < 3)
                    counts = [sum(f[1] == kind for f in found) for kind in range(4)]
                    for column, value in zip(columns, [*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(told)]):
                        column.append(value)
                arrays = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names)

    kind = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)
