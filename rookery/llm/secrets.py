"""Find secrets in whole texts: keyword hits first, anchored patterns at the hits, checksums last.

An Aho-Corasick automaton passes once over each text and reports every keyword.
Patterns run only from a keyword's place. Long hexadecimal runs have no
keyword; a byte translation turns them into runs of one symbol, which a plain
substring search finds. Token formats that embed a checksum count only when it
is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import slices

MARK = "[SECRET]"
HEX_LENGTH = 16
HEX_RUN = b"h" * HEX_LENGTH
HEX_BYTES = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_token(match: re.Match) -> bool:
    """Access tokens whose last six characters are the base-62 CRC-32 of the thirty before."""
    body, value = match[1], 0
    for c in body[-6:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-6].encode())


def base58_check(match: re.Match) -> bool:
    """Extended private keys, which end with four bytes of a double SHA-256."""
    value = 0
    for c in match[0]:
        value = value * 58 + BASE58.index(c)
    if value >= 1 << (82 * 8):
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


# Kind, keywords in lower case, pattern from the keyword on, and what a match must meet to count.
ANCHORED = [
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
     re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), lambda m: len(m[1]) >= 12),
    ("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_token),
    ("npm", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_token),
    ("wallet", ("xprv",), re.compile("xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), base58_check),
]
BASE = ("assign", "access", "hex")
ORDER = {kind: i for i, kind in enumerate((*BASE, "github", "npm", "wallet"))}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for i, (_, keywords, _, _) in enumerate(ANCHORED):
        for keyword in keywords:
            automaton.add_word(keyword, (i, len(keyword)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of every secret, by start and then kind.

    Matches of one kind do not overlap; the leftmost counts.
    """
    raw = text.encode()
    lowered = raw.lower().decode()  # of bytes: A-Z only, so that places stay the same
    hits: dict[int, list[int]] = {}
    for end, (i, length) in automaton.iter(lowered):
        hits.setdefault(i, []).append(end - length + 1)
    found = []
    for i, places in hits.items():
        kind, _, pattern, counts = ANCHORED[i]
        after = 0
        for place in sorted(places):
            if place >= after and (match := pattern.match(text, place)):
                after = match.end()
                if counts(match):
                    found.append((kind, place, after))
    classes, end, characters = raw.translate(HEX_BYTES), 0, 0
    while (start := classes.find(HEX_RUN, end)) >= 0:
        characters += len(raw[end:start].decode())
        end = start + HEX_LENGTH
        while end < len(classes) and classes[end] == HEX_RUN[0]:
            end += 1
        found.append(("hex", characters, characters + end - start))
        characters += end - start
    return sorted(found, key=lambda x: (x[1], ORDER[x[0]]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind it holds and the places of all.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text holds none. Repeated rows are reported each. ``base_sha256`` is the
    digest of the base kinds' spans, ``spans`` lists all as kind:start:end.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in slices(batches):
            found = [find_secrets(text or "", automaton) for text in batch.column("text").to_pylist()]
            listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            columns = [batch.column("doc_id")] + [pa.array([sum(x[0] == kind for x in spans) for spans in found], pa.int64()) for kind in BASE]
            columns.append(pa.array([hashlib.sha256(listed(x for x in spans if x[0] in BASE).encode()).hexdigest() for spans in found], pa.string()))
            columns.append(pa.array([listed(spans) for spans in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret, or group of overlapping ones, replaced by a mark."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], MARK]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced; a null text stays null, ``n_chars`` follows."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in slices(batches):
            texts = [None if text is None else redact(text, find_secrets(text, automaton)) for text in batch.column("text").to_pylist()]
            changed = {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                sizes = np.array([-1 if text is None else len(text) for text in texts])
                changed["n_chars"] = pa.array(sizes, mask=sizes < 0).cast(batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([changed.get(name, batch.column(name)) for name in batch.schema.names], schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
