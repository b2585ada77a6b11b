"""Secrets in texts: known forms by pattern, and random strings by how badly a tokenizer compresses them."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Strings that may be random: long, of the characters that encoded keys use.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Public identifiers and digests: a UUID, and hexadecimal digests of 128 to 512 bits.
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"[0-9a-fA-F]+")
_DIGEST_LENGTHS = (32, 40, 48, 56, 64, 96, 128)
# What parts an identifier: a date, a phone number, an ISBN or a file name has only numbers and words between these.
_BETWEEN_PARTS = re.compile(r"[-_/+=]+|(?<=[0-9])[TZ](?![A-Za-z])")
_SHORT_WORD = 4

# Splits a text into the pieces that the 50k byte-level vocabulary encodes one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
_TYPES = {
    "n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "base_sha256": pa.string(), "spans": pa.string(),
}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tiktoken encoding of a rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of assigned passwords and keys, access key ids and long hexadecimal strings."""
    found = [(m.start(), m.end(), 0, "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1, "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, "hex") for m in _HEX.finditer(text)]
    return [(start, end, kind) for start, end, _, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def random_strings(text: str, encoding: tiktoken.Encoding, most_chars: float = 2.0) -> list[tuple[int, int, str]]:
    """(start, end, "random") of long strings that get one token for at most ``most_chars`` characters.

    Words, even rare ones, are made of pieces that the vocabulary knows; a
    random string isn't. A candidate mixes digits with letters, or both cases
    within a word, and isn't a UUID, a digest, or made of plain numbers and
    words, as dates, phone numbers and file names are: those name public things.
    """
    found = []
    for m in _CANDIDATE.finditer(text):
        own = m[0]
        digit = any("0" <= c <= "9" for c in own)
        lower, upper = own != own.upper(), own != own.lower()
        if not (lower or upper) or not (digit or lower and upper and own[1:] != own[1:].lower()):
            continue
        if _UUID.fullmatch(own) or len(own) in _DIGEST_LENGTHS and _DIGEST.fullmatch(own):
            continue
        if _is_plain(own, encoding, most_chars):
            continue
        if len(own) <= most_chars * len(encoding.encode_ordinary(own)):
            found.append((m.start(), m.end(), "random"))
    return found


def _is_plain(text: str, encoding: tiktoken.Encoding, most_chars: float) -> bool:
    parts = [part for part in _BETWEEN_PARTS.split(text) if part]
    known = lambda word: len(word) <= _SHORT_WORD or len(word) > most_chars * len(encoding.encode_ordinary(word))
    return len(parts) > 1 and all(part.isdigit() or part.isalpha() and known(part) for part in parts)


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _found(text: str, encoding: tiktoken.Encoding, most_chars: float) -> tuple:
    base = known_forms(text)
    kinds = [kind for _, _, kind in base]
    every = sorted([*base, *random_strings(text, encoding, most_chars)], key=lambda x: x[0])
    digest = hashlib.sha256(written(base).encode()).hexdigest()
    return kinds.count("assign"), kinds.count("access"), kinds.count("hex"), digest, written(every)


def scan(text: Column, ranks: str, most_chars: float = 2.0) -> Column:
    """The secrets of a text column, as a struct.

    ``spans`` lists every find as kind:start:end, by start, in code points
    with an exclusive end; ``n_assign``, ``n_access`` and ``n_hex`` count the
    known forms and ``base_sha256`` is the digest of their own list. Finds of
    different kinds may overlap. ``ranks`` is a tiktoken rank file that each
    executor can read. A null text counts as empty: no finds.
    """

    @F.arrow_udf(SPANS)
    def scanned(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks)
        for texts in parts:
            rows = [_found(text.as_py() or "", encoding, most_chars) for text in texts]
            columns = list(zip(*rows, strict=True)) or [[]] * len(_TYPES)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, _TYPES.values(), strict=True)]
            yield pa.StructArray.from_arrays(arrays, list(_TYPES))

    return scanned(text)
