"""Secret scan: known credential shapes, and strings that nothing nearby explains.

Three patterns find assigned secrets, access keys and long hex strings. Beyond
them, every string behind a word such as "key" or "auth" on its line is
compressed with zstandard, primed with a dictionary of common identifiers and
the text around it, without other copies of the string. What is known there
costs a few bytes; a secret costs nearly as much as random characters of the
same kinds, and is reported as ``novel``. So is the body of a private key.
Names put together from words are left out, since short ones compress badly too.

Positions are code points, end exclusive. Defined results: NULL text is empty,
equal texts have equal findings, an empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffhouse.llm.batches import map_texts

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: What follows a keyword on its line, strings in it that could be a secret, and the body of a private key.
SENSITIVE = re.compile(r"(?:key|token|secret|passw|pwd|auth|bearer|credential|private|signature)[^\n]*", re.I)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=-]{12,}(?:\.[A-Za-z0-9+/_=-]+)*")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+((?:[A-Za-z0-9+/=\s:,]|-(?!----))*+)")
#: Words in a name, in either case.
WORD_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
KEYWORDS = ("key", "token", "secret", "passw", "pwd", "auth", "bearer", "credential", "private", "signature")
#: Identifiers and values that often follow those words without being secret.
IDENTIFIERS = b"""
access_token refresh_token client_secret client_id api_key apiKey API_KEY secret_key private_key public_key
authorization authentication Authorization Bearer Basic username password PASSWORD passwordHash keyboard keyword
getToken setToken tokenizer token_type expires_in signature credentials environment configuration process.env
os.environ getenv config.get settings application development production example placeholder changeme undefined
your-api-key-here your_secret_here xxxxxxxxxxxxxxxx 0000000000000000 1234567890 abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef http:// https:// localhost 127.0.0.1 function return const string
"""
AROUND = 1000


@lru_cache(256)
def _random_like(size: int, alphabet: str) -> bytes:
    return "".join(random.Random(size).choices(alphabet, k=size)).encode()


def _alphabet(candidate: str) -> str:
    """The characters that ``candidate`` is drawn from, by kind."""
    used = set(candidate)
    for hexadecimal in ("0123456789abcdef", "0123456789ABCDEF"):
        if used <= set(hexadecimal):
            return hexadecimal
    kinds = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return "".join([k for k in kinds if used & set(k)] + sorted(used - set("".join(kinds))))


def surroundings(text: str, start: int, end: int) -> str:
    """The text around [``start``, ``end``) without other copies of what stands there."""
    candidate, size = text[start:end], end - start
    first, last = max(0, start - AROUND), min(len(text), end + AROUND)
    cut = text.find(candidate, max(0, first - size + 1), min(start, first + size - 1))
    if 0 <= cut < first:
        first = cut + size
    cut = text.rfind(candidate, max(end, last - size + 1), last + size - 1)
    if cut >= 0 and cut + size > last:
        last = cut
    return text[first:start].replace(candidate, "") + text[end:last].replace(candidate, "")


def novelty(candidate: str, around: str) -> float:
    """Bytes that ``candidate`` adds to a stream primed with ``around`` and the
    identifiers, as a share of what random characters of its kinds add."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False)
    empty = len(packer.compress(b""))
    return (len(packer.compress(candidate.encode())) - empty) / (len(packer.compress(_random_like(len(candidate), _alphabet(candidate)))) - empty)


def is_name(candidate: str) -> bool:
    """Whether ``candidate`` is put together from words, as identifiers are: few
    numbers, three letters a word or more, and a quarter of them vowels."""
    parts = WORD_PART.findall(candidate)
    letters = sum(map(len, parts))
    vowels = len(re.findall(r"[aeiou]", candidate, re.I))
    return len(re.findall(r"\d+", candidate)) <= 2 and letters >= 3 * len(parts) and 4 * vowels >= letters


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Where a secret without a known shape could be."""
    for block in KEY_BLOCK.finditer(text):
        body = block[1].rstrip()
        if len(body) >= 12:
            yield block.start(1), block.start(1) + len(body)
    for line in SENSITIVE.finditer(text):
        for m in CANDIDATE.finditer(text, line.start(), line.end()):
            if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0]) and not is_name(m[0]):
                yield m.span()


def find(text: str, least: float = 0.85) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then in the order of ``KINDS``.

    ``least`` is the novelty from which a string in sensitive context counts;
    it must also mix letters and digits and overlap no known shape.
    """
    lowered = text.lower()
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    if any(k in lowered for k in KEYWORDS):
        known = list(found)
        for start, end in _candidates(text):
            if not any(a < end and start < b for _, a, b in known) and novelty(text[start:end], surroundings(text, start, end)) >= least:
                found.append(("novel", start, end))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def scan(docs: DataFrame, least: float = 0.85) -> DataFrame:
    """``docs`` without text, plus ``found``: its secrets in order."""

    def run(texts: list[str]) -> list[tuple]:
        return [([{"kind": k, "start": a, "end": b} for k, a, b in find(t, least)],) for t in texts]

    return map_texts(docs, "text", "found array<struct<kind:string,start:long,end:long>>", run)


def written(found: Column) -> Column:
    """``found`` as kind:start:end, joined with commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_text(text: str, least: float = 0.85, mark: str = "[SECRET]") -> str:
    """``text`` with every found secret, overlapping ones together, replaced."""
    parts, at = [], 0
    for _, start, end in find(text, least):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, least: float = 0.85) -> DataFrame:
    """``docs`` with secrets replaced in text; n_chars is brought up to date
    and NULL texts stay NULL."""
    cleaned = map_texts(docs.select(F.struct("*").alias("doc"), "text"), "text", "clean string", lambda texts: [(redact_text(t, least),) for t in texts])
    text = F.when(F.col("doc.text").isNotNull(), F.col("clean"))
    out = cleaned.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else out
