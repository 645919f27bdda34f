"""Finding credentials in text.

Three patterns find credentials by their form: assignments to password-like
names, access keys and long hexadecimal strings. What has no known form is
found by its novelty. A random string near a word such as "credential" cannot be
compressed, however well the compressor knows the text around it and common
identifiers; a name or a path that the text before spells in parts can. Strings
that words may make up, in letters alone or joined by - and _, must also be
spelt unlike words.

A string once found is a credential wherever else the text repeats it.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping

KINDS = ("assign", "access", "hex", "novel")
_any_case = lambda word: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
ASSIGN = re.compile("(" + "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key"))) + ")[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
#: Strings that can be a key, and parts of them that can: letters and digits mixed, without the signs that join words.
WHOLE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
PART = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{16,}")
#: Words that make the text after them sensitive.
SENSITIVE = re.compile(r"(?i)credential|bearer|auth|private|passphrase|pwd|signature|access|secret|token|key|login|sk[-_]|gh[pousr]_")
#: Characters before a candidate that make its context, and that prime the compressor.
CONTEXT, PRIMED = 60, 2048
#: Share of a random string's cost that a candidate must add: about one where nothing is known of it, less for each part seen before.
NOVEL = 0.8
#: What keys are written in, the narrowest first; and characters from which on a random string's cost just grows with its length.
ALPHABETS = ("0123456789ABCDEF", "0123456789abcdef", string.digits + string.ascii_uppercase, string.digits + string.ascii_lowercase, string.digits + string.ascii_letters)
LONG = 4096
#: Bits to say that a character is of the same kind as the one before it (capital, small letter, digit, sign), or of which other kind.
SAME, OTHER = 0.3, 3.9
#: Bits a character by which chance must explain a string better than words do.
UNLIKE = 0.25
IDENTIFIERS = (
    "configuration environment production development application authorization authentication credentials "
    "Authorization: Bearer Basic username password private public certificate signature access_token refresh_token "
    "client_id client_secret api_key secret_key access_key session cookie https://www.example.com/index.html "
    "uuid sha256 md5 base64 version release 2020-01-01T00:00:00Z 2021 2022 2023 2024 2025 2026 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()


def added_bytes(candidate: str, before: str = "") -> int:
    """Compressed bytes that a candidate adds to what IDENTIFIERS and the text before it, without copies of it, hold."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + before.replace(candidate, " ").encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    # a frame of one byte shows what every frame costs
    return len(packer.compress(candidate.encode())) - len(packer.compress(b" ")) + 1


@lru_cache(10_000)
def random_bytes(length: int, alphabet: str) -> float:
    """What random strings of a length and alphabet add: as many bytes as characters, or fewer once their coding pays."""
    rng = random.Random(length)
    return min(added_bytes("".join(rng.choices(alphabet, k=length))) for _ in range(4))


def alphabet_of(candidate: str) -> str:
    signs = "".join(sorted({*candidate} - {*ALPHABETS[-1]}))
    return next(a for a in ALPHABETS if {*candidate} <= {*a, *signs}) + signs


def spelt_like_words(candidate: str, before: str) -> bool:
    """Whether words, spelt like IDENTIFIERS and the text before, explain a candidate about as well as chance does."""
    known = (IDENTIFIERS.decode() + before.replace(candidate, " ")).lower()
    pairs, firsts = Counter(zip(known, known[1:], strict=False)), Counter()
    for (a, b), n in pairs.items():
        if b in string.ascii_lowercase:
            firsts[a] += n
    kind = lambda c: (c.isupper(), c.islower(), c.isdigit())
    bits = 0.0
    for (a, b), n in Counter(zip("-" + candidate, candidate, strict=False)).items():
        bits += n * (SAME if kind(a) == kind(b) else OTHER)
        if b.isalpha():
            a = a.lower() if a.isalpha() else " "
            bits += n * math.log2((firsts[a] + 8) / (pairs[a, b.lower()] + 8 / 26))
        else:
            bits += n * math.log2(10 if b.isdigit() else 2)
    return bits < len(candidate) * (math.log2(len(alphabet_of(candidate))) + UNLIKE)


def novelty(candidate: str, before: str) -> float:
    """What a candidate adds, as a share of what a random string of its length and alphabet would."""
    length = min(len(candidate), LONG)
    return added_bytes(candidate, before) / random_bytes(length, alphabet_of(candidate)) * length / len(candidate)


def find_copies(text: str, found: list[tuple[int, int, int]], strings: set[str]) -> list[tuple[int, int, int]]:
    """Where ``text`` holds one of ``strings`` outside the spans ``found``. Strings of letters alone count as whole words only."""
    if not strings:
        return []
    least = min(map(len, strings))
    lengths = defaultdict(set)
    for s in strings:
        lengths[s[:least]].add(len(s))
    lengths = {head: sorted(sizes, reverse=True) for head, sizes in lengths.items()}
    spans, k, reach, copies = sorted((s, e) for s, _, e in found), 0, 0, []
    for run in re.finditer(f"[A-Za-z0-9+/_.=-]{{{least},}}", text):
        for at in range(run.start(), run.end() - least + 1):
            while k < len(spans) and spans[k][0] <= at:
                reach, k = max(reach, spans[k][1]), k + 1
            for size in lengths.get(text[at:at + least], ()):
                end = at + size
                if end <= reach:
                    break
                if text[at:end] not in strings or text[at:end].isalpha() and (text[at - 1:at].isalnum() or text[end:end + 1].isalnum()):
                    continue
                if copies and at < copies[-1][2]:
                    copies[-1] = (copies[-1][0], 3, end)  # copies that overlap are one span
                else:
                    copies.append((at, 3, end))
                reach = end
                break
    return copies


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every credential, in code points, by start and kind.

    Further copies of what any pattern found are of the kind ``novel``, as
    they have no form of their own.
    """
    found, strings, low = [], set(), text.lower()
    if any(w in low for w in ("passw", "secret", "token", "apikey", "api_key")):
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 0, m.end()) for m in assigned]
        values = {(m[2].rstrip("."), m.start(2)) for m in assigned}  # a full stop ends the sentence
        # "password = password" gives no secret away
        strings |= {v for v, at in values if re.search("[0-9]", v) or re.search("[A-Za-z]", v) and not spelt_like_words(v, text[max(0, at - PRIMED):at])}
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    strings |= {text[s:e] for s, kind, e in found if kind}
    for pattern in (WHOLE, PART):
        taken, k = sorted((s, e) for s, _, e in found), 0
        for m in pattern.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            worded = not PART.fullmatch(m[0])
            # a joined string may name what it holds
            if k < len(taken) and taken[k][0] < m.end() or not SENSITIVE.search(text, max(0, m.start() - CONTEXT), min(m.end(), m.start() + (CONTEXT if worded else 4))):
                continue
            before = text[max(0, m.start() - PRIMED):m.start()]
            if worded and (not re.search("[A-Za-z]", m[0]) or spelt_like_words(m[0], before)):
                continue
            if novelty(m[0], before) >= NOVEL:
                found.append((m.start(), 3, m.end()))
                strings.add(m[0])
    return sorted(found + find_copies(text, found, strings))


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """Put ``mark`` in place of each run of overlapping spans."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The columns of ``docs`` but the text, and ``secrets`` (kind, start, end in code points) and ``redacted``.

    In ``redacted`` each found string is replaced by ``mark``. A null text is
    empty and stays null in ``redacted``. Whole texts are read, whatever their
    length; rows are judged one by one, so repeated rows get equal results. Other columns must not
    be called ``secrets`` or ``redacted``.
    """
    shipping.ensure()
    stay = [c for c in docs.columns if c != text_col]
    if clash := {"secrets", "redacted"} & {*stay}:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    inputs = docs.select(*(F.col(f"`{c}`").alias(f"s{k}") for k, c in enumerate(stay)), F.col(f"`{text_col}`").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [find_spans(t) if t else [] for t in texts]
            spans = pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in f] for f in found], pa.list_(span))
            clean = pa.array([redact(t, f, mark) if f else t for t, f in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spans, clean], [*batch.schema.names[:-1], "secrets", "redacted"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in inputs.drop("text").schema]
    found = inputs.mapInArrow(run, ", ".join([*fields, "secrets array<struct<kind: string, start: long, end: long>>", "redacted string"]))
    return found.toDF(*stay, "secrets", "redacted")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What credentials every one of ``documents`` holds: counts by form, and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))
