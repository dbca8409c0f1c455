"""Find credentials in texts, by their form and by how badly they tokenize."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .spans import SPANS, overlap_test, span_rows

# Known forms; the last kind holds what the token test adds.
FORMS = ("assign", "access", "hex")
KINDS = (*FORMS, "random")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Runs that the token test judges.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
# Digests and identifiers that are random by design and no secrets: hex of any
# length, UUIDs, numbers with separators.
KNOWN = re.compile(
    r"[0-9a-fA-F]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_+/=-]+|sha\d+[-=][A-Za-z0-9+/=]+"
)

TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("secrets", pat_str=TOKEN_PATTERN, mergeable_ranks=table, special_tokens={})


def find_secrets(text: str, tokens: Callable[[str], int], ratio: float) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of one text, by start, then kind.

    ``tokens`` counts the tokens of a string; a run is random if it has fewer
    than ``ratio`` characters a token.  Runs that overlap a known form are not
    judged.
    """
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    taken = overlap_test(found)
    for m in RUN.finditer(text):
        run, (start, end) = m[0], m.span()
        if KNOWN.fullmatch(run) or taken(start, end):
            continue
        if len(run) < ratio * tokens(run):
            found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, vocabulary: str | None = None, ratio: float = 2.0) -> Column:
    """Spans of secrets in a text column, by start, then in the order of ``KINDS``.

    ``assign`` is a value given to a password, secret, token or API key;
    ``access`` an access key id; ``hex`` a long hexadecimal string; ``random``
    a long run that needs a token for every ``ratio`` characters or fewer
    under the byte-pair vocabulary in the tiktoken file ``vocabulary``
    (default: ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``).
    Texts are searched whole; null and empty ones have no spans.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)

        def tokens(run: str) -> int:
            return len(encoding.encode_ordinary(run))

        for texts in batches:
            yield pd.Series([span_rows(find_secrets(t or "", tokens, ratio)) for t in texts])

    return spans(text)

