"""Encode texts as token ids and back, encoding shared chunks once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tokenizer_file import load_tokenizer, read_tokenizer

# A chunk ends where the rolling hash of the last eight bytes has ten zero
# bits: every 1,024 bytes on average.  Closer cuts than SHORTEST are left out.
CUT_BITS = 10
SHORTEST = 128
# Entries kept in a task's memory, about 100 MB; a full cache starts anew.
WORDS_KEPT = 450_000
CHUNKS_KEPT = 8_000
# Texts whose ids and decoded texts are held at once.
GROUP = 200

SPACE = b" \t\n\r\x0b\x0c"


def cuts(data: bytes) -> list[int]:
    """Positions at which a text is cut.  They depend on the bytes just before,
    so that a passage is cut alike in every document that holds it."""
    rolling = np.frombuffer(data, np.uint8).astype(np.uint32)
    for step in (1, 2, 4):
        factor = np.uint32(pow(0x01000193, step, 1 << 32))
        rolling[step:] += rolling[:-step] * factor
    hits = np.flatnonzero((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - CUT_BITS) == 0) + 1
    found = [0]
    for at in hits.tolist():
        if at - found[-1] >= SHORTEST:
            found.append(at)
    return [*found, len(data)]


class _Words(dict):
    """Token ids (little-endian unsigned 32-bit) by word, encoded when first asked for."""

    def __init__(self, tokenizer):
        self.encode = tokenizer.encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word.decode(), add_special_tokens=False).ids
        self[word] = np.array(ids, "<u4").tobytes()
        return self[word]


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the ids of chunks for later texts.

    White space parts the input of the tokenizer for good: it is dropped, and
    neither normalization nor a token reaches across it.  A chunk's whole
    words therefore keep their ids wherever the chunk occurs.  The word that a
    cut goes through is put together from both sides and encoded anew; if it
    spans several chunks, all of them are joined.
    """

    def __init__(self, tokenizer):
        self.words = _Words(tokenizer)
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}

    def _parts(self, chunk: bytes) -> tuple[bytes, bytes | None, bytes]:
        """The beginning of a chunk up to its first white space, the ids of the
        whole words after it (None without white space), and the rest."""
        if (known := self.chunks.get(chunk)) is not None:
            return known
        words = chunk.split()
        head = words.pop(0) if words and chunk[0] not in SPACE else b""
        if len(head) == len(chunk):
            parts = (head, None, b"")
        else:
            tail = words.pop() if words and chunk[-1] not in SPACE else b""
            parts = (head, b"".join(map(self.words.__getitem__, words)), tail)
        if len(self.chunks) >= CHUNKS_KEPT:
            self.chunks.clear()
        self.chunks[chunk] = parts
        return parts

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit numbers."""
        if len(self.words) >= WORDS_KEPT:
            self.words.clear()
        data = text.encode()
        at = cuts(data)
        ids, open_word = [], []
        for start, end in zip(at, at[1:], strict=False):
            head, inner, tail = self._parts(data[start:end])
            open_word.append(head)
            if inner is not None:
                ids += (self.words[b"".join(open_word)], inner)
                open_word = [tail]
        ids.append(self.words[b"".join(open_word)])
        return b"".join(ids)


def coded_groups(tokenizer, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Ids and decoded texts, handed on in groups: those of a whole batch take
    several times the memory of its texts, here and where they are received."""
    encoder, decode = ChunkEncoder(tokenizer), tokenizer.decode
    for texts in batches:
        for start in range(0, len(texts), GROUP):
            ids = [encoder.encode(t.as_py() or "") for t in texts[start : start + GROUP]]
            decoded = [decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False) for i in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])


def encode_and_decode(text: Column, tokenizer: str | None = None) -> Column:
    """A struct of ``ids`` and ``decoded`` for each text.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers,
    equal to encoding the whole text without added special tokens;
    ``decoded`` is what they decode to, special tokens included.
    ``tokenizer`` is the path of a tokenizers file whose words end at white
    space.  Null counts as empty, and an empty text has no ids.

    Chunks are shared by all documents of a task: moving every token through
    a shuffle would cost more than encoding a chunk once in each task.
    """
    content = read_tokenizer(tokenizer)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from coded_groups(load_tokenizer(content), batches)

    return codec(text)


def n_tokens(ids: Column) -> Column:
    return F.floor(F.octet_length(ids) / 4).cast("long")
