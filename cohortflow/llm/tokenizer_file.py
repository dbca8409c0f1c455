"""Tokenizer files, read once and handed to the tasks by content."""

from __future__ import annotations

import os


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizers ``.json`` file (default: ``word_bpe_49k.json``
    in the folder ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(content: str):
    """The tokenizer of a file's content, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
