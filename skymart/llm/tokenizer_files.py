"""Locate and read tokenizer files. Only the driver needs the file; executors receive a broadcast."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_tokenizer_file(path: str) -> bytes:
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; a tokenizer may take {MAX_FILE_BYTES} bytes"
        )
    return Path(path).read_bytes()
