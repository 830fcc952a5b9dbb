"""Load vocabulary files for pretrained tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file as bytes to ship with tasks, so executors need no local copy.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
