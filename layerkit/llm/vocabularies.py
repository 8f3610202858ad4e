"""Where the files of stored tokenizers are."""

from __future__ import annotations

import os


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names.

    The path must be the same on every executor.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
