"""Readers for the vocabulary files of public tokenizers. The files are only needed on the driver."""

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(filename: str, folder: str | Path | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def read_ranked_tokens(path: str | Path) -> list[bytes]:
    """Read a ``.tiktoken`` rank file into a list of tokens indexed by rank."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sum(len(token) == 1 for token in set(tokens_by_rank.values())) != 256:
        raise ValueError(f"{path} does not give every byte a token")
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
