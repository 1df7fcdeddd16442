"""Load and validate tokenizer files. They are read once and broadcast, so executors need no local copy."""

import os
from pathlib import Path

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read the file as bytes, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return Path(path).read_bytes()


def validate_byte_level_tokenizer(definition: dict) -> None:
    """Raise ``ValueError`` if a ``tokenizers`` definition preprocesses text beyond the standard byte-level split."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and not any(
            char.isspace()
            for token in definition["added_tokens"]
            for char in token["content"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level tokenizers that neither normalise text nor add or strip spaces are supported"
        )
