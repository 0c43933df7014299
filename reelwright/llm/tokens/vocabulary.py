"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules. Small enough (about 1 MB) to be serialized in task closures."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    # One row per merge rule, ordered by rank: left ID, right ID, merged ID.
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Load from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
        """
        file_path = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(file_path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{file_path} is not a byte-level BPE tokenizer without normalization"
            )
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        special_ids = {
            item["content"].encode(): item["id"] for item in config["added_tokens"]
        }
        id_to_token = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_token |= {token_id: token for token, token_id in special_ids.items()}
        rules = config["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            tokens=[
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            merges=np.array(merges, np.int32).reshape(-1, 3),
            special_ids=special_ids,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            item.get(option)
            for item in config["added_tokens"]
            for option in token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its character in the file: itself if visible, else one from U+0100 up."""
    fallback_chars = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in chars
    ]
