"""Token ids of a byte-level BPE tokenizer file, exact and fast.

The ``tokenizers`` library defines the ids. For the usual byte-level vocabularies, whose
ids follow the order of the merges, ``tiktoken`` gives the same ids several times faster.
It is used only for texts of long-established characters without special tokens, where
both libraries split words alike; every other text goes through ``tokenizers``, and so
does one with a very long run of white space.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np

from tillwise.llm.common import worker_cache

# The split rule of byte-level BPE: contractions, letters, numbers, other signs, spaces.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Characters outside these ranges may be classed differently by the two libraries.
UNSURE = re.compile("[^\t\n\r\x20-\x7e¡-ɏ‐-‧€]")
# The split rule needs a stack as deep as a run of white space is long.
LONG_SPACE = re.compile(r"\s{1000}")
# A single space between two visible characters always starts a new word.
CUT = re.compile(r"(?<!\s) (?!\s)")
DOUBLE_SPACE = re.compile(r"\s\s")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; ``byte_bpe_50k.json`` in TOKENIZER_DIR by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves, the others as 256, 257, ..."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _rank_encoder(spec: dict):
    """A tiktoken encoding with the same ids, or None where the file is of another kind."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    same_kind = (
        model.get("type", "BPE") == "BPE"
        and not spec.get("normalizer")
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space")
        and split.get("use_regex", True)
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )
    if not same_kind:
        return None
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        return None
    import tiktoken

    to_byte = _byte_of_symbol()
    ranks = {bytes(to_byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("from-file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Encodes texts without added special tokens, truncation or padding."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(content)
        self.exact.no_truncation()
        self.exact.no_padding()
        spec = json.loads(content)
        self.fast = _rank_encoder(spec)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def ids(self, text: str) -> list[int]:
        special = any(s in text for s in self.special)
        if self.fast and not special and not UNSURE.search(text) and not LONG_SPACE.search(text):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids

    def array(self, text: str) -> np.ndarray:
        return np.array(self.ids(text), dtype="<u4")

    def words(self, text: str) -> list[str] | None:
        """The text cut into parts that encode independently, or None if it can't be cut.

        Every part but the first stands after a single space, which belongs to it.
        """
        if not self.fast:
            return None
        return CUT.split(text) if DOUBLE_SPACE.search(text) else text.split(" ")

    def frequent_words(self) -> list[str]:
        """Words that have a token of their own when they stand after a space."""
        tokens = self.fast.token_byte_values() if self.fast else []
        words = (t[1:].decode("utf-8", "ignore") for t in tokens if t[:1] == b" ")
        return sorted({w for w in words if w and w.isprintable() and " " not in w})


def worker_encoder(content: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return worker_cache(("encoder", hashlib.md5(content.encode()).digest()), lambda: Encoder(content))
