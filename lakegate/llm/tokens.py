"""Byte-level BPE token ids for batches of whole texts.

Text is cut at single spaces into chunks that the tokenizer never joins, so
each distinct chunk is encoded once per batch and looked up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space before more white space or the end belongs to a longer run, so such a text is encoded in one go.
_UNSAFE_SPACE = re.compile(r" (?=\s|\Z)")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level BPE vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file whose ids are in merge order; special tokens are ordinary text."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = _byte_alphabet()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def special_tokens(vocabulary: str) -> dict[str, bytes]:
    """Special tokens of a vocabulary file with their ids as little-endian 32-bit integers."""
    with open(vocabulary, encoding="utf-8") as f:
        return {t["content"]: t["id"].to_bytes(4, "little") for t in json.load(f)["added_tokens"]}


class TokenEncoder:
    """Encodes batches of texts; remembers chunks between batches up to ``max_chunks``.

    A special token written out in a text gives its own id, as ``tokenizers`` has it.
    Without ``marks`` it is ordinary text, so that no text can pretend to end.
    """

    def __init__(self, vocabulary: str, max_chunks: int = 300_000, marks: bool = True):
        self.encoding = load_encoding(vocabulary)
        self.marks = special_tokens(vocabulary) if marks else {}
        self.mark = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")") if self.marks else None
        self.max_chunks = max_chunks
        self.chunks: dict[str, bytes] = {}
        sizes = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token in range(len(sizes)):
            sizes[token] = len(self.encoding.decode_single_token_bytes(token))
        self.token_bytes = sizes

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        known = self.chunks.__getitem__
        return [first + b"".join(map(known, words)) for first, words in self._parts(texts)]

    def lengths(self, texts: Sequence[str]) -> list[int]:
        """For each text its number of ids."""
        known = self.chunks.__getitem__
        return [(len(first) + sum(map(len, map(known, words)))) // 4 for first, words in self._parts(texts)]

    def _parts(self, texts: Sequence[str]) -> list[tuple[bytes, list[str]]]:
        """For each text the ids of its beginning and the chunks that follow, all of which are known then."""
        split = [None if _UNSAFE_SPACE.search(t) or self._marked(t) else t.split(" ") for t in texts]
        if len(self.chunks) > self.max_chunks:
            self.chunks.clear()
        unseen: set[str] = set()
        for words in split:
            if words:
                unseen.update(words[1:])
        self._learn([w for w in unseen if w not in self.chunks])
        return [
            (self._whole(text), []) if words is None else (self._whole(words[0]), words[1:])
            for text, words in zip(texts, split, strict=True)
        ]

    def _marked(self, text: str) -> bool:
        return self.mark is not None and self.mark.search(text) is not None

    def _whole(self, text: str) -> bytes:
        if self._marked(text):
            parts = self.mark.split(text)
            return b"".join(self.marks[p] if i % 2 else self._plain(p) for i, p in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text).astype("<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new chunks (each with its leading space) as one text and cut the ids at the chunk ends."""
        if not words:
            return
        ids = self.encoding.encode_to_numpy(" " + " ".join(words))
        ends = np.cumsum(np.fromiter((1 + len(w.encode()) for w in words), np.int64, len(words)))
        cuts = 4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, side="left") + 4
        raw = ids.astype("<u4").tobytes()
        start = 0
        for word, end in zip(words, cuts.tolist(), strict=True):
            self.chunks[word] = raw[start:end]
            start = end
