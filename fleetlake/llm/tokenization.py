"""Fast tokenizer calls inside Spark tasks.

A text is cut at white space into chunks that the tokenizer treats
independently, and each worker process remembers the ids of the chunks it has
seen. New chunks are encoded by merge rank, which gives the same ids as the
merge list; texts or chunks with special strings or unusual characters go to
the tokenizer library itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

WHITE = "\t-\r \x85\xa0  -     　"
#: Entries a worker keeps per tokenizer before it starts afresh.
CACHE_ENTRIES = 300_000
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_END = b"\xff"
_LATIN = "a-z\xdf-\xf6\xf8-\xff"
_PLAIN_CHUNK = re.compile(f"[!-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
_PLAIN_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^{_LATIN}0-9]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.library = Tokenizer.from_file(path)
        self.word_level = bool(suffix)
        byte_of, ranks = _byte_of(), {}
        for token, rank in spec["model"]["vocab"].items():
            if token in self.special:
                continue
            ends = self.word_level and token.endswith(suffix)
            stem = token[: -len(suffix)] if ends else token
            ranks[bytes(byte_of[c] for c in stem) + (_WORD_END if ends else b"")] = rank
        if self.word_level:
            ranks.setdefault(_WORD_END, max(ranks.values()) + len(self.special) + 1)
        self.ranked = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.chunks = re.compile(
            f"[^{WHITE}]+" if self.word_level else f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
        )
        self.cache: dict[str, bytes] = {}

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _chunk_ids(self, chunk: str) -> list[int]:
        if not self.word_level:
            return self.ranked.encode_ordinary(chunk)
        if not _PLAIN_CHUNK.fullmatch(chunk) or "<|" in chunk:
            return self._library_ids(chunk)
        single = self.ranked._core_bpe.encode_single_piece
        return [i for part in _PLAIN_PARTS.findall(chunk.lower()) for i in single(part.encode() + _WORD_END)]

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; empty for null. Special strings give their special ids."""
        if not text:
            return b""
        if not self.word_level and any(s in text for s in self.special):
            return array("I", self._library_ids(text)).tobytes()
        chunks = self.chunks.findall(text)
        cache = self.cache
        new = set(chunks).difference(cache)
        if new:
            if len(cache) + len(new) > CACHE_ENTRIES:
                cache.clear()
                new = set(chunks)
            for chunk in new:
                cache[chunk] = array("I", self._chunk_ids(chunk)).tobytes()
        return b"".join(map(cache.__getitem__, chunks))


@functools.lru_cache(maxsize=4)
def chunk_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process and vocabulary file."""
    return ChunkEncoder(path)
