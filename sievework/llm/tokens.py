"""Token ids of texts, with a memory for words seen before."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable

import numpy as np

#: Words remembered by one Python worker, and the longest of them: at most about 100 MB.
MEMORY, LONGEST = 400_000, 64
#: Text that byte-level BPE files keep as one token of its own, after all others.
ENDS_TEXT = "<|endoftext|>"
#: How byte-level BPE files of ranks split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s\s")
_known: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """A byte-level BPE tokenizer, from a ``.tiktoken`` file of ranks, which is faster, or a ``tokenizers`` file.

    Its words begin at single spaces, so each can be encoded alone.

    A text with two white-space characters in a row is encoded as a whole. ``<|endoftext|>`` in a text is the
    vocabulary's last id, by both kinds of file.
    """

    def __init__(self, path: str):
        if path.endswith(".tiktoken"):
            from tiktoken import Encoding

            with open(path, "rb") as file:
                ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
            encode, size = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, max(ranks.values()) + 2
            last = max(ranks.values()) + 1

            def split(text: str) -> list[int]:
                first, *rest = text.split(ENDS_TEXT)
                return sum(([last, *encode(part)] for part in rest), encode(first))

            self.encode_all = lambda texts: (split(t) if ENDS_TEXT in t else encode(t) for t in texts)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            coder = Tokenizer.from_file(path)
            size = coder.get_vocab_size()
            self.encode_all = lambda texts: (e.ids for e in coder.encode_batch_fast(texts, add_special_tokens=False))
        self.width = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.memory: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, self.width).tobytes() for ids in self.encode_all(texts)]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``width``; a null text has none."""
        words = []
        for text in texts:
            text = text or ""
            first, *rest = [text] if _SPACES.search(text) or ENDS_TEXT in text else text.split(" ")
            words.append([first, *(f" {w}" for w in rest)])
        if len(self.memory) > MEMORY:
            self.memory.clear()
        new = list({w for ws in words for w in ws if w not in self.memory})
        coded = dict(zip(new, self._encode(new), strict=True))
        self.memory.update((w, ids) for w, ids in coded.items() if len(w) <= LONGEST)
        return [b"".join([self.memory.get(w) or coded[w] if w else b"" for w in ws]) for ws in words]

    def forget(self) -> None:
        """Drop the words seen so far."""
        self.memory = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once for each Python worker."""
    if path not in _known:
        _known[path] = WordTokenizer(path)
    return _known[path]
