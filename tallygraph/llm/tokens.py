"""Token ids of whole texts with a public byte-level BPE vocabulary, quickly.

The tokenizer splits a text into words before it merges bytes, and no token
spans a single space or line feed between two visible characters.  A text may
therefore be cut there, and equal pieces have equal ids.  Pieces are told
apart by a vectorised hash, and only pieces not seen before are encoded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from tallygraph.llm.word_hashes import runs, span_hashes, utf8_parts

#: Known pieces are forgotten beyond this number, which bounds a worker's memory.
KNOWN_PIECES = 1_000_000

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[0x20, 0x0A]] = True
# Bytes next to a break that may belong to white space of any kind: control characters and the space itself, the
# last bytes of multi-byte spaces before the break, and their first bytes after it.
_BLOCKS_BEFORE, _BLOCKS_AFTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_BLOCKS_BEFORE[:0x21] = _BLOCKS_AFTER[:0x21] = True
_BLOCKS_BEFORE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_BLOCKS_AFTER[[0xC2, 0xE1, 0xE2, 0xE3]] = True


#: How byte-level BPE vocabularies of this family split a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder from the text of a byte-level BPE ``tokenizer.json`` whose ids follow its merges.

    The file writes bytes as visible characters: printable ones stand for
    themselves, the others follow from code point 256 on.  The name of a special
    token in a text gives that token.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    parts = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans that begin at ``first`` and are ``size`` long, one span after the other."""
    done = np.cumsum(size)
    return np.repeat(first - done + size, size) + np.arange(done[-1] if len(done) else 0)


class PieceTokenizer:
    """Ids of many texts at once, with a memory of pieces already seen."""

    def __init__(self, vocabulary: str) -> None:
        self.encoder = byte_encoder(vocabulary)
        self.token_bytes = np.array([len(self.encoder.decode_single_token_bytes(i)) for i in range(self.encoder.max_token_value + 1)])
        self._forget()

    def _forget(self) -> None:
        """Start with an empty memory: one slot per hash remainder, the newest piece in it wins."""
        self.hashes = np.zeros(KNOWN_PIECES, dtype=np.uint64)
        self.first, self.size = np.zeros(KNOWN_PIECES, dtype=np.int64), np.zeros(KNOWN_PIECES, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.encoder.encode(text, allowed_special="all")

    def _encode_pieces(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``starts[i]:ends[i]`` one after the other, and their numbers.

        Pieces that begin with a plain space and end visibly are encoded as
        one text; the tokens' lengths tell where each ends.
        """
        plain = (ends - starts > 1) & (raw[starts] == 0x20) & ~_BLOCKS_BEFORE[raw[ends - 1]]
        plain &= ~_BLOCKS_AFTER[raw[np.minimum(starts + 1, len(raw) - 1)]]
        lengths = ends - starts
        text = raw[_spread(starts[plain], lengths[plain])].tobytes().decode()
        joined = np.array(self._ids(text), dtype=np.uint32)
        token_ends = np.cumsum(self.token_bytes[joined])
        upto = np.searchsorted(token_ends, np.cumsum(lengths[plain])) + 1
        size = np.zeros(len(starts), dtype=np.int64)
        size[plain] = np.diff(upto, prepend=0)
        others = [self._ids(raw[a:b].tobytes().decode()) for a, b in zip(starts[~plain], ends[~plain])]
        size[~plain] = [len(ids) for ids in others]
        ids = np.empty(int(size.sum()), dtype=np.uint32)
        first = np.cumsum(size) - size
        ids[_spread(first[plain], size[plain])] = joined
        ids[_spread(first[~plain], size[~plain])] = [i for one in others for i in one]
        return ids, size

    def _find(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids``, and their number."""
        if len(self.ids) > 8 * KNOWN_PIECES:
            self._forget()
        hashes, where, piece = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        slot = (hashes % np.uint64(KNOWN_PIECES)).astype(np.int64)
        first, size = self.first[slot], self.size[slot]
        new = (self.hashes[slot] != hashes) | (size == 0)
        ids, size[new] = self._encode_pieces(raw, starts[where[new]], ends[where[new]])
        first[new] = len(self.ids) + np.cumsum(size[new]) - size[new]
        self.ids = np.concatenate((self.ids, ids))
        self.hashes[slot], self.first[slot], self.size[slot] = hashes, first, size
        return first[piece], size[piece]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        all_raw, all_at = utf8_parts(texts)
        for begin, end in runs(all_at):
            at = all_at[begin : end + 1] - all_at[begin]
            raw = all_raw[all_at[begin] : all_at[end]]
            cut = np.zeros(len(raw) + 1, dtype=bool)
            inner = np.flatnonzero(_BREAKS[raw[1:-1]] & ~_BLOCKS_BEFORE[raw[:-2]] & ~_BLOCKS_AFTER[raw[2:]]) + 1
            # A space opens the next piece, a line feed closes the one before.
            cut[inner + (raw[inner] == 0x0A)] = True
            cut[at] = True
            cuts = np.flatnonzero(cut)
            first, size = self._find(raw, cuts[:-1], cuts[1:])
            ids = self.ids[_spread(first, size)]
            done = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(cuts, at)]
            for a, b in zip(done[:-1].tolist(), done[1:].tolist()):
                yield ids[a:b]
