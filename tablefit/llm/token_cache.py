"""Token ids of whole texts, with each distinct stretch of text encoded once per Python process.

A byte-level tokenizer never joins a character to white space behind it, so a
text can be cut before the white space after each word and encoded piece by
piece with the same result. Texts repeat most of their words.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablefit.llm.words import Words, hashed, words

#: What a process may remember, in bytes, and how many new stretches it encodes at once.
KNOWN_BYTES = 48 << 20
NEW_PIECES = 1 << 14
#: How byte-level tokenizers write a space in their tokens.
SPACE = "\u0120"
#: The last bytes of white space beyond ASCII: U+0085 and U+00A0; U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
TWO_BYTE_SPACES = (0xC285, 0xC2A0)
THREE_BYTE_SPACES = (0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080)


def ends_in_space(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether white space beyond ASCII ends each stretch; white space behind it then belongs with it."""
    last = data[ends - 1]
    result = np.zeros(len(last), bool)
    wide = np.flatnonzero((last >= 0x80) & (ends - starts >= 2))
    at = ends[wide]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    three = np.where(at >= 3, data[at - 3], 0).astype(np.int64) << 16 | two
    result[wide] = np.isin(two, TWO_BYTE_SPACES) | np.isin(three, THREE_BYTE_SPACES)
    return result


def pieces_of_rows(piece: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the stretches to encode, and the row of each. ``bounds`` has the byte offset of each row."""
    row = piece.row
    last_word = np.r_[row[1:] != row[:-1], True] if len(row) else np.zeros(0, bool)
    cut = piece.ends[~last_word & ~ends_in_space(piece.data, piece.starts, piece.ends)]
    filled = bounds[:-1][np.diff(bounds) > 0]
    starts = np.sort(np.r_[cut, filled])
    return starts, np.r_[starts[1:], bounds[-1]][: len(starts)], np.searchsorted(bounds, starts, "right") - 1


class CachingEncoder:
    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        tokens = (self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size()))
        self.begins_with_space = np.array([token.startswith(SPACE) for token in tokens])
        self.known = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int32)
        self.met_again = np.zeros(0, bool)
        self.starts = np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.int32)

    @property
    def size(self) -> int:
        return sum(held.nbytes for held in (self.known, self.places, self.met_again, self.starts, self.tokens))

    def forget(self) -> None:
        """Keep only the stretches that were met again since they were learnt or last kept, or none if that frees too little."""
        keep = np.flatnonzero(self.met_again)
        counts = np.diff(self.starts)[self.places[keep]]
        starts = np.r_[0, np.cumsum(counts)]
        index = np.arange(starts[-1]) + np.repeat(self.starts[self.places[keep]] - starts[:-1], counts)
        self.known, self.places, self.met_again = self.known[keep], np.arange(len(keep), dtype=np.int32), np.zeros(len(keep), bool)
        self.starts, self.tokens = starts, self.tokens[index]
        if 2 * self.size > KNOWN_BYTES:
            self.forget()

    def encode_each(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each stretch has."""
        ids, lengths = [np.zeros(0, np.int32)], []
        for k in range(0, len(starts), NEW_PIECES):
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[k : k + NEW_PIECES].tolist(), ends[k : k + NEW_PIECES].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths.extend(map(len, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def encode_joined(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_each``, for stretches of one space and a word: only the first id of each stands for a string that begins with a space."""
        ids = [np.zeros(0, np.int32)]
        for k in range(0, len(starts), NEW_PIECES):
            lengths = ends[k : k + NEW_PIECES] - starts[k : k + NEW_PIECES]
            index = np.arange(lengths.sum()) + np.repeat(starts[k : k + NEW_PIECES] - (np.cumsum(lengths) - lengths), lengths)
            ids.append(np.array(self.tokenizer.encode_batch_fast([data[index].tobytes().decode()], add_special_tokens=False)[0].ids, np.int32))
        ids = np.concatenate(ids)
        return ids, np.diff(np.r_[np.flatnonzero(self.begins_with_space[ids]), len(ids)])

    def learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        spaces = np.r_[0, np.cumsum((data == 32) | ((data - np.uint8(9)) < 5), dtype=np.int32)]
        plain = (data[starts] == 32) & (spaces[ends] - spaces[starts] == 1) & (ends - starts > 1) & ~ends_in_space(data, starts, ends)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        joined, each = self.encode_joined(data, starts[plain], ends[plain]), self.encode_each(data, starts[~plain], ends[~plain])
        self.tokens = np.concatenate([self.tokens, joined[0], each[0]])
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.r_[joined[1], each[1]])]
        places = np.empty(len(hashes), np.int32)
        places[order] = np.arange(len(self.places), len(self.places) + len(hashes))
        at = np.searchsorted(self.known, hashes)
        self.places = np.insert(self.places, at, places)
        self.known, self.met_again = np.insert(self.known, at, hashes), np.insert(self.met_again, at, False)

    def encode(self, texts: pa.Array):
        """Yield (rows, ids, offsets) for neighbouring rows: all their ids in a row, and where each row's begin."""
        offset_of = np.r_[0, np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(texts), 0)))]
        for piece in words(texts):
            bounds = offset_of[piece.rows.start : piece.rows.stop + 1]
            bounds = bounds - bounds[0]
            starts, ends, row = pieces_of_rows(piece, bounds)
            distinct, first, own = np.unique(hashed(piece.data, starts, ends), return_index=True, return_inverse=True)
            if self.size > KNOWN_BYTES:
                self.forget()
            at = np.searchsorted(self.known, distinct)
            new = np.flatnonzero(np.r_[self.known, np.uint64(0)][at] != distinct) if len(self.known) else np.arange(len(distinct))
            new = np.union1d(new, np.flatnonzero(at == len(self.known)))
            self.met_again[np.delete(at, new)] = True
            if len(new):
                self.learn(piece.data, distinct[new], starts[first[new]], ends[first[new]])
                at = np.searchsorted(self.known, distinct)
            place = self.places[at][own]
            begins, counts = self.starts[place], self.starts[place + 1] - self.starts[place]
            index = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
            lengths = np.bincount(row, weights=counts, minlength=len(bounds) - 1).astype(np.int64)
            yield piece.rows, self.tokens[index], np.r_[0, np.cumsum(lengths)]


@lru_cache(maxsize=1)
def encoder_from(description: str) -> CachingEncoder:
    return CachingEncoder(description)
