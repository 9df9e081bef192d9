"""Token ids of many texts at once, from a public tokenizer file.

Text is cut before spaces and between letters and marks, where the tokenizers used
here never join, so each distinct piece of a batch is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewick.llm.shingles import text_bytes

# A space after another blank belongs to a run of blanks; such rare texts are encoded whole.
_BLANK_RUN = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}] "
# Words of letters that a tokenizer never splits or joins with their neighbours.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LETTER, MARK = 1, 2
# Kinds of ASCII bytes.  Apostrophes and blanks have none: tokenizers have rules of their own for them.
_KINDS = np.array([LETTER if chr(b).isalpha() else MARK if b == 10 or 32 < b < 127 and b != 39 else 0
                   for b in range(128)] + [0] * 128, np.uint8)
# Pieces remembered between batches, in each of two generations: about 60 MB.
CACHED_PIECES = 300_000
# A longer piece is not remembered.
CACHED_LENGTH = 100
# Pieces that the tokenizer is given at once; its own results are much larger than the ids.
PIECES_AT_ONCE = 2000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder in ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each byte of UTF-8 text: at spaces, and where a letter meets a mark."""
    kinds = _KINDS[data]
    # The letters from À to ÿ: the byte C3 and another, but not the signs × and ÷.
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kinds[latin] = kinds[latin + 1] = LETTER
    cuts = data == 32
    cuts[1:] |= (kinds[:-1] ^ kinds[1:]) == LETTER ^ MARK
    # Of several blanks before a word, the last one is a token of its own only if the word follows.
    lines = np.flatnonzero((data[1:-1] == 10) & ((kinds[:-2] == 0) | (data[:-2] == 10))) + 2
    cuts[lines] = data[lines] == 32
    return cuts


class TextEncoder:
    """Encode texts with a byte-level byte-pair tokenizer that splits before spaces and between letters and marks.

    ``keep_space``: a word's tokens cover the space before it; otherwise white
    space has no tokens.  Special tokens that occur in a text are ordinary text.
    """

    def __init__(self, tokenizer: str, keep_space: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_file(tokenizer)
        self.model.encode_special_tokens = True
        # For single words, the same without the search for places to split.
        self.words = Tokenizer(self.model.model)
        if self.model.normalizer:
            self.words.normalizer = self.model.normalizer
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.keep_space = keep_space
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for k in range(0, len(pieces), PIECES_AT_ONCE)
                for x in self.model.encode_batch_fast(pieces[k:k + PIECES_AT_ONCE], add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = []
        for k in range(0, len(words), PIECES_AT_ONCE):
            part = words[k:k + PIECES_AT_ONCE]
            if not self.keep_space:
                part = [x.lstrip(" ") for x in part]
            together = self.words.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = array("I", together.ids).tobytes()
            ends = (4 * np.cumsum(np.bincount(together.word_ids, minlength=len(part)))).tolist()
            found += [ids[a:b] for a, b in zip([0, *ends], ends)]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text closed by ``end_id``, and the offsets of the texts.

        A null text has only the end id.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        data, rows = text_bytes(texts)
        cuts = _cuts(data)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _BLANK_RUN).to_numpy(zero_copy_only=False)).tolist():
            cuts[rows[row]:rows[row + 1]] = False
        cuts[rows[:-1][rows[:-1] < rows[1:]]] = True
        starts = np.flatnonzero(cuts)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(data)).dictionary_encode()
        found = [*self._lookup(pieces.dictionary.to_pylist()), array("I", [end_id]).tobytes()]
        closes = np.searchsorted(starts, rows[1:])
        index = np.insert(pieces.indices.to_numpy(), closes, len(found) - 1)

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(sizes) - sizes
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        take = np.repeat(first[index] - ends + lengths, lengths) + np.arange(lengths.sum())
        offsets = np.r_[0, ends[closes + np.arange(len(texts))]].astype(np.int64)
        return np.frombuffer(b"".join(found), np.uint32)[take], offsets

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        if len(self.recent) > CACHED_PIECES:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, pieces))
        words, others = [], []
        for k in [k for k, ids in enumerate(found) if ids is None]:
            ids = self.older.get(pieces[k])
            if ids is None:
                (words if _WORD.fullmatch(pieces[k]) else others).append(k)
            else:
                found[k] = self.recent[pieces[k]] = ids
        for missing, encode in ((words, self._word_ids), (others, self._ids)):
            for k, ids in zip(missing, encode([pieces[k] for k in missing])):
                found[k] = ids
                if len(pieces[k]) <= CACHED_LENGTH:
                    self.recent[pieces[k]] = ids
        return found


@cache
def text_encoder(tokenizer: str, keep_space: bool) -> TextEncoder:
    """The encoder of this process, which keeps what it has learnt from one task to the next."""
    return TextEncoder(tokenizer, keep_space)
