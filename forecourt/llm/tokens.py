"""Token ids of whole texts, with every word encoded once per Python worker.

The pre-tokenisers treat a word on its own: no token crosses the space or the
line feed in front of it.  So a text is cut there, and the ids of each piece
are remembered as bytes.  The ids equal those of encoding the whole text in
one call.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"

# Where one of these occurs, a run of white space has more than one character.
_WIDE_SPACE = re.compile(r"[ \n](?:\s|$)")
_WORD_START = re.compile(r"(?=[ \n]\w)(?<!\s)")
_END_MARKS = ".,;:!?"
JOINED_WORDS = 256


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The tokenizer definition as text, to travel with the task's code.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(encoding="utf-8")


class PieceEncoder:
    """Encodes texts to unsigned 32-bit ids in little-endian order.

    ``max_pieces`` bounds the cache between two calls: beyond it, the next call
    starts afresh, which costs time but changes no result.
    """

    def __init__(self, definition: str, max_pieces: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._max_pieces = max_pieces
        self._ids: dict[str, bytes] = {}
        # Tokens that end a word carry a suffix, or else those that start one carry the space.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = bool(suffix)
        self._border = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._border[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token[0] == "Ġ")]] = True

    @staticmethod
    def _cut(text: str | None) -> list[str]:
        """Pieces that encode independently.

        A piece stands for itself behind a space.  One that starts a line begins
        with the line feed instead, and the text's first piece with NUL.
        """
        if not text:
            return []
        if _WIDE_SPACE.search(text):
            first, *others = _WORD_START.split(text)
            return ["\0" + first, *(piece.removeprefix(" ") for piece in others)]
        return ("\0" + text).replace("\n", " \n").split(" ") if "\0" not in text else ["\0" + text]

    def _learn(self, unseen: set[str]) -> None:
        """Encode new pieces; the end marks after a plain word are encoded apart."""
        known = self._ids
        words = {piece for piece in unseen if piece.isalpha()}
        others, marked = [], []
        for piece in unseen - words:
            word = piece.rstrip(_END_MARKS)
            if word.isalpha():
                marked.append((piece, word, "\0" + piece[len(word):]))
            else:
                others.append(piece)
        words.update(word for _, word, _ in marked if word not in known)
        others += {marks for _, _, marks in marked if marks not in known}.difference(others)
        self._learn_words(list(words))
        self._learn_apart(others)
        for piece, word, marks in marked:
            known[piece] = known[word] + known[marks]

    def _learn_apart(self, pieces: list[str]) -> None:
        texts = [piece[1:] if piece[:1] == "\0" else piece if piece[:1] == "\n" else " " + piece for piece in pieces]
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        self._ids.update(zip(pieces, (array("I", x.ids).tobytes() for x in found)))

    def _learn_words(self, words: list[str]) -> None:
        """Encode words of letters many at a time, which takes half the time.

        The vocabulary marks tokens that start or end a word.  Where there are more
        words than were given, these are encoded apart.
        """
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        joined = self._tokenizer.encode_batch_fast([" " + " ".join(group) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, joined):
            numbers = np.array(found.ids, dtype="<u4")
            cuts = 4 * (np.flatnonzero(self._border[numbers]) + self._ends)
            if len(cuts) != len(group):
                self._learn_apart(group)
                continue
            ids, cuts = numbers.tobytes(), cuts.tolist()
            starts, ends = ([0, *cuts[:-1]], cuts) if self._ends else (cuts, [*cuts[1:], len(ids)])
            self._ids.update(zip(group, [ids[a:b] for a, b in zip(starts, ends)]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes, four per id; a null text has none."""
        if len(self._ids) > self._max_pieces:
            self._ids.clear()
        cut = [self._cut(text) for text in texts]
        unseen = set().union(*cut).difference(self._ids)
        if unseen:
            self._learn(unseen)
        get = self._ids.__getitem__
        return [b"".join(map(get, pieces)) for pieces in cut]


@lru_cache(maxsize=4)
def encoder(definition: str) -> PieceEncoder:
    """One encoder for each definition in this Python worker."""
    return PieceEncoder(definition)
