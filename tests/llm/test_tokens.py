"""Token ids of pieces equal those of whole texts, and new words are encoded together."""

from __future__ import annotations

from array import array

import pytest

from forecourt.llm.tokens import BYTE_FILE, WORD_FILE, PieceEncoder, read_tokenizer

# Made-up texts with odd spaces, marks and letters.
TEXTS = ["", "a", " a", "two  spaces here", " \nfoo bar", "a\r\nb\nc, d.", "İstanbul İz. ﬁn, don't", "x\0y z", "ǅ ª º, ab",
         "日本語。 한국어, éa", "a . b ,, c!?", "\n", "ß Σίσυφος ΣΑΣ. ٣ ½", "x'S y's 'S", "tab\tand end "]


@pytest.mark.parametrize("file_name", [WORD_FILE, BYTE_FILE])
def test_pieces_give_the_ids_of_whole_texts(file_name):
    encoder = PieceEncoder(read_tokenizer(file_name))
    whole = [array("I", encoder._tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in TEXTS]
    assert encoder.encode([*TEXTS, None]) == [*whole, b""]
    assert encoder.encode(TEXTS[::-1]) == whole[::-1]


class Counting:
    """Passes texts on to a tokenizer and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("file_name", [WORD_FILE, BYTE_FILE])
def test_new_words_are_encoded_together(file_name):
    encoder = PieceEncoder(read_tokenizer(file_name))
    encoder._tokenizer = Counting(encoder._tokenizer)
    encoder.encode([" ".join(chr(97 + i) + chr(97 + j) + "ome" for i in range(26) for j in range(26))])
    assert encoder._tokenizer.texts < 10
