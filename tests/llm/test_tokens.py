"""The remembered-piece encoder gives exactly what the tokenizer gives."""

import os
import random

import pyarrow as pa

from strata.llm.storage import tokenizer_bytes
from strata.llm.tokens import Encoder

#: Made-up fragments: all kinds of spaces, marks, scripts and a special token.
FRAGMENTS = [" ", " ", "\n", "\t", "\r\n", " ", "　", "\x00", "the", "Wort", "é", "Ġ", "12", ",", " ,", "don't", "<|endoftext|>", "🙂", "नम"]


def test_any_text_is_encoded_as_by_the_tokenizer():
    encoder = Encoder(tokenizer_bytes(os.environ["TOKENIZER_DIR"]))
    draw = random.Random(3)
    texts = ["".join(draw.choices(FRAGMENTS, k=draw.randint(0, 14))) for _ in range(5000)] + [None, ""]
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], repr(text)
