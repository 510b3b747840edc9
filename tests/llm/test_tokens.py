"""The encoder gives the ids of the tokenizer's plain call, also around the strings of special tokens."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import tokens
from reviewlens.llm.arrays import runs


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_plain_call(name):
    rng = random.Random(1)  # texts made up of parts that are hard to cut
    parts = ["<|endoftext|>", "<|startoftext|>", "<|end", " ", "  ", "\n", "\n\n", "\t", "a", "can't", "Ünï", "́", "<", "12", ".", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [None, ""]
    file, found = tokens.default_file(name), []
    for run in runs(pa.array(texts)):
        ids, lengths = tokens.Encoder(file).ids(run)
        at = 0
        for n in lengths.tolist():
            found.append(ids[at : at + n].tolist())
            at += n
    plain = Tokenizer.from_file(file)
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
