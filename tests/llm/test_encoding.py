import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from litmine.llm.encoding import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_whole_text_encoding(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        settings = file.read()
    whole, ours = Tokenizer.from_str(settings), TextEncoder(settings)
    parts = ["a", "Word", "don't", "'s", "'", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", ".", ",", ".,", "!", "12", "½", "é",
             "e", "́", "日本", "😀", "_", "Σ", "ſ", "İ", "<|endoftext|>", "<|", "ß.", "x.y", "²,"]
    rng = random.Random(5)
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert ours.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encoded_together_keep_their_own_ids(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        settings = file.read()
    whole, ours = Tokenizer.from_str(settings), TextEncoder(settings)
    parts = ["a", "Naïve", "words", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "'ll", "٣", "ǅ", "\u0301", "漢字", "<|endoftext|>", "."]
    rng = random.Random(7)
    for size in (1, 2, 5, 400):
        texts = [None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(size * 5)]
        for some in (pa.array(texts, pa.string()), pa.array(["before", *texts, "after"], pa.string()).slice(1, len(texts))):
            assert [i.tolist() for i in ours.encode_all(some)] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_repeated_words_reach_the_tokenizer_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        ours = TextEncoder(file.read())
    asked, ids_of = [], ours._ids
    ours._ids = lambda texts: asked.extend(texts) or ids_of(texts)
    ours.encode_all(pa.array(["some words and words", "and more words", "some words"]))
    assert sorted(asked) == sorted({"some", " words", " and", "and", " more"})
