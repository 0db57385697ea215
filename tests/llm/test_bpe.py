"""Encoding against the tokenizers library, on made-up texts."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from recurra.llm.bpe import WordBpe, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(PATH)
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    syllables = ["th", "er", "ing", "chen", "ß", "é", "ción", "on", "a", "un", "über", "Σ", "日", "x", "7", "'s", "!!", "$"]
    out = [None, "", " ", "ΟΔΟΣ ΣΣ", "İstanbul", "été", "a b c", "it's we'll I'D", "!!!...??", "12345", "🙂🙂🏽", "\x00\x07",
           "<|endoftext|>", "a<|startoftext|> b<|endoftext|><|endoftext|>c", "<|END|>", "<|ENDOFTEXT|> <|endoftext|>", "z" * 3000, "ﬁ Ǆ ẞ", "퟿​x"]
    for _ in range(400):
        out.append(r.choice([" ", "\n", "  ", ""]).join("".join(r.choices(syllables, k=r.randrange(1, 7))) for _ in range(r.randrange(40))))
    return out


def test_encoding_and_decoding_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {x.doc_id: x for x in encode_texts(docs, PATH).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids, t
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == sha(" ".join(map(str, ids)))
        assert got[i].decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False)), t
    assert encode_texts(docs.limit(0), PATH, keep_ids=False).collect() == []


def test_decode_joins_tokens(library):
    with open(PATH, encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    ids = library.encode("the expenses<|endoftext|>", add_special_tokens=False).ids
    assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_texts_are_decoded_from_their_ids(library, texts):
    with open(PATH, encoding="utf-8") as f:
        bpe = WordBpe(f.read())
    for ids in bpe.encode_batch([t or "" for t in texts]):
        assert bpe.decode_joined(ids) == library.decode([int(i) for i in ids.split()], skip_special_tokens=False)
