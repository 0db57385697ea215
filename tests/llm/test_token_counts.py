"""Edited token trees against encoding the whole text again, on made-up texts."""

import os
import random

from recurra.llm.token_counts import PATTERN, Counter, Tree, apply_edits, with_token_trees

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["the", " ", "  ", "\n", "'", "re", "'ll", "x", "é", "12", "!", "<|endoftext|>", " and", "日本", "\t", "Over", "s"]


def test_edits_equal_a_new_count():
    r, count = random.Random(9), Counter(PATH)
    for _ in range(400):
        text = "".join(r.choices(PIECES, k=r.choice([0, 1, 30, 700])))
        tree = Tree.build(text, count)
        for _ in range(6):
            start, removed = r.randrange(len(text) + 3), r.choice([0, 0, 1, 5, 400])
            inserted = "".join(r.choices(PIECES, k=r.choice([0, 1, 2, 200])))
            text, encoded = tree.edit(text, start, removed, inserted, count)
            assert tree.tokens[1] == sum(count(PATTERN.findall(text)))
            assert tree.tokens[1] == len(count.tokenizer.encode(text, add_special_tokens=False).ids)
            assert tree.chars[1] == len(text)


def test_a_small_edit_encodes_little():
    count = Counter(PATH)
    text = "some words of a long text " * 5000
    assert Tree.build(text, count).edit(text, 60_000, 4, "other", count)[1] < 2000


def test_columns_and_odd_rows(spark):
    rows = [(1, "some text", [(0, 4, "any")], 5), (2, None, None, 6), (3, "", [(9, 9, "new text"), None, (0, 3, None)], 7), (None, "a", [], 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>, n_tokens int")
    got = {x.doc_id: x for x in apply_edits(with_token_trees(docs, PATH), PATH).collect()}
    assert [got[i].text for i in (1, 2, 3, None)] == ["any text", None, " text", "a"]
    assert [got[i].n_tokens for i in (1, 2, 3, None)] == [2, 0, 1, 1]
    assert apply_edits(with_token_trees(docs.limit(0), PATH), PATH).collect() == []
