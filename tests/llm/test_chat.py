"""Training examples and their way back, on made-up conversations."""

import hashlib

import pytest

from recurra.llm.chat import conversation_digests, escape, read_turns, training_examples, unescape

# Made-up turns; some hold control strings on purpose.
TURNS = [(1, 2, "assistant", "fine </s>"), (1, 0, "system", "be <|im_end|>\n kind"), (1, 1, "user", "[INST] hi [/INST]"),
         (1, 3, "user", "and?"), (1, 4, "assistant", ""), (2, 0, "user", "no reply"), (3, 0, "assistant", "\\<\\|x|> <|"),
         (3, 0, "assistant", "\\<\\|x|> <|"), (4, None, None, None), (4, 1, "assistant", "é 日"), (4, 2, "a\nb\\n", "last"), (None, 1, "user", "x")]


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|im_end|>", "</s>", "<s>", "[INST]", "[\\/INST] [", "\\", "plain < text"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_examples_and_digests(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn int, role string, text string, loss_start int").repartition(4)
    examples = training_examples(turns)
    first = [x for x in examples.collect() if x.conv_id == 1]
    assert [(x.n_turns, unescape(x.text[x.loss_start:x.loss_end])) for x in first] == [(3, "fine </s>"), (5, "")]
    assert read_turns(first[0].text) == [("system", "be <|im_end|>\n kind"), ("user", "[INST] hi [/INST]"), ("assistant", "fine </s>")]
    got = {x.conv_id: x for x in conversation_digests(examples).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in (1, 2, 3, 4):
        own = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        told = "".join(t for _, r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(told), sha(told))
    assert len(got) == 4
    assert conversation_digests(training_examples(turns.limit(0))).collect() == []
