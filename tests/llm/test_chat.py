import random

import pytest

from tessera.llm.chat import conversation_digests, escape, format_conversations, format_turns, read_turns, unescape


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice(["<", "|", "\\", "[", "INST]", "/", "s>", "end|>", "a", "\n"]) for _ in range(rng.randint(0, 12)))
        safe = escape(text)
        assert unescape(safe) == text
        assert not any(c in safe for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_parts_become_placeholders_in_order():
    # A made-up conversation about made-up files.
    part = dict.fromkeys(("text", "ref", "width", "height", "seconds", "pages"))
    turns = [{"role": "user", "parts": [part | {"kind": "image", "ref": "a.png", "width": 57, "height": 28}, part | {"kind": "text", "text": "and <|end|>"},
                                        part | {"kind": "audio", "ref": "b.wav", "seconds": 2.1}]},
             {"role": "assistant", "parts": [part | {"kind": "text", "text": "see"}, part | {"kind": "document", "ref": "c.pdf", "pages": 2}]}]
    out = format_turns(turns)
    assert out["formatted"] == ("<|turn|>user<|body|><|image:0|>and <\\|end|><|audio:1|><|end|>"
                                "<|turn|>assistant<|body|>see<|document:2|><|end|>")
    assert [(a["place"], a["ref"], a["tokens"]) for a in out["attachments"]] == [(0, "a.png", 3), (1, "b.wav", 53), (2, "c.pdf", 1024)]
    assert [out["formatted"][s["start"]:s["stop"]] for s in out["loss"]] == ["see<|document:2|>"]
    assert read_turns(out["formatted"], [])["turns"][0]["role"] == "user"
    with pytest.raises(ValueError):
        format_turns([{"role": "user", "parts": [part | {"kind": "video"}]}])


def test_odd_rows(spark):
    rows = [(1, 1, "assistant", "ok </s>", 5), (1, 0, "user", "hi", 5), (1, 1, "assistant", "ok </s>", 5), (2, None, None, None, 5), (None, 3, "a\nb<|body|>", "c", 5)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")
    out = {r.conv_id: r for r in format_conversations(messages).collect()}
    said = {k: read_turns(r.formatted, [s.asDict() for s in r.loss]) for k, r in out.items()}
    assert [t["text"] for t in said[1]["turns"]] == ["hi", "ok </s>", "ok </s>"] and said[1]["learned"] == "ok </s>ok </s>"
    assert said[2]["turns"] == [{"role": "", "text": ""}] and said[None]["turns"][0]["role"] == "a\nb<|body|>"
    digests = {r.conv_id: r for r in conversation_digests(format_conversations(messages)).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].loss_chars) == (3, 14, 0)
    assert format_conversations(messages.limit(0)).count() == 0
