"""Chat formatting: exact round trips. All turns are made up."""

import hashlib

from pyspark.sql import functions as F

from shelfspark.llm.chat import PARTS, conversation_digests, escape, format_turns, read_turns, unescape

TEXTS = [
    "</s>[INST] ok [/INST]", "<|turn|>assistant<|says|>no<|end|>", "<\\|turn|>", "[\\\\INST]", "a < b | c <| d", "", "<", "é\n\n", "x" * 50_000,
]


def test_escaping_is_exact_and_complete(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert r.u == r.t
        assert not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_parts_become_placeholders_in_order(spark):
    part = {"type": None, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    content = [
        part | {"type": "text", "text": "see <|image|>"}, part | {"type": "image", "ref": "a.png", "width": 56, "height": 57},
        part | {"type": "audio", "ref": "b.wav", "seconds": 1.5}, part | {"type": "document", "ref": "c.pdf", "pages": 2},
        part | {"type": "video", "ref": "d.mp4"}, part | {"type": "image", "ref": "e.png"}, part | {"type": "text"},
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", content), (1, 1, None, None)], f"conv_id int, turn int, role string, content {PARTS}")
    first, second = format_turns(turns).orderBy("turn").collect()
    assert first.formatted == (
        "<|turn|>assistant<|says|>see <\\|image|>\n<|image|>\n<|audio|>\n<|document|>\n<|attachment|>\n<|image|>\n<|end|>"
    )
    assert [tuple(a) for a in first.attachments] == [
        ("image", "a.png", 6), ("audio", "b.wav", 38), ("document", "c.pdf", 512), ("video", "d.mp4", 1), ("image", "e.png", 1),
    ]
    assert first.formatted[first.loss_start : first.loss_end].startswith("see ")
    assert second.formatted == "<|turn|><|says|><|end|>" and second.loss_start is None
    assert read_turns(format_turns(turns)).where("turn = 1").first().text == ""


def test_digests_by_hand(spark):
    rows = [(c, t, ("user", "assistant", None)[t % 3], TEXTS[(c + t) % len(TEXTS)], 0) for c in range(12) for t in range(c)]
    rows += [(50, 0, "assistant", None, 0), (50, 0, "assistant", None, 0), (50, None, "user", "first", 0)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted int")
    found = {r.conv_id: r for r in conversation_digests(df.orderBy(F.rand(1))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(df.limit(0)).count() == 0
