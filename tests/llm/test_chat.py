"""Chat formatting: what is read back equals what went in, whatever the texts hold."""

import random

from pyspark.sql import functions as F

from rewatch.llm.chat import conversation_digests, format_conversations, masked_text, read_turns


def made_up_turns():
    """Invented turns whose texts hold pieces of control strings, null and empty ones."""
    rng = random.Random(6)
    pieces = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|", "<||", "|>", "|", "<", "é", "\n", " ok", "𝒳", "$1\\"]
    rows = [(1, 0, "user", None), (1, 1, "assistant", ""), (1, 2, "assistant", ""), (2, None, None, "no role"), (None, 0, "assistant", "a")]
    for conv in range(3, 60):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "tool<|im_sep|>"]), "".join(rng.choices(pieces, k=rng.randint(0, 8)))))
    return rows


def test_turns_and_loss_mask_survive(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, formatted string").repartition(5)
    done = format_conversations(turns)
    got = done.select("conv_id", read_turns(F.col("formatted")).alias("ts"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.size("loss_spans").alias("n"))
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    found = {r.conv_id: r for r in got.collect()}
    assert found.keys() == expected.keys()
    for conv, ts in expected.items():
        assert [tuple(t) for t in found[conv].ts] == ts
        answers = [text for role, text in ts if role == "assistant"]
        assert found[conv].loss == "".join(answers) and found[conv].n == len(answers)


def test_no_rows(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).collect() == []
