import hashlib
import random

from cinestat.llm.chat import digests, format_conversations


def test_every_conversation_reads_back(spark):
    # Made-up turns full of the template's own markers.
    rng, rows = random.Random(1), []
    bits = ["### ", "user: ", "assistant: ", " </turn>\n", "</turn>", "\\", "\\\\", "<", "\n", " ", "a", "é😀", ":", "$1"]
    for conv in range(150):
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a:b\\<"]), "".join(rng.choice(bits) for _ in range(rng.randint(0, 7)))))
    rows += [(900, None, None, None), (900, 0, "assistant", None), (900, 0, "assistant", None), (None, 0, "user", "no id"), (901, 0, "assistant", "long \\ " * 300_000)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert formatted.where("NOT identical").count() == 0
    found = {r.conv_id: r for r in digests(formatted).collect()}
    turns = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(found) == set(turns)
    for conv, own in turns.items():
        learnt = "".join(t for r, t in own if r == "assistant")
        got = found[conv]
        assert (got.n_turns, got.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got.loss_chars, got.loss_sha256) == (len(learnt), digest(learnt))


def test_plain_conversations_stay_as_written(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello: there")], "conv_id long, turn int, role string, text string")
    got = format_conversations(rows).first()
    assert got.formatted == "### user: Hi </turn>\n### assistant: Hello: there </turn>\n" and got.loss_tail == [0, 12]
    assert format_conversations(rows.limit(0)).count() == 0
