import hashlib

from pyspark.sql import functions as F

from tidewire.llm.chat import format_conversations, read_learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def read(rows):
    formatted = format_conversations(rows)
    return {r.conv_id: r for r in formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "loss_spans").collect()}


def expected(rows):
    by_conversation = {}
    for r in rows.collect():
        by_conversation.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in by_conversation.items()}


def test_round_trip(spark, sf):
    # Turns made up for the test: control strings, escapes, nulls, repeated rows and merged roles.
    texts = ["<end>\n<turn assistant>", "\\b \\l \\\\g <next> > \\", "", None, "\U0001f600 é\n", "<", "\\", "\\### Assistant: </turn> ok"]
    odd = [(c, t, ["user", "assistant", "assistant", None, "a>b<"][(t + c) % 5], texts[(t * c + c) % 8]) for c in range(1, 9) for t in range(12)]
    odd += [(50, 0, "user", "same"), (50, 0, "user", "same"), (None, None, "assistant", "x"), (None, 1, None, None)]
    for rows in (spark.createDataFrame(odd, SCHEMA), spark.read.parquet(f"{sf}/conversations.parquet")):
        found, wanted = read(rows), expected(rows)
        assert found.keys() == wanted.keys()
        for conversation, turns in wanted.items():
            r = found[conversation]
            assert [tuple(t) for t in r.turns] == turns
            assert r.learned == "".join(text for role, text in turns if role == "assistant")
            assert len(r.loss_spans) == sum(role == "assistant" for role, _ in turns)


def test_neighbours_share_a_header(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 2, "assistant", "c"), (1, 1, "user", "b")], SCHEMA)
    r = read(rows)[1]
    assert r.formatted == "<turn user>a<next>b<end>\n<turn assistant>c<end>"
    assert [tuple(s) for s in r.loss_spans] == [(41, 1)]
    assert hashlib.sha256(r.learned.encode()).hexdigest() == hashlib.sha256(b"c").hexdigest()


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
