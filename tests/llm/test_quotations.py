import random

from coinlens.llm.quotations import conversations, threads

SCHEMA = "conv_id long, turn long, role string, text string"
# The mails are made up for the test.
MAILS = [
    (1, 0, "a", "Shall we meet?\n\nOn Monday perhaps."),
    (1, 1, "b", "> shall we   MEET?\nYes."),
    (1, 2, "c", ">> Shall we\n>> meet?\n> Yes.\n\nMe too."),
    (1, 3, "d", "> On Monday perhaps.\nTuesday is better."),
    (1, 4, "e", "A new subject."),
    (1, 5, "f", "> A new subject.\n> > never said\nGood."),
    (2, 0, "a", "> Shall we meet?\nOther conversation."),
]


def test_replies_follow_their_quotations(spark):
    found = conversations(spark.createDataFrame(MAILS, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [
        (1, 0, 0, None, 0, "a", "Shall we meet?\n\nOn Monday perhaps."),
        (1, 0, 1, 0, 1, "b", "Yes."),
        (1, 0, 2, 1, 2, "c", "Me too."),
        (1, 0, 3, 0, 1, "d", "Tuesday is better."),
        (1, 4, 4, None, 0, "e", "A new subject."),
        (1, 4, 5, 4, 1, "f", "Good."),
        (2, 0, 0, None, 0, "a", "Other conversation."),
    ]


def test_trimmed_quotations_match_a_plain_search(spark):
    """The mails are made up for the test."""
    draw = random.Random(4)
    own = [[f"Point {draw.randrange(10**6)} of {i}. So it is", f"and line {draw.randrange(10**6)} too."]
           for i in range(40)]
    rows, expected = [], {}
    for i, lines in enumerate(own):
        quoted = draw.sample(range(i), min(i, 2)) if i % 3 else []
        # Single lines, a sentence, or answers between the lines of one message.
        parts = [draw.choice([own[q][0], own[q][1].upper(), own[q][0].split(". ")[0] + "."])
                 for q in quoted]
        text = "\n".join([f"> {part}\nanswer {i} {n}" for n, part in enumerate(parts)] + lines)
        rows.append((1, i, "a", text))
        expected[i] = max((q for q in range(i) for part in parts
                           if part.lower() in " ".join(own[q]).lower()), default=None)
    found = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["turn"]: r["reply_to"] for r in found} == expected
    assert sum(reply is not None for reply in expected.values()) > 20


def test_long_threads(spark):
    rows = [(None, i, "a", f"> message {i - 1}\nmessage {i}") for i in range(70)]
    found = conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["thread"], r["depth"]) for r in found] == [(0, i) for i in range(70)]


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, None, "a", "hello"), (1, 1, "a", "> hello"),
            (1, 2, None, ""), (1, 2, None, ""), (1, 3, "a", ">"), (1, 4, "a", "> > >\n\n>x"),
            (1, 5, "a", "long line " * 5000), (1, 6, "b", "> " + "long line " * 5000),
            (1, 7, "c", "> same\nsame"), (1, 7, "d", "> same\nsame")]
    found = conversations(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 10
    assert [(r["turn"], r["reply_to"]) for r in found.where("reply_to is not null").collect()] == [(6, 5)]


def test_no_rows(spark):
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert threads(spark.createDataFrame([], "id string, parent struct<turn:long,id:string>")).count() == 0
