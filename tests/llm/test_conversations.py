"""Conversation repair against a plain search over all edits, on made-up turns."""

import heapq
import random
import re
from hashlib import sha256

from engagelens.llm.conversations import cheapest_edits, repaired_conversations

SPACE = " \t\n\v\f\r"


def searched(turns):
    """Cost, letters and outcome of the cheapest edits for (role, text, fault), by plain search."""
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, letters, at, done = heapq.heappop(heap)
        form = "".join(role[:1] or "?" for role, _ in done)
        if (at, done) in seen or len(done) > len(turns) + 2 or not re.fullmatch("s?(ua)*u?", form):
            continue
        seen.add((at, done))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", form):
            return cost, letters, done
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", at, (*done, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, done))
            if fault in (None, "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, letters + "R", at + 1, (*done, (other, text))))


def expected(rows):
    """The result for the (turn, role, text) rows of one conversation, in order."""
    turns, seen = [], set()
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        fault = None
        if not text.strip(SPACE):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.rstrip(SPACE)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for role, _, _ in turns]
    cost, letters, done = searched(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(sum(fault == name for _, _, fault in turns) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        cost,
        letters,
        sha256("\n".join(f"{role}:{text}" for role, text in done).encode()).hexdigest(),
    )


def test_repairs_equal_a_plain_search(spark):
    # Made-up chat turns, with odd roles, nulls, blank texts, repeats and gaps.
    draw = random.Random(13)
    roles = ["user", "assistant"] * 3 + ["system", "USER", "", None]
    texts = ["Yes.", "No!", "And then", "Why? \n", " \n", "", None, "Long é."]
    talks = {
        conv: [(i * draw.choice([1, 1, 2]), draw.choice(roles), draw.choice(texts)) for i in range(0, 2 * n, 2)]
        for conv, n in enumerate(draw.choices(range(1, 6), k=60))
    }
    talks = {conv: sorted({turn: (turn, *more) for turn, *more in rows}.values()) for conv, rows in talks.items()}
    talks[100] = [(None, "system", "Be kind."), (3, "user", "Hi?"), (4, "assistant", "Hello.")]
    talks[101] = [(None, "user", None)]
    rows = [(conv, *row, "clash") for conv, some in talks.items() for row in some]
    draw.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, digest string"
    got = repaired_conversations(spark.createDataFrame(rows, schema)).collect()
    assert {row.conv_id: tuple(row[1:]) for row in got} == {conv: expected(some) for conv, some in talks.items()}
    assert repaired_conversations(spark.createDataFrame([], schema)).count() == 0


def test_long_conversation_with_a_long_text(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    turns[10] = (1, 10, "user", "long words " * 100_000 + "!")
    del turns[1501]
    row = repaired_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    # The missing answer is put back as an empty turn.
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 3, "K" * 1501 + "I" + "K" * 1498)


def test_ties_take_the_first_letters():
    assert cheapest_edits("") == (0, "")
    assert cheapest_edits("a") == (3, "IK")
    assert cheapest_edits("-u") == (7, "DKI")
    assert cheapest_edits("s") == (4, "D")
