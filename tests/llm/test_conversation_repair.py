import hashlib
import itertools
import random
import re

from hydrolake.llm.conversation_repair import Turn, repair_conversations, repairs


def rendered(turns, edits):
    """Cost and repaired lines of some edits, or None if they break a rule. Reroles and inserts take the role that fits."""
    cost, lines, rest = 0, [], list(turns)
    for edit in edits:
        role, text = ("assistant" if lines and lines[-1][0] == "u" else "user"), ""
        if edit != "I":
            turn = rest.pop(0)
            if edit == "D":
                cost += 4
                continue
            if turn.fault in ("blank", "duplicate"):
                return None
            role, text = turn.role if edit == "K" else role, turn.text
            cost += 3 * (turn.fault == "truncated")
        cost += 0 if edit == "K" else 3
        lines.append(f"{role}:{text}")
    return (cost, lines) if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)) else None


def best_by_trial(turns):
    """The cheapest edits among all with at most one insert more than turns."""
    found = []
    for inserts in range(len(turns) + 2):
        for own in itertools.product("DKR", repeat=len(turns)):
            for places in itertools.combinations(range(len(turns) + inserts), inserts):
                rest = iter(own)
                edits = "".join("I" if i in places else next(rest) for i in range(len(turns) + inserts))
                if result := rendered(turns, edits):
                    found.append((result[0], edits, result[1]))
    return min(found)


# Conversations here are made up for the tests.
def faults_by_hand(rows):
    seen, turns = set(), []
    for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                 else None if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append(Turn(turn, role, text, fault))
    return turns


def wanted(rows):
    turns = faults_by_hand(rows)
    cost, edits, lines = best_by_trial(turns)
    numbers = [t.turn for t in turns if t.turn is not None]
    count = [t.fault for t in turns].count
    illegal = sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, count("blank"), count("duplicate"),
            count("truncated"), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations, most_turns):
    draw = random.Random(seed)
    return {c: [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "user", "assistant", "system", " "]),
                 draw.choice(["Yes.", "No!", "It is", " ", "", "Why?", "Once more."])) for _ in range(draw.randrange(1, most_turns + 1))]
            for c in range(conversations)}


def test_repairs_equal_the_best_of_all_edits(spark):
    rows = made_up(1, 30, 4)
    table = spark.createDataFrame([(c, *r) for c, own in rows.items() for r in own], "conv_id int, turn int, role string, text string")
    for size in (500, 1):
        found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table, block_turns=size).collect()}
        assert found == {c: wanted(own) for c, own in rows.items()}


def test_a_conversation_over_many_partitions_is_repaired_as_one(spark):
    draw = random.Random(2)
    rows = [(7, i // 2, draw.choice(["user", "assistant", "system"]), f"Line {draw.randrange(3000)}{draw.choice('.!,')}")
            for i in range(4000)] + [(8, 1, "user", "Hello.")]
    found = {r.conv_id: r for r in repair_conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), block_turns=90).collect()}
    turns = faults_by_hand([r[1:] for r in rows[:-1]])
    cost, edits = next((cost, edits) for end, cost, edits in repairs(turns, 0) if end in (0, 3))
    assert (found[7].cost, found[7].audit) == (cost, edits) and found[8].audit == "KI"
    assert found[7].duplicate == [t.fault for t in turns].count("duplicate")
    assert found[7].repaired_sha256 == hashlib.sha256("\n".join(rendered(turns, edits)[1]).encode()).hexdigest()


def test_nulls_extra_columns_and_no_turns(spark):
    table = spark.createDataFrame([(None, None, None, None, 1), (None, 2, "user", "Hi.", 1), ("a", 1, "user", "Hi.", 2)],
                                  "conv_id string, turn long, role string, text string, first int")
    found = {r.conv_id: (r.blank, r.illegal, r.audit) for r in repair_conversations(table).collect()}
    assert found == {None: (1, 1, "DKI"), "a": (0, 0, "KI")}
    assert repair_conversations(table.limit(0)).count() == 0
