import hashlib
import random
from functools import lru_cache

from vaultweave.llm import chat_repair as repair

NEXT = {"-": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(messages: str, faults: str) -> tuple[int, str]:
    """The least cost and its first audit, from trying every edit at every message."""
    @lru_cache(None)
    def rest(i: int, state: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(messages) and state in "-a" else []

        def edit(cost: int, letter: str, after: tuple[int, str]) -> None:
            found.append((cost + after[0], letter + after[1]))

        if i < len(messages):
            edit(4, "D", rest(i + 1, state, 0))
        for role in NEXT[state]:
            if role != "s" and inserted < 3:
                edit(3, "I", rest(i, role, inserted + 1))
            if i < len(messages) and faults[i] != "x" and (messages[i] == role or role != "s"):
                renamed = messages[i] != role
                edit(3 * renamed + 3 * (faults[i] == "t"), "R" if renamed else "K", rest(i + 1, role, 0))
        return min(found, default=(10**6, ""))

    return rest(0, "-", 0)


def test_blocks_of_any_size_give_the_first_of_the_cheapest_edits():
    rng = random.Random(3)
    for trial in range(1500):
        size = rng.randrange(12)
        messages = "".join(rng.choice("suax" if trial % 2 else "ua") for _ in range(size))
        faults = "".join(rng.choice("...tx") for _ in range(size))
        chain, width = repair._Chain(), rng.choice((1, 2, 3, 16))
        for block, at in enumerate(range(0, size, width)):
            chain.add(block, [
                {"entry": entry, "out": out, "cost": cost, "edits": edits, "roles": roles} for entry in "-sua"
                for out, (cost, edits, roles) in repair.block_edits(
                    messages[at:at + width], faults[at:at + width], entry).items()])
        links = chain.finish()
        assert (sum(link[2] for link in links), "".join(link[3] for link in links)) == cheapest(messages, faults)


def repaired(spark, rows: list[tuple]) -> tuple[dict, dict, dict]:
    """Faults and summaries by conversation, and the messages that stay."""
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    placed, edits = repair.align_conversations(messages)
    steps = repair.repaired_messages(placed, edits)
    kept = {}
    for row in steps.where("edit <> 'D'").orderBy("conv_id", "block", "step").collect():
        kept.setdefault(row.conv_id, []).append((row.role, row.text))
    return ({r.conv_id: r for r in repair.conversation_faults(placed, edits).collect()},
            {r.conv_id: r for r in repair.summarize_repairs(steps).collect()}, kept)


def test_repair_of_odd_conversations(spark):
    # Made-up messages; the last column has a name that the operator uses itself.
    rows = [(1, 0, "system", "Be brief.", ""), (1, 1, "user", "Why?", ""), (1, 2, "assistant", "So.", ""),
            (2, 0, "user", "Hello.", ""), (2, 0, "user", "Hello.", ""), (2, 5, "user", "Who?", ""),
            (3, None, None, None, ""), (3, None, "user", " \t", ""),
            (None, 7, "user", "Lost.", ""), (None, 8, "robot", "Found.", ""),
            (4, 1, "user", "No end", ""), (4, 2, "assistant", "Long. " * 50_000, "")]
    faults, summaries, kept = repaired(spark, rows)
    assert [(summaries[k].audit, faults[k].cost) for k in (1, 2, 3, None, 4)] == [
        ("KKK", 0), ("KDR", 7), ("DD", 8), ("KR", 3), ("KK", 3)]
    assert kept[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]
    assert kept[2] == [("user", "Hello."), ("assistant", "Who?")]
    assert kept[None] == [("user", "Lost."), ("assistant", "Found.")]
    assert 3 not in kept and summaries[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert summaries[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:So.").hexdigest()
    assert [(f.gaps, f.blank, f.duplicate, f.truncated, f.illegal) for f in (faults[2], faults[3], faults[4])] == [
        (4, 0, 1, 0, 2), (0, 2, 0, 0, 1), (0, 0, 0, 1, 0)]


def test_a_conversation_over_many_tasks_equals_a_plain_search(spark):
    rng = random.Random(8)
    # Made-up texts; all turns are of one conversation, which goes through many blocks.
    rows = [(1, turn, rng.choice(("user", "assistant", "system")),
             rng.choice((f"Text {turn}.", f"Text {turn}", "", "Again.")), "") for turn in range(700)]
    faults, summaries, _ = repaired(spark, rows)
    seen, marks = set(), ""
    for _, _, role, text, _ in rows:
        marks += "x" if not text or (role, text) in seen else "." if text.endswith(".") else "t"
        seen.add((role, text))
    assert (faults[1].cost, summaries[1].audit) == cheapest("".join(r[2][0] for r in rows), marks)


def test_an_empty_table_gives_no_conversations(spark):
    assert repaired(spark, []) == ({}, {}, {})
