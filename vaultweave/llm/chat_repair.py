"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system message, then user and assistant in turn:
``(s?(ua)+)?`` in initials.  Its messages are aligned with every such sequence of roles whose
length can still be the cheapest, by edit distance.  A band around the diagonal keeps the
alignment to cells that can beat the best cost so far; among equal costs the edits that come
first in the alphabet win.

Long conversations are cut into blocks of neighbouring messages.  Each block is aligned for
every state in which the sequence may enter and leave it, and the cheapest chain of blocks is
the alignment of the whole.  So no task ever holds more than a block's messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultweave.llm.tables import stored

# Costs of the edits.  Keeping or renaming the role of a truncated message costs more.
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_MESSAGES = 16
# What has come so far: nothing, the system message, a question, a whole exchange.
START, SYSTEM, ASKED, ANSWERED = "-", "s", "u", "a"
_ROLES = {"u": "user", "a": "assistant"}
_SOUND = {"su", "ua", "au"}
_MARKS = {None: ".", "truncated": "t", "blank": "x", "duplicate": "x"}
_BLANKS = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40
# Blocks of one conversation after which decided edits are handed on.
_UNDECIDED = 512


def _drift(symbols: int) -> int:
    """The least cost of getting that many symbols ahead of the messages, or behind if negative."""
    return INSERT * symbols if symbols > 0 else -DELETE * symbols


def align(messages: str, faults: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits of a block that give just the roles in ``target``; None beyond ``limit``.

    ``messages`` holds their initials; ``faults`` has ``x`` for a message that must go, ``t``
    for a truncated one, else ``.``.  Edits are K(eep), R(ename), D(elete) and I(nsert).
    """
    rows, ahead = len(messages), len(target) - len(messages)
    band = [d for d in range(-rows, len(target) + 1) if _drift(d) + _drift(ahead - d) <= limit]
    if not band:
        return None
    costs = [[_NEVER] * (len(target) + 1) for _ in range(rows + 1)]
    edits = [[""] * (len(target) + 1) for _ in range(rows + 1)]
    costs[rows][len(target)] = 0
    for i in range(rows, -1, -1):
        own = costs[i]
        for j in range(min(len(target), i + band[-1]), max(0, i + band[0]) - 1, -1):
            # In alphabetical order, so that an equal cost doesn't replace an earlier letter.
            best, edit = own[j], ""
            if i < rows and DELETE + costs[i + 1][j] < best:
                best, edit = DELETE + costs[i + 1][j], "D"
            if j < len(target) and target[j] != "s" and INSERT + own[j + 1] < best:
                best, edit = INSERT + own[j + 1], "I"
            if i < rows and j < len(target) and faults[i] != "x":
                cost = costs[i + 1][j + 1] + (TRUNCATED if faults[i] == "t" else 0)
                if messages[i] == target[j]:
                    if cost < best:
                        best, edit = cost, "K"
                elif target[j] != "s" and cost + RENAME < best:
                    best, edit = cost + RENAME, "R"
            own[j], edits[i][j] = best, edit
    if costs[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while edits[i][j]:
        audit.append(edits[i][j])
        i, j = i + (audit[-1] != "I"), j + (audit[-1] != "D")
    return costs[0][0], "".join(audit)


def _targets(entry: str, length: int) -> Iterator[str]:
    """The role sequences of one length that may follow a state."""
    yield (("au" if entry == ASKED else "ua") * length)[:length]
    if entry == START and length:
        yield "s" + ("ua" * length)[:length - 1]


@lru_cache(1 << 14)
def block_edits(messages: str, faults: str, entry: str) -> dict[str, tuple[int, str, str]]:
    """For every state to leave a block in: the least cost, its edits and the roles they give."""
    rows = len(messages)
    # Deleting all and inserting the fewest roles bounds the cost of each way out; "~" is behind any letter.
    best = {out: (DELETE * rows + 2 * INSERT, "~", "") for out in (entry, ASKED, ANSWERED)}
    if entry == START:
        best[SYSTEM] = (DELETE * rows, "~", "")
    # Lengths closest to the number of messages come first, as they are the likeliest to be cheap.
    for length in sorted(range(3 * rows + 4), key=lambda size: (_drift(size - rows), size)):
        if _drift(length - rows) > max(cost for cost, _, _ in best.values()):
            break
        for target in _targets(entry, length):
            out = target[-1] if target else entry
            found = align(messages, faults, target, best[out][0])
            if found and found < best[out][:2]:
                best[out] = (*found, target)
    return {out: found for out, found in best.items() if found[1] != "~"}


def mark_faults(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with the first ``fault`` of each message.

    It is ``blank``, ``duplicate`` (role and text came before in the conversation),
    ``truncated`` (the text doesn't end in a full stop, exclamation or question mark) or null.
    ``copy`` counts equal messages in order.
    """
    # Counted for each text, so a long conversation is spread over many tasks.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    bare = F.coalesce(F.rtrim("text", F.lit(_BLANKS)), F.lit(""))
    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").select(
        "*", copy.alias("copy")).withColumn(
        "fault", F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated"))


_OPTION = "entry:string,out:string,cost:long,edits:string,roles:string"
_PLACED = ("conv_id long, turn long, role string, text string, fault string, block long, place long, illegal long, "
           f"ends string, options array<struct<{_OPTION}>>")
_OPTIONS = pa.list_(pa.struct([(name, pa.int64() if kind == "long" else pa.string())
                               for name, kind in (column.split(":") for column in _OPTION.split(","))]))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted messages by block and place; the first of a block carries its alignments."""
    # Partitions are in order, and so are the blocks of each.
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        initials = "".join(c if c and c in "sua" else "x"
                           for c in pc.utf8_slice_codeunits(batch.column("role"), 0, 1).to_pylist())
        faults = "".join(_MARKS[fault] for fault in batch.column("fault").to_pylist())
        starts: list[int] = []
        for at in range(len(ids)):
            if not at or ids[at] != ids[at - 1] or at - starts[-1] == BLOCK_MESSAGES:
                starts.append(at)
        blocks, places, illegal, ends, options = [], [], [None] * len(ids), [None] * len(ids), [None] * len(ids)
        for first, end in pairwise([*starts, len(ids)]):
            own = initials[first:end]
            opens = first > 0 and ids[first] != ids[first - 1]
            options[first] = [
                (entry, out, *found) for entry in ((START,) if opens else (START, SYSTEM, ASKED, ANSWERED))
                for out, found in block_edits(own, faults[first:end], entry).items()]
            illegal[first] = sum(a + b not in _SOUND for a, b in pairwise(own))
            ends[first] = own[0] + own[-1]
            blocks += [number] * (end - first)
            places += range(end - first)
            number += 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(blocks, pa.int64()), pa.array(places, pa.int64()), pa.array(illegal, pa.int64()),
             pa.array(ends, pa.string()), pa.array(options, _OPTIONS)],
            names=[*batch.schema.names, "block", "place", "illegal", "ends", "options"])


class _Chain:
    """The cheapest edits of one conversation so far, for each state they may end in.

    A link is a list of the link before it, block, cost, edits and roles.
    """

    def __init__(self) -> None:
        self.live: dict[str, tuple[int, list | None]] = {START: (0, None)}
        self.blocks = 0

    @staticmethod
    def _first(one: list, other: list) -> bool:
        """Whether the edits of ``one`` come first in the alphabet; both cover the same blocks."""
        ours, theirs = [], []
        while one is not other:
            ours.append(one[3])
            theirs.append(other[3])
            one, other = one[0], other[0]
        return "".join(reversed(ours)) < "".join(reversed(theirs))

    def _better(self, new: tuple[int, list], old: tuple[int, list] | None) -> bool:
        return old is None or new[0] < old[0] or (new[0] == old[0] and self._first(new[1], old[1]))

    def add(self, block: int, options: list[dict]) -> None:
        after: dict[str, tuple[int, list]] = {}
        for option in options:
            if option["entry"] in self.live:
                total, link = self.live[option["entry"]]
                new = (total + option["cost"], [link, block, option["cost"], option["edits"], option["roles"]])
                if self._better(new, after.get(option["out"])):
                    after[option["out"]] = new
        self.live = after
        self.blocks += 1

    @staticmethod
    def _path(link: list | None) -> list[list]:
        path = []
        while link:
            path.append(link)
            link = link[0]
        return path[::-1]

    def decided(self) -> list[list]:
        """Hand on the links that all live states share."""
        paths = [self._path(link) for _, link in self.live.values()]
        same = 0
        while same < len(paths[0]) - 1 and all(path[same] is paths[0][same] for path in paths):
            same += 1
        for path in paths:
            path[same][0] = None
        return paths[0][:same]

    def finish(self) -> list[list]:
        """The links of the best conversation that is sound."""
        best = None
        for state in (START, ANSWERED):
            if state in self.live and self._better(self.live[state], best):
                best = self.live[state]
        return self._path(best[1])


_STEP = "edit:string,role:string,place:long"
_EDITS = f"conv_id long, block long, cost long, illegal long, steps array<struct<{_STEP}>>"
_STEPS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("place", pa.int64())]))


def _steps(edits: str, roles: str) -> list[tuple]:
    """Each edit with the role it gives, if that is a new one, and the message it takes."""
    given, place, steps = iter(roles), 0, []
    for edit in edits:
        role = None if edit == "D" else next(given)
        steps.append((edit, _ROLES[role] if edit in "RI" else None, None if edit == "I" else place))
        place += edit != "I"
    return steps


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the edits of every block from the alignments of a conversation's blocks in order."""
    open_id: list = []
    chain, last, rows = _Chain(), "", []

    def take(links: list[list]) -> None:
        rows.extend((open_id[0], block, cost, 0, _steps(edits, roles)) for _, block, cost, edits, roles in links)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        rows.clear()
        kinds = [pa.int64()] * 4 + [_STEPS]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=["conv_id", "block", "cost", "illegal", "steps"])

    for batch in batches:
        for conv_id, block, illegal, ends, options in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if open_id != [conv_id]:
                if open_id:
                    take(chain.finish())
                open_id, chain, last = [conv_id], _Chain(), ""
            illegal += bool(last) and last + ends[0] not in _SOUND
            if illegal:
                rows.append((conv_id, block, 0, illegal, None))
            last = ends[1]
            chain.add(block, options)
            if chain.blocks % _UNDECIDED == 0:
                take(chain.decided())
        yield flush()
    if open_id:
        take(chain.finish())
        yield flush()


def align_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages with their faults and places, and the cheapest edits that repair them.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Messages go by turn, nulls first, then by role and text.  Blank messages, null texts among
    them, and duplicates must go.  A role counts by its initial, a null or unknown one as
    unsound.  Null ``conv_id`` form one conversation.  Empty tables give empty results.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    placed = stored(
        mark_faults(messages).repartitionByRange(*order).sortWithinPartitions(*order, "text", "copy")
        .select("conv_id", "turn", "role", "text", "fault").mapInArrow(_cut_blocks, _PLACED), "placed_messages")
    edits = stored(
        placed.where("place = 0").select("conv_id", "block", "illegal", "ends", "options")
        .repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, _EDITS), "edits")
    return placed, edits


def repaired_messages(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit, in the order of ``block`` and ``step``, with the role and text it leaves.

    ``edit`` is K for a kept message, R for one with a new role, I for an inserted one without
    text and D for a deleted one, whose role and text are those it had.
    """
    steps = edits.select("conv_id", "block", F.posexplode("steps").alias("step", "change")).select(
        "conv_id", "block", "step", "change.*")
    own = placed.select("block", "place", F.col("role").alias("own_role"), "text")
    return steps.join(own, ["block", "place"], "left").select(
        "conv_id", "block", "step", "edit", F.coalesce("role", "own_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_faults(placed: DataFrame, edits: DataFrame) -> DataFrame:
    """Per conversation: missing turns, messages by fault, unsound neighbours and the cost of its repair.

    ``gaps`` counts the turns missing between the first and the last; null turns don't count.
    """
    def having(fault: str):
        return F.count(F.when(F.col("fault") == fault, 1)).alias(fault)

    counted = placed.groupBy("conv_id", "turn").agg(*[having(f) for f in ("blank", "duplicate", "truncated")])
    faults = counted.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    costs = edits.groupBy(F.col("conv_id").alias("own_id")).agg(F.sum("illegal").alias("illegal"),
                                                                F.sum("cost").alias("cost"))
    return faults.join(costs, F.col("conv_id").eqNullSafe(F.col("own_id"))).drop("own_id")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id: list = []
    audit, digest = [], hashlib.sha256()

    def summary(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)],
            names=["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        rows = []
        for conv_id, edit, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if open_id != [conv_id]:
                if open_id:
                    rows.append((open_id[0], "".join(audit), digest.hexdigest()))
                open_id, audit, digest, before = [conv_id], [], hashlib.sha256(), ""
            audit.append(edit)
            if edit != "D":
                digest.update(f"{before}{role}:{text}".encode())
                before = "\n"
        yield summary(rows)
    if open_id:
        yield summary([(open_id[0], "".join(audit), digest.hexdigest())])


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """``audit``, the edits of each conversation in order, and a SHA-256 of the messages they leave.

    The digest covers role, colon and text of each message, with line feeds between them.
    Messages stream through it, so no conversation is ever held as a whole.
    """
    return (repaired.select("conv_id", "edit", "role", "text", "block", "step").repartition("conv_id")
            .sortWithinPartitions("conv_id", "block", "step").drop("block", "step")
            .mapInArrow(_digest, "conv_id long, audit string, repaired_sha256 string"))
