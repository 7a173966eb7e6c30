"""Repairs the order of roles in conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of user and
assistant.  Repairing is a deduction: an item says "the first i turns are done and
the roles so far end in this state", each edit deduces a new item from one before,
and its value is the cost and the edits made.  Knuth's agenda takes items by value,
so the first time an item is taken its repair is the best, and the search ends when
the whole conversation is taken.

Long conversations are cut into blocks.  Each block is repaired by itself for every
state it may begin in, and the blocks are joined by the same rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.digests import joined_digests
from tidemark.llm.storage import Workspace

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST = 3, 4, 3
#: What a turn without an ending costs if it stays.
TRUNCATED_COST = 3
#: Turns in a block.
BLOCK = 256
#: Turn numbers that are counted together, so that a long conversation is counted by many tasks.
SPAN = 4096

#: State after each role that may follow: nothing yet, after system, after user, after assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn gets in each state.
FILLS = "uuau"
#: States in which a conversation may end; END stands for both.
COMPLETE, END = (0, 3), 4
ROLES = {"u": "user", "a": "assistant"}

EMPTY_DIGEST = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@lru_cache(maxsize=100_000)
def lightest_repairs(turns: str, entry: int, last: bool) -> dict[int, tuple[int, str]]:
    """Cost and edits of the best repair of a block from state ``entry``, for each state it can end in.

    ``turns`` has one letter a turn: the first of its role (o for others), in upper
    case if the turn is truncated, or x if it must go.  The ``last`` block has one
    goal, the end of the conversation, and the search stops there.

    An edit never lowers the cost, and edits made so far are the beginning of those
    that follow, so values only grow.  Of two repairs of the same turns at the same
    cost neither is the beginning of the other, so the better one stays better
    whatever follows.
    """
    agenda, taken, goals = [(0, "", 0, entry)], set(), {}
    while agenda:
        cost, edits, at, state = heappop(agenda)
        if (at, state) in taken:
            continue
        taken.add((at, state))
        if state == END:
            return {END: (cost, edits)}
        if at == len(turns):
            if not last:
                goals[state] = (cost, edits)
                continue
            if state in COMPLETE:
                heappush(agenda, (cost, edits, at, END))
        else:
            turn = turns[at]
            heappush(agenda, (cost + DELETE_COST, edits + DELETE, at + 1, state))
            if turn != "x":
                stays = cost + (TRUNCATED_COST if turn.isupper() else 0)
                if turn.lower() in FOLLOWS[state]:
                    heappush(agenda, (stays, edits + KEEP, at + 1, FOLLOWS[state][turn.lower()]))
                heappush(agenda, (stays + REROLE_COST, edits + REROLE, at + 1, FOLLOWS[state][FILLS[state]]))
        heappush(agenda, (cost + INSERT_COST, edits + INSERT, at, FOLLOWS[state][FILLS[state]]))
    return goals


def _entries(block: int) -> range:
    return range(1 if block == 0 else 4)


class Route:
    """Joins the blocks of one conversation, keeping four values and one pointer for each block and state."""

    def __init__(self):
        self.live, self.back = {0: (0, 0)}, []

    def add(self, block: int, turns: str, last: bool) -> None:
        found = {(p, q): value for p in _entries(block) if p in self.live for q, value in lightest_repairs(turns, p, last).items()}
        ranks = {edits: rank for rank, edits in enumerate(sorted({edits for _, edits in found.values()}))}
        best = {}
        for (p, q), (cost, edits) in found.items():
            value = (self.live[p][0] + cost, self.live[p][1], ranks[edits]), p
            best[q] = min(best.get(q, value), value)
        order = {place: rank for rank, place in enumerate(sorted({value[1:] for value, _ in best.values()}))}
        self.live = {q: (value[0], order[value[1:]]) for q, (value, _) in best.items()}
        self.back.append(bytes(best[q][1] if q in best else 0 for q in range(5)))

    def entries(self) -> list[int]:
        """The state in which each block begins on the best way to the end."""
        states = [END]
        for back in reversed(self.back):
            states.append(back[states[-1]])
        return states[:0:-1]


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entry state of every block, and adjacent roles across its start that do not fit; blocks come sorted."""
    conv = route = None
    before, blocks, crossings = "", [], []

    for batch in batches:
        out = [[], [], [], []]
        for now, block, turns, roles, last in zip(*(batch[c].to_pylist() for c in ("conv_id", "block", "turns", "roles", "last"))):
            if now != conv:
                conv, route, before, blocks, crossings = now, Route(), "", [], []
            route.add(block, turns, last)
            blocks.append(block)
            crossings.append(misfits(before + roles))
            before = roles[-1]
            if last:
                for column, values in zip(out, ([conv] * len(blocks), blocks, route.entries(), crossings)):
                    column += values
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in out], ["conv_id", "block", "entry", "illegal"])


def misfits(roles: str) -> int:
    """Neighbouring roles that never follow each other in a sound conversation."""
    return sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each block, and the turns that remain or are new, by their place in the block."""
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("turn", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        costs, audits, results = [], [], []
        for turns, last, entry, leaves in zip(*(batch[c].to_pylist() for c in ("turns", "last", "entry", "leaves"))):
            cost, edits = lightest_repairs(turns, entry, last)[leaves]
            state, at, result = entry, 0, []
            for slot, edit in enumerate(edits):
                if edit != DELETE:
                    letter = turns[at].lower() if edit == KEEP else FILLS[state]
                    result.append({"slot": slot, "turn": None if edit == INSERT else at, "role": None if edit == KEEP else ROLES[letter]})
                    state = FOLLOWS[state][letter]
                at += edit != INSERT
            costs.append(cost)
            audits.append(edits)
            results.append(result)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], batch["illegal"], pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                                          pa.array(results, kind)], ["conv_id", "block", "illegal", "cost", "edits", "result"])


def _number(turns: DataFrame) -> DataFrame:
    """``place`` of each turn in its conversation, from 0, and ``total``; no task has to sort a whole long conversation."""
    span = turns.withColumn("span", F.floor(F.col("turn") / SPAN))
    rank = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", "role", "start", "digest"))
    sizes = span.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("span")) - F.col("n")
    starts = sizes.select(F.col("conv_id").alias("c"), F.col("span").alias("s"), before.alias("before"),
                          F.sum("n").over(Window.partitionBy("conv_id")).alias("total"))
    same = (F.col("conv_id") == F.col("c")) & F.equal_null("span", "s")
    return span.withColumn("rank", rank).join(starts, same).withColumn("place", F.col("before") + F.col("rank") - 1)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    The first table has ``conv_id``, ``gaps`` (turn numbers left out between the
    first and the last), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours whose roles do not fit), the ``cost`` of
    the best repair and its ``audit``: K keep, R change the role, D delete, I insert.
    The second has ``conv_id``, ``place`` (in order, with holes), ``role`` and ``text``.

    Blank turns and those whose role and text came before are always deleted.  Of
    equally cheap repairs the one whose audit comes first in the alphabet is taken.
    Turns are taken by ``turn``, NULL first, then by role and text.  A NULL role or
    text is one space.  Conversations without turns, and rows without ``conv_id``, are not in the results.
    """
    space = Workspace(turns.sparkSession)
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    digest = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    whole = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
             .withColumn("digest", digest))
    # Texts are moved only for the result; until then their beginning and digest stand for them.
    light = whole.select("conv_id", "turn", "role", "digest", F.left("text", F.lit(64)).alias("start"),
                         F.rtrim(F.regexp_replace("text", r"[\x09-\x0D]", " ")).alias("bare")).select(
        "conv_id", "turn", "role", "digest", "start", (F.col("bare") == "").alias("blank"), (~F.col("bare").rlike(r"[.!?]\z")).alias("unended"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("place")) > 1
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    numbered = space.store(
        _number(light).withColumn("duplicate", ~F.col("blank") & seen).withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("unended"))
        .select("conv_id", "turn", "place", "total", "digest", "blank", "duplicate", "truncated", letter.alias("letter")), "numbered")

    code = F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper("letter")).otherwise(F.col("letter"))
    row = F.struct("place", code.alias("code"), "letter")
    joined = lambda field: F.expr(f"array_join(transform(sort_array(collect_list(r)), x -> x.{field}), '')")
    blocks = space.store(numbered.select("conv_id", F.floor(F.col("place") / BLOCK).alias("block"), "total", row.alias("r"))
                         .groupBy("conv_id", "block").agg(joined("code").alias("turns"), joined("letter").alias("roles"),
                                                          (F.max("r.place") == F.max("total") - 1).alias("last")), "blocks")
    routes = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_routes, "conv_id long, block long, entry long, illegal long")
    routes = space.store(routes, "routes")
    follows = routes.select("conv_id", (F.col("block") - 1).alias("block"), F.col("entry").alias("next"))
    edits = space.store(
        blocks.join(routes, ["conv_id", "block"]).join(follows, ["conv_id", "block"], "left").withColumn("leaves", F.coalesce("next", F.lit(END)))
        .mapInArrow(_edits, "conv_id long, block long, illegal long, cost long, edits string, result array<struct<slot:int,turn:int,role:string>>"), "edits")

    count = lambda c: F.count_if(c).alias(c)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    faults = numbered.groupBy("conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    audit = F.expr("array_join(transform(sort_array(collect_list(struct(block, edits))), x -> x.edits), '')")
    repairs = edits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))

    made = edits.select("conv_id", "block", F.inline("result")).select(
        "conv_id", (F.col("block") * 4 * BLOCK + F.col("slot")).alias("place"), (F.col("block") * BLOCK + F.col("turn")).alias("source"), F.col("role").alias("new_role"))
    kept = (made.where("source IS NOT NULL").join(numbered.select("conv_id", F.col("place").alias("source"), "digest"), ["conv_id", "source"])
            .select("conv_id", "digest", "place", "new_role"))
    # Turns that stay are no duplicates, so role and text name them.
    texts = whole.groupBy("conv_id", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = (kept.join(texts, ["conv_id", "digest"]).select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
                .union(made.where("source IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))))
    return faults.join(repairs, "conv_id"), repaired


def repair_table(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: the faults found in its ``turns``, the repair and a digest of the result.

    ``repaired_sha256`` covers the repaired turns as ``role:text`` lines.  A
    conversation without turns has zeros and an empty audit.
    """
    report, repaired = repair_conversations(turns)
    digests = joined_digests(repaired, "conv_id", ["place"], F.concat("role", F.lit(":"), "text"), "\n")
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return ids.join(report, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(EMPTY_DIGEST)).alias("repaired_sha256"))
