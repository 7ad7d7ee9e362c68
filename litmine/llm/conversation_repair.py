"""Cheapest repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation is empty, or an optional system turn and then pairs of a user turn and an
assistant turn.  Every turn is kept (K, free), given the role that is due (R, 1) or deleted (D, 2;
the only choice for blank and repeated turns); an empty turn of the role that is due may be inserted
(I, 5).  A turn that ends in the middle of a sentence costs 5 more unless it is deleted.

The cheapest edits come from a backward pass over each conversation that gives, before every turn,
the cost of the best ending for each state of the conversation.  These costs are kept only at
checkpoints, one for about the square root of the longest conversation's turns.  Between two
checkpoints they are computed again while a forward pass reads off the edits.  The stretches
between checkpoints are spread over tasks: each first gives the cost of crossing it, the
checkpoints follow from those, and then every stretch is walked by itself.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litmine.llm.common import map_batches, written
from litmine.llm.turns import numbered_turns

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# States of a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _OPENED, _ASKED, _ANSWERED = range(4)
_DUE = (_ASKED, _ASKED, _ANSWERED, _ASKED)
_KEPT = {(_START, "s"): _OPENED, (_START, "u"): _ASKED, (_OPENED, "u"): _ASKED, (_ASKED, "a"): _ANSWERED,
         (_ANSWERED, "u"): _ASKED}
_NO_WAY = math.inf
_COSTS, _SCRIPTS = T.ArrayType(T.DoubleType()), T.ArrayType(T.StringType())


def _with_insertions(costs: list[float]) -> list[float]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_DUE[s]]) for s, c in enumerate(costs)]
    return costs


_END = tuple(_with_insertions([0, _NO_WAY, _NO_WAY, 0]))
_LAST_INSERTIONS = ("", "ua", "a", "")


@lru_cache(maxsize=100_000)
def _step(turn: str, after: tuple[float, ...]) -> tuple[tuple[float, ...], float, tuple[tuple[str, int], ...]]:
    """Costs before ``turn`` given those after it: as differences from the least, the least, and the edits per state.

    Edits are written K, D, U or A (new role), u or a (insertions before the turn) and come with the state they lead to.
    """
    extra = CUT_OFF * turn.isupper()

    def choices(state: int) -> list[tuple[str, float, str, int]]:
        """Of edits that cost the same, the first in ASCII order is wanted: D, I, K, R."""
        found = [("D", DELETE + after[state], "D", state)]
        if turn != "x":
            kept = _KEPT.get((state, turn.lower()))
            if kept is not None:
                found.append(("K", KEEP + extra + after[kept], "K", kept))
            found.append(("R", REROLE + extra + after[_DUE[state]], "A" if state == _ASKED else "U", _DUE[state]))
        return found

    before = _with_insertions([min(c[1] for c in choices(s)) for s in range(4)])
    ways = []
    for state in range(4):
        script = ""
        while True:
            inserted = ("I", INSERT + before[_DUE[state]], "a" if state == _ASKED else "u", _DUE[state])
            edit, _, letter, state = min(c for c in [*choices(state), inserted] if c[1] <= before[state])
            script += letter
            if edit != "I":
                break
        ways.append((script, state))
    least = min(before)
    return tuple(c - least for c in before), least, tuple(ways)


def crossing_costs(turns: str) -> list[float]:
    """Least cost from each state before the turns to each state after them, row by row."""
    columns = []
    for end in range(4):
        costs, total = tuple(0 if s == end else _NO_WAY for s in range(4)), 0
        for turn in reversed(turns):
            costs, least, _ = _step(turn, costs)
            total += least
        columns.append([c + total for c in costs])
    return [columns[end][start] for start in range(4) for end in range(4)]


def checkpoint_costs(stretches: list[list[float]]) -> list[tuple[float, ...]]:
    """Costs at the start of the conversation and after each of its stretches, from their crossing costs."""
    found = [_END]
    for costs in reversed(stretches):
        after = found[-1]
        found.append(tuple(min(costs[4 * s + e] + after[e] for e in range(4)) for s in range(4)))
    return found[::-1]


@lru_cache(maxsize=10_000)
def stretch_edits(turns: str, after: tuple[float, ...], last: bool) -> tuple[list[str], str]:
    """For each state before the turns: the cheapest edits, and the state they lead to."""
    least = min(after)
    costs, ways = tuple(c - least for c in after), []
    for turn in reversed(turns):
        costs, _, found = _step(turn, costs)
        ways.append(found)
    scripts, ends = [], ""
    for state in range(4):
        script = []
        for found in reversed(ways):
            letters, state = found[state]
            script.append(letters)
        scripts.append("".join(script) + _LAST_INSERTIONS[state] * last)
        ends += str(state)
    return scripts, ends


def start_states(ends: list[str]) -> list[int]:
    """The state before each stretch of a conversation, from the states that the stretches lead to."""
    found = [_START]
    for to in ends[:-1]:
        found.append(int(to[found[-1]]))
    return found


def turn_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (numbered) plus ``fault``: ``blank``, ``duplicate`` of an earlier turn, ``truncated`` or null."""
    same = [F.xxhash64(F.lit(k), "role", "text").alias(f"same_{k}") for k in (0, 1)]
    first = (turns.select("conv_id", "position", *same).groupBy("conv_id", "same_0", "same_1")
             .agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first")))
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return turns.join(first, ["conv_id", "position"], "left").withColumn("fault", fault).drop("first")


def repaired_conversations(turns: DataFrame, shortest_stretch: int = 256) -> tuple[DataFrame, DataFrame]:
    """Edits and costs that mend ``turns(conv_id, turn, role, text)``.

    Returns two tables.  The first has every turn with its ``position``, ``fault`` (see ``turn_faults``) and
    ``edits``: K (kept), D (deleted), U or A (now the user's or the assistant's), after u or a for each empty
    turn of theirs inserted before it; the last turn may be followed by such letters too.  The second has
    ``conv_id`` and ``cost``.  Of equally cheap edits, those first in ASCII order (D, I, K, R) are taken.

    Null roles and texts count as empty.  Turns of one number are ordered by role and text, and equal turns are
    duplicates.  Conversations without turns are in neither table.  Other columns of ``turns`` are left out.
    """
    turns = turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    turns = written(turn_faults(numbered_turns(turns)), "repair")
    longest = turns.agg(F.max("n_turns")).first()[0] or 0
    length = max(shortest_stretch, math.isqrt(longest) + 1)
    stretch = F.floor((F.col("position") - 1) / length)

    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    stretches = (turns.groupBy("conv_id", stretch.alias("stretch"))
                 .agg(F.array_sort(F.collect_list(F.struct("position", letter.alias("letter")))).alias("t"),
                      F.max(F.col("position") == F.col("n_turns")).alias("last"))
                 .select("conv_id", "stretch", "last", F.array_join("t.letter", "").alias("letters")))
    stretches = written(map_batches(
        stretches, lambda b: [[crossing_costs(t) for t in b.column("letters").to_pylist()]],
        [T.StructField("crossing", _COSTS)], ["conv_id", "stretch", "last", "letters"]), "repair")

    points = map_batches(
        _by_conversation(stretches, "crossing"), lambda b: [[checkpoint_costs(s) for s in b.column("crossing").to_pylist()]],
        [T.StructField("points", T.ArrayType(_COSTS))], ["conv_id"])
    points = written(points, "repair")
    after = points.select("conv_id", F.posexplode(F.slice("points", F.lit(2), F.size("points"))).alias("stretch", "after"))

    def edits(batch: pa.RecordBatch) -> list:
        found = [stretch_edits(t, tuple(a), e) for t, a, e in
                 zip(*(batch.column(c).to_pylist() for c in ("letters", "after", "last")), strict=True)]
        return [[f[0] for f in found], [f[1] for f in found]]

    walked = written(map_batches(
        stretches.drop("crossing").join(after, ["conv_id", "stretch"]), edits,
        [T.StructField("scripts", _SCRIPTS), T.StructField("ends", T.StringType())], ["conv_id", "stretch"]), "repair")
    starts = map_batches(_by_conversation(walked, "ends"), lambda b: [[start_states(e) for e in b.column("ends").to_pylist()]],
                         [T.StructField("states", T.ArrayType(T.IntegerType()))], ["conv_id"])
    starts = starts.select("conv_id", F.posexplode("states").alias("stretch", "state"))
    chosen = (walked.join(starts, ["conv_id", "stretch"])
              .select("conv_id", "stretch", F.get("scripts", F.col("state")).alias("script")))
    by_turn = chosen.select("conv_id", "stretch", F.posexplode(
        F.regexp_extract_all("script", F.lit(r"[ua]*[DKUA](?:[ua]+$)?"), 0)).alias("at", "edits"))
    by_turn = by_turn.select("conv_id", (F.col("stretch") * length + F.col("at") + 1).alias("position"), "edits")
    return (turns.join(by_turn, ["conv_id", "position"]),
            points.select("conv_id", F.element_at(F.element_at("points", 1), 1).cast("long").alias("cost")))


def _by_conversation(stretches: DataFrame, column: str) -> DataFrame:
    """``column`` of all stretches of a conversation, in order; as many as its checkpoints."""
    listed = F.array_sort(F.collect_list(F.struct("stretch", column)))
    return stretches.groupBy("conv_id").agg(listed.alias("s")).select("conv_id", F.col("s")[column].alias(column))


def repaired_turns(edits: Column, role: Column, text: Column) -> Column:
    """``array<struct<role, text>>``: what stands in a turn's place after its ``edits``."""
    made = F.transform(F.split(edits, ""), lambda e: F.when(e != "D", F.struct(
        F.when(e == "K", role).when(F.upper(e) == "U", "user").otherwise("assistant").alias("role"),
        F.when(e.isin("u", "a"), "").otherwise(text).alias("text"))))
    return F.filter(made, lambda t: t.isNotNull())
