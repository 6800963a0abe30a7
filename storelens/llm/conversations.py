"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is an optional system turn and then user and assistant in
turn. Of all edits that make one sound, the cheapest is chosen by dynamic
programming over the turns; the state is what the kept turns end with. Each
state's edits so far are a node that points to the edits before it, so states
share their history. Of equally cheap edits the first in ASCII order wins, which
their first difference decides: it is searched for along ancestors at distances
1, 2, 4 and so on, comparing hashes of everything up to there.

Conversations are cut into pieces of limited size. A piece is solved for each
state that it may begin in, by itself; only these few results meet in one place,
where the way through the pieces is chosen like the way through turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from storelens.llm.texts import bounded, slices
from storelens.session import cut_lineage

#: What the turns so far end with: nothing, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
#: Turns, and characters, that a piece of a conversation has at most.
PIECE, PIECE_TEXT = 1000, 2_000_000
#: ASCII white space, as a regular expression's class.
BLANKS = r"\x20\x09-\x0D"


class Edits:
    """Lists of edits that share what they have in common at the front.

    A list is a number. Its last item is a string of which no other item for the
    same turn is the beginning, so lists for equally many turns compare item by item.
    """

    def __init__(self) -> None:
        self.items, self.hashes, self.ancestors = [""], [0], [()]

    def add(self, before: int, item: str) -> int:
        """The list ``before`` with one more item."""
        ancestors, node = [before], before
        while len(self.ancestors[node]) >= len(ancestors):
            node = self.ancestors[node][len(ancestors) - 1]
            ancestors.append(node)
        self.items.append(item)
        self.hashes.append((self.hashes[before] * 0x9E3779B97F4A7C15 + hash(item)) % (2**61 - 1))
        self.ancestors.append(tuple(ancestors))
        return len(self.items) - 1

    def precedes(self, one: int, other: int) -> bool:
        """Whether ``one`` comes before ``other``, a list of equal length, in ASCII order."""
        a, b = one, other
        for k in reversed(range(len(self.ancestors[a]))):
            if k < len(self.ancestors[a]) and self.hashes[self.ancestors[a][k]] != self.hashes[self.ancestors[b][k]]:
                a, b = self.ancestors[a][k], self.ancestors[b][k]
        if self.items[a] == self.items[b] or self.ancestors[a][0] != self.ancestors[b][0]:
            return self.all(one) < self.all(other)  # equal hashes of different lists
        return self.items[a] < self.items[b]

    def all(self, node: int) -> list[str]:
        """The items of a list."""
        items = []
        while node:
            items.append(self.items[node])
            node = self.ancestors[node][0]
        return items[::-1]


def _choices(turn: str) -> list[tuple[int, int, int, str]]:
    """State before, state after, cost and edits for a turn, given as role initial and fault."""
    role, fault = turn
    choices = [(state, state, DELETE, "D") for state in range(4)]
    if fault in "bd":
        return choices
    more = CUT_OFF if fault == "t" else 0
    if role == "s":
        choices.append((NOTHING, SYSTEM, more, "K"))
    for state in range(4):
        after = ASSISTANT if state == USER else USER
        for inserted in ("", "I"):
            cost = more + INSERT * len(inserted)
            if role == "ua"[after == ASSISTANT]:
                choices.append((state, after, cost, inserted + "K"))
            choices.append((state, after, cost + REROLE, inserted + "R"))
            after = USER + ASSISTANT - after
    return choices


CHOICES = {role + fault: _choices(role + fault) for role in "sua?" for fault in "bdt-"}


def _cheapest(start: int, steps: list[list[tuple[int, int, int, str]]]) -> dict[int, tuple[int, list[str]]]:
    """For each state that can be reached from ``start``: the least cost and the first of the cheapest edits."""
    edits, best = Edits(), {start: (0, 0)}
    for choices in steps:
        new: dict[int, tuple[int, int]] = {}
        for before, after, cost, item in choices:
            if before in best:
                total, held = best[before][0] + cost, new.get(after)
                if held is None or total < held[0]:
                    new[after] = (total, edits.add(best[before][1], item))
                elif total == held[0] and edits.precedes(node := edits.add(best[before][1], item), held[1]):
                    new[after] = (total, node)
        best = new
    return {state: (cost, edits.all(node)) for state, (cost, node) in best.items()}


@lru_cache(2048)
def piece_edits(turns: str) -> list[tuple[int, int, int, str]]:
    """State before, state after, cost and edits for a piece, whose turns have two letters each."""
    steps = [CHOICES[turns[k : k + 2]] for k in range(0, len(turns), 2)]
    return [(start, end, cost, "".join(items)) for start in range(4) for end, (cost, items) in _cheapest(start, steps).items()]


#: Turns that are missing at the end.
ENDINGS = [(NOTHING, NOTHING, 0, ""), (SYSTEM, NOTHING, 2 * INSERT, "II"), (USER, NOTHING, INSERT, "I"), (ASSISTANT, NOTHING, 0, "")]


def best_way(pieces: list[list[tuple[int, int, int, str]]]) -> list[tuple[int, str]]:
    """State before each piece of a conversation and its edits; the last has those after it too."""
    *chosen, ending = _cheapest(NOTHING, [*pieces, ENDINGS])[NOTHING][1]
    found, state = [], NOTHING
    for ways, edits in zip(pieces, chosen):
        found.append((state, edits))
        state = next(after for before, after, _, own in ways if before == state and own == edits)
    return [*found[:-1], (found[-1][0], found[-1][1] + ending)]


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, copy and fault of every turn."""
    counted = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    counted = counted.withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    # Only what is said at several turns has a row here.
    again = counted.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns")).where("turns > 1").drop("turns")
    rows = counted.join(bounded(again), ["conv_id", "said"], "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    last = F.right(F.regexp_replace("text", f"[{BLANKS}]+$", ""), F.lit(1))
    fault = (F.when(last == "", "blank").when((F.col("copy") > 1) | (F.col("first") < F.struct("turn")), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return rows.select("conv_id", "turn", "role", "text", "copy", fault.alias("fault"))


def _pieces(turns: DataFrame) -> DataFrame:
    """Pieces of conversations, in order of ``place``, with their turns and ``ways``: the cheapest edits between two states."""
    kinds = {name: turns.schema[name].dataType for name in ("conv_id", "turn")}
    turn = pa.struct([("turn", to_arrow_type(kinds["turn"])), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
    way = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int32()), ("edits", pa.string())])
    schema = pa.schema([("conv_id", to_arrow_type(kinds["conv_id"])), ("place", pa.int64()), ("ways", pa.list_(way)), ("turns", pa.list_(turn))])

    def split(rows: Iterator[dict]) -> Iterator[tuple[object, list[dict]]]:
        for conv, group in groupby(rows, key=lambda row: row.pop("conv_id")):
            held: list[dict] = []
            length = 0
            for row in group:
                if len(held) == PIECE or length > PIECE_TEXT:
                    yield conv, held
                    held, length = [], 0
                held.append(row)
                length += len(row["text"])
            yield conv, held

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        out: list[dict] = []
        size = 0
        for place, (conv, held) in enumerate(split(rows), TaskContext.get().partitionId() << 32):
            known = "".join(("?" if row["role"][:1] not in INITIALS else row["role"][0]) + (row["fault"] or "-")[0] for row in held)
            ways = [dict(zip(("before", "after", "cost", "edits"), found)) for found in piece_edits(known)]
            out.append({"conv_id": conv, "place": place, "ways": ways, "turns": held})
            size += sum(len(row["text"]) for row in held)
            if size > PIECE_TEXT:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    # Ranges of turns, so that no conversation has to fit one task.
    order = ["conv_id", "turn", "role", "text", "copy"]
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    return dealt.mapInArrow(
        cut, f"conv_id {kinds['conv_id'].simpleString()}, place long, ways array<struct<before: int, after: int, cost: int, edits: string>>, "
        f"turns array<struct<turn: {kinds['turn'].simpleString()}, role: string, text: string, fault: string>>")


def _chosen(pieces: DataFrame) -> DataFrame:
    """place, state before it, edits and the role before it, for each piece."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        out: list[tuple] = []
        for _, group in groupby(rows, key=lambda row: row["conv_id"]):
            own = list(group)
            ways = [[(w["before"], w["after"], w["cost"], w["edits"]) for w in row["ways"]] for row in own]
            roles = [None, *(row["role"] for row in own)]
            out += [(row["place"], state, edits, role) for row, (state, edits), role in zip(own, best_way(ways), roles)]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names, kinds = ["place", "state", "edits", "role"], [pa.int64(), pa.int32(), pa.string(), pa.string()]
    rows = pieces.select("conv_id", "place", "ways", F.element_at("turns", -1).role.alias("role"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(choose, "place long, state int, edits string, role string")


def piece_steps(turns: list[dict], state: int, edits: str, role: str | None) -> Iterator[dict]:
    """The edits of a piece one by one, with the turns that they keep, change, delete or insert."""
    rest = iter(turns)
    for edit in edits:
        row = {"turn": None, "role": None, "text": "", "fault": None} if edit == "I" else next(rest)
        misplaced = edit != "I" and role is not None and role[:1] + row["role"][:1] not in ("su", "ua", "au")
        cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + CUT_OFF * (edit != "D" and row["fault"] == "truncated")
        role = role if edit == "I" else row["role"]
        if edit == "K":
            state = INITIALS[role[0]]
        elif edit != "D":
            state = ASSISTANT if state == USER else USER
            row = row | {"role": "assistant" if state == ASSISTANT else "user"}
        yield row | {"edit": edit, "misplaced": misplaced, "cost": cost}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. The turns of a conversation are taken by ``turn`` (NULL first), then
    role and text. A sound conversation is empty, or user and assistant in turn,
    ending with the assistant, after at most one system turn; the first letter of a
    role decides. A turn can have one fault: ``blank`` (nothing but ASCII white
    space), ``duplicate`` (role and text were there before) or ``truncated`` (it
    doesn't end with ``.``, ``!`` or ``?``).

    Keeping a turn (K) costs nothing, changing its role (R) 3, deleting it (D) 4 and
    inserting an empty one (I) 3. Blank and duplicate turns must go; truncated ones
    that stay cost 3 more. Of equally cheap edits, those whose letters come first in
    ASCII order are taken.

    Returns one row per edit: conv_id, ``place`` and ``step`` (the order), ``edit``,
    ``turn`` (NULL if inserted), ``role`` and ``text`` (repaired; as they were if
    deleted), ``fault``, ``misplaced`` (its role can't follow the one before it, as
    given) and ``cost``. NULL roles and texts count as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *text)
    pieces = cut_lineage(_pieces(_faulty_turns(rows)))
    kinds = {name: rows.schema[name].dataType for name in ("conv_id", "turn")}
    schema = pa.schema([
        ("conv_id", to_arrow_type(kinds["conv_id"])), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("turn", to_arrow_type(kinds["turn"])),
        ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("misplaced", pa.bool_()), ("cost", pa.int32())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            out = []
            for row in batch.to_pylist():
                steps = piece_steps(row["turns"], row["state"], row["edits"], row["role"])
                out += [step | {"conv_id": row["conv_id"], "place": row["place"], "step": k} for k, step in enumerate(steps)]
            yield pa.RecordBatch.from_pylist(out, schema)

    return pieces.drop("ways").join(_chosen(pieces), "place").mapInArrow(
        write, f"conv_id {kinds['conv_id'].simpleString()}, place long, step int, edit string, turn {kinds['turn'].simpleString()}, "
        "role string, text string, fault string, misplaced boolean, cost int")
