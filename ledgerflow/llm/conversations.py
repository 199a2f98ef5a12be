"""Repair of conversations whose turns were damaged: the cheapest edits, found on a shared grammar.

A conversation is right if its roles read ``system`` once or not at all, then ``user`` and
``assistant`` in turn, ending with ``assistant``; an empty one is right too.  Each turn has a
letter that stands for its role and its fault.  Repeated pairs of letters become grammar symbols
(Re-Pair), so that conversations share the symbols of what they have in common.  For each symbol,
a min-plus matrix holds the cheapest edits that lead from one state of the role order to another.
The edits of a conversation are the product of the matrices of its symbols.

Edits, in the order in which they win ties: D(elete) 3, I(nsert) an empty turn 2, K(eep) 0,
R(ename the role) 2.  Blank and repeated turns have to go; a truncated turn that stays costs 1 more.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.llm.tables import stored

#: White space inside texts: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = " \t\n\x0b\x0c\r"
#: A turn's letter is ``A`` plus 4 for each role before its own and 1 for each fault before its own.
_ROLES, _FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
#: Grammar symbols are private characters from here on.
_FIRST_SYMBOL = 0xE000
#: States of the role order: start, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that may be put in at each state, as the state that it leads to.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "?": {}}
#: Empty turns that complete a conversation which stops in a state.
_TAILS = {_START: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}


def letter(role: Column, text: Column) -> Column:
    """Letter of a turn by its role's first character and its own fault, repeats left aside."""
    place = F.coalesce(F.nullif(F.instr(F.lit(_ROLES[:3]), F.left(role, F.lit(1))), F.lit(0)), F.lit(4)) - 1
    place = F.when(role == "", 3).otherwise(place)
    bare = F.rtrim(text, F.lit(_SPACE))
    fault = F.when(bare == "", 2).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    return F.char(F.lit(ord("A")) + 4 * place + fault)


def _transitions(symbol: str) -> list[dict]:
    """Cheapest edits of one turn between any two states: ``[from][to] = (cost, rank, edits)``.

    Inserted turns belong to the turn that follows them.  All edits of one turn then end with its
    own, so none is the beginning of another, and the order of two edit sequences never changes
    by what comes after them.  ``rank`` is the order among the entries of one row.
    """
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    rows = []
    for start in range(4):
        best, state = {}, start
        for inserted in range(3):
            found = [(state, 3, "D")]
            if _FAULTS[fault] in ("none", "truncated"):
                found.append((_NEXT[state], 2 + fault, "R"))
                if state in _KEEPS[_ROLES[role]]:
                    found.append((_KEEPS[_ROLES[role]][state], fault, "K"))
            for end, cost, edit in found:
                option = (cost + 2 * inserted, "I" * inserted + edit)
                best[end] = min(best.get(end, option), option)
            state = _NEXT[state]
        order = sorted(edits for _, edits in best.values())
        rows.append({end: (cost, order.index(edits), edits) for end, (cost, edits) in best.items()})
    return rows


def _then(row: dict, matrix: list[dict]) -> dict:
    """Cheapest ways through ``matrix`` after those in ``row``; edits join as ropes."""
    best = {}
    for middle, (cost, rank, edits) in row.items():
        for end, (more, next_rank, next_edits) in matrix[middle].items():
            option = (cost + more, rank, next_rank)
            if end not in best or option < best[end][0]:
                best[end] = (option, (edits, next_edits))
    order = sorted(option[1:] for option, _ in best.values())
    return {end: (option[0], order.index(option[1:]), rope) for end, (option, rope) in best.items()}


def _letters(rope) -> str:
    """The text of a rope of nested pairs."""
    out, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(out)


class RoleGrammar:
    """Rules that stand for pairs of symbols, with the matrix of each symbol."""

    def __init__(self, pairs: list[str]):
        self.rules = [(pair, chr(_FIRST_SYMBOL + i)) for i, pair in enumerate(pairs)]
        self.matrices = {chr(ord("A") + i): _transitions(chr(ord("A") + i)) for i in range(16)}
        for (left, right), symbol in self.rules:
            self.matrices[symbol] = [_then(row, self.matrices[right]) for row in self.matrices[left]]

    def edits(self, letters: str) -> str:
        """The cheapest edits of a whole conversation; of equally cheap ones the first in ASCII order."""
        for pair, symbol in self.rules:
            letters = letters.replace(pair, symbol)
        ways = {_START: (0, 0, "")}
        for symbol in letters:
            ways = _then(ways, self.matrices[symbol])
        end = min(ways, key=lambda state: (ways[state][0] + 2 * len(_TAILS[state]), ways[state][1]))
        return _letters(ways[end][2]) + _TAILS[end]


def learn_grammar(letters: DataFrame, rounds: int = 6, rules_per_round: int = 48) -> RoleGrammar:
    """Re-Pair over all rows of ``letters``: each round replaces the most frequent pairs of symbols.

    Ends when no pair occurs twice, or after ``rounds``.  The rules decide how much work
    conversations share, never what their edits are.
    """
    left = stored(letters.groupBy("letters").agg(F.count("*").alias("times")), "letters")
    pairs: list[str] = []
    for _ in range(rounds):
        found = (left.select("times", F.explode(F.regexp_extract_all("letters", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
                 .groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1")
                 .orderBy(F.desc("times"), "pair").limit(rules_per_round).collect())
        if not found:
            break
        shorter = F.col("letters")
        for row in found:
            shorter = F.replace(shorter, F.lit(row.pair), F.lit(chr(_FIRST_SYMBOL + len(pairs))))
            pairs.append(row.pair)
        left = stored(left.select("times", shorter.alias("letters")), "letters")
    return RoleGrammar(pairs)


_NUMBERS = "first_turn long, last_turn long, turns long"
_TURNS = "letters string, roles array<string>, texts array<string>"


def _sized(rows: Iterator[dict], schema: pa.Schema, max_rows: int = 256) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, max_rows)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 1024) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _repeated(code: str) -> str:
    """The letter of a turn with the same role that repeats an earlier one; a blank turn stays blank."""
    role, fault = divmod(ord(code) - ord("A"), 4)
    return code if _FAULTS[fault] == "blank" else chr(ord("A") + 4 * role + _FAULTS.index("duplicate"))


def _blocks(rows: Iterator[dict], part: int, max_rows: int, max_chars: int) -> Iterator[dict]:
    """Cut sorted turns into blocks of one conversation each, marking repeated turns.

    ``whole`` is true if no other part of the table can hold turns of the same conversation.
    """
    numbers = count(part << 32)

    def block(conv, held, whole):
        known = [t["turn"] for t in held if t["turn"] is not None]
        return {"conv_id": conv, "block": next(numbers), "whole": whole, "letters": "".join(t["letter"] for t in held),
                "roles": [t["role"] for t in held], "texts": [t["text"] for t in held],
                "first_turn": min(known, default=None), "last_turn": max(known, default=None), "turns": len(set(known))}

    last = None  # held back, as it may be the last of this part
    first = True
    for conv, turns in groupby(rows, key=lambda t: t["conv_id"]):
        seen, held, size, whole = set(), [], 0, not first
        for t in turns:
            if held and (len(held) >= max_rows or size + len(t["text"]) > max_chars):
                if last:
                    yield last
                whole = False
                last, held, size = block(conv, held, whole), [], 0
            key = hashlib.blake2b(f"{t['role']}\0{t['text']}".encode(), digest_size=16).digest()
            if key in seen:
                t["letter"] = _repeated(t["letter"])
            seen.add(key)
            held.append(t)
            size += len(t["text"])
        if last:
            yield last
        last, first = block(conv, held, whole), False
    if last:
        yield last | {"whole": False}


def _mark_repeats(blocks: DataFrame) -> DataFrame:
    """Mark turns that already stand in an earlier block of their conversation."""
    turn = F.transform(F.arrays_zip("roles", "texts"), lambda x, i: F.struct(
        i.alias("at"), F.sha2(F.concat(x["roles"], F.lit("\0"), x["texts"]), 256).alias("digest")))
    turns = blocks.select("conv_id", "block", F.explode(turn).alias("t")).select("conv_id", "block", "t.*")
    first = turns.groupBy("conv_id", "digest").agg(F.min("block").alias("first")).withColumnsRenamed(
        {"conv_id": "_conv", "digest": "_digest"})
    again = (turns.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")))
             .where("block > first").groupBy("block").agg(F.collect_set("at").alias("again")))

    def marked(letters, again):
        places = set(again or ())
        return "".join(_repeated(c) if i in places else c for i, c in enumerate(letters))

    return blocks.join(again, "block", "left").withColumn("letters", F.udf(marked)("letters", "again")).drop("again")


def _follow(edits: str, letters: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Each edit with the number of its old turn and the state of the role order after it."""
    at = 0
    for edit in edits:
        if edit in "IR":
            state = _NEXT[state]
        elif edit == "K":
            state = _KEEPS[_ROLES[(ord(letters[at]) - ord("A")) // 4]][state]
        yield edit, at, state
        at += edit != "I"


def _edits_by_block(grammar: RoleGrammar, parts: list) -> list[tuple[int, str, int]]:
    """Edits of a conversation in several blocks: (block, its edits, the state before them)."""
    letters = "".join(p["letters"] for p in parts)
    ends = list(accumulate(len(p["letters"]) for p in parts))
    out, edits, before, state = [], [], _START, _START
    for edit, at, state in _follow(grammar.edits(letters), letters, _START):
        edits.append(edit)
        if edit != "I" and at + 1 == ends[len(out)] and len(out) + 1 < len(parts):
            out.append((parts[len(out)]["block"], "".join(edits), before))
            edits, before = [], state
    return [*out, (parts[-1]["block"], "".join(edits), before)]


def _repaired(row: dict) -> dict:
    """A block with its turns edited, and the cost of that."""
    roles, texts, cost = [], [], 0
    for edit, at, state in _follow(row["edits"], row["letters"], row.pop("state")):
        cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit]
        if edit in "KR":
            cost += _FAULTS[(ord(row["letters"][at]) - ord("A")) % 4] == "truncated"
        if edit != "D":
            roles.append(row["roles"][at] if edit == "K" else "user" if state == _USER else "assistant")
            texts.append("" if edit == "I" else row["texts"][at])
    return row | {"roles": roles, "texts": texts, "cost": cost}


def repair_conversations(turns: DataFrame, max_rows: int = 1_000, max_chars: int = 1 << 20) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text), in the order of ``turn``.

    Null turns come first; turns of equal number are taken by role and text.  A null role or text
    counts as one space, a null conv_id as a conversation of its own, and other columns are ignored.

    Returns the repaired conversations in blocks of at most ``max_rows`` old turns and about
    ``max_chars`` characters: conv_id, ``block`` (their order), ``whole`` (true where the row surely
    holds all of its conversation), ``letters`` and ``edits`` of the old turns, ``cost``, the ``roles``
    and ``texts`` of the repaired ones, and the old numbers (``first_turn``, ``last_turn`` and
    ``turns``, how many different ones).
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"letter": letter(F.col("role"), F.col("text")), "_start": F.left("text", F.lit(64)),
                             "_hash": F.xxhash64("text"), "_copy": F.monotonically_increasing_id()})
    # A range of this order may begin inside a conversation, so a long one is shared out among tasks.
    order = ["conv_id", "turn", "role", "_start", "_hash", "_copy"]
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block long"
    block_schema = f"{conv}, whole boolean, {_TURNS}, {_NUMBERS}"
    repaired_schema = f"{conv}, {_TURNS}, {_NUMBERS}, edits string, cost long"
    block_arrow, repaired_arrow = (to_arrow_schema(StructType.fromDDL(s)) for s in (block_schema, repaired_schema))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sized(_blocks(_rows(batches), TaskContext.get().partitionId(), max_rows, max_chars), block_arrow)

    blocks = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "turn", "role", "text", "letter").mapInArrow(cut, block_schema), "conversation-blocks")
    grammar = learn_grammar(blocks.select("letters"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = lru_cache(1 << 16)(grammar.edits)
        rows = (row if row["edits"] is not None else row | {"edits": solve(row["letters"]), "state": _START}
                for row in _rows(batches, 64))
        return _sized(map(_repaired, rows), repaired_arrow)

    split = stored(_mark_repeats(blocks.where("NOT whole")), "split-conversations")
    by_block = F.udf(lambda parts: _edits_by_block(grammar, parts), "array<struct<block: long, edits: string, state: int>>")
    edits = (split.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "letters"))).alias("parts"))
             .select(F.explode(by_block("parts")).alias("p")).select("p.*"))
    whole = blocks.where("whole").withColumns({"edits": F.lit(None).cast("string"), "state": F.lit(None).cast("int")})
    return (whole.drop("whole").mapInArrow(repair, repaired_schema).withColumn("whole", F.lit(True)).unionByName(
        split.join(edits, "block").select(*whole.columns).drop("whole").mapInArrow(repair, repaired_schema)
        .withColumn("whole", F.lit(False))))


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _report(blocks: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation; its texts pass through the digest block by block."""
    for conv, parts in groupby(blocks, key=lambda b: b["conv_id"]):
        digest, first = hashlib.sha256(), True
        letters, audit, cost, turns, low, high = [], [], 0, 0, None, None
        for b in parts:
            letters.append(b["letters"])
            audit.append(b["edits"])
            cost += b["cost"]
            if b["turns"]:
                turns += b["turns"] - (b["first_turn"] == high)
                low, high = b["first_turn"] if low is None else low, b["last_turn"]
            for role, text in zip(b["roles"], b["texts"]):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        places = [divmod(ord(c) - ord("A"), 4) for c in "".join(letters)]
        faults, roles = Counter(_FAULTS[f] for _, f in places), "".join(_ROLES[r] for r, _ in places)
        yield {"conv_id": conv, "gaps": high - low + 1 - turns if turns else 0,
               **{fault: faults[fault] for fault in _FAULTS[1:]},
               "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
               "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def conversation_report(repaired: DataFrame) -> DataFrame:
    """Faults, edits and a digest of each conversation that :func:`repair_conversations` returned.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that may not follow each
    other, and the digest covers the repaired turns as lines of ``role:text``.  A digest has to read
    a conversation in order: one task does that, a block at a time.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {_REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    split = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return repaired.where("whole").unionByName(split).mapInArrow(lambda b: _sized(_report(_rows(b, 64)), arrow), schema)
