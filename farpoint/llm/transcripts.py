"""Parsing plain chat transcripts into turns with roles, and writing them in one canonical form.

A hidden Markov model reads a transcript line by line. Its states are the speaker's role
and whether the line begins a turn; it sees the speaker mark at the line's start, such as
``Q:`` or ``[Bot]:``, whether a blank line came before, a question mark at the end and the
line's length. The likeliest states, found by the Viterbi algorithm, give each line its
role, also where marks are missing or unknown.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import ship_package

ROLES = ("system", "user", "assistant")

#: A speaker mark: a short name, in brackets or not, and a colon or angle bracket. Links have none.
_MARK = re.compile(r"\s*[\[(<*#]*\s*([^\W\d_]{1,16})\s*[\])>*]*\s*(?:>|:(?!//))\s*")

#: Marks known to a model at most; rarer ones count as unknown.
MARKS = 1000

_FEATURES = ("mark", "gap", "question", "length")


def transcript_lines(text: str) -> list[tuple[str, str, tuple[str, str, str, str]]]:
    """The non-blank lines of a transcript, each as it is and without what may be its mark, and what the model sees of it."""
    found, gap = [], True
    for line in text.split("\n"):
        if line.strip():
            mark = _MARK.match(line)
            rest = line[mark.end() :] if mark else line
            found.append((line, rest, (mark[1].lower() if mark else "", str(gap), str(rest.rstrip().endswith("?")), str(min(len(rest).bit_length(), 12)))))
        gap = not line.strip()
    return found


@dataclass
class TurnModel:
    """Log probabilities: ``first`` and ``moves`` of the states (role, turn begins or goes on), and what each shows.

    ``speakers`` are the marks that name a speaker; other words before a colon, as in links, lists and code, are text.
    """

    first: np.ndarray
    moves: np.ndarray
    shows: list[dict[str, np.ndarray]]
    speakers: frozenset[str]

    def roles(self, seen: list[tuple[str, str, str, str]]) -> list[tuple[str, bool]]:
        """Each line's role, and whether it begins a turn, along the likeliest path."""
        if not seen:
            return []
        emitted = np.array([sum(table.get(x, table["?"]) for table, x in zip(self.shows, line, strict=True)) for line in seen])
        best, back = self.first + emitted[0], []
        for line in emitted[1:]:
            through = best[:, None] + self.moves
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + line
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [(ROLES[state // 2], state % 2 == 0) for state in reversed(path)]


def fit_turn_model(labelled: DataFrame) -> TurnModel:
    """Fits by counting over ``labelled``: ``text`` and ``states``, one ``role`` or, for a turn's later lines, ``+role`` per non-blank line.

    Rows with nulls, unknown roles or another number of states are left out. Counts are
    summed by Spark; the driver gets one row per state and feature value.
    """
    ship_package(labelled.sparkSession)
    number = {r: 2 * i for i, r in enumerate(ROLES)} | {f"+{r}": 2 * i + 1 for i, r in enumerate(ROLES)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, str, int]] = Counter()
        for batch in batches:
            for text, states in zip(batch.column("text").to_pylist(), batch.column("states").to_pylist(), strict=True):
                lines = transcript_lines(text or "")
                path = [number.get(s, -1) for s in states or []]
                if len(path) != len(lines) or -1 in path or not path:
                    continue
                found["first", "", path[0]] += 1
                found.update(("moves", str(a), b) for a, b in zip(path, path[1:], strict=False))
                found.update((name, x, s) for s, (_, _, seen) in zip(path, lines, strict=True) for name, x in zip(_FEATURES, seen, strict=True))
        keys = list(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([k[2] for k in keys], pa.int32()), pa.array([found[k] for k in keys], pa.int64())],
            names=["what", "value", "state", "n"],
        )

    counted = labelled.select("text", "states").mapInArrow(count, "what string, value string, state int, n long").groupBy("what", "value", "state").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "what", "value", "state").limit(MARKS * 2 * len(ROLES)).collect()
    size = 2 * len(ROLES)
    first, moves, shows = np.full(size, 0.5), np.full((size, size), 0.1), [{"?": np.full(size, 0.5)} for _ in _FEATURES]
    for r in rows:
        if r["what"] == "first":
            first[r["state"]] += r["n"]
        elif r["what"] == "moves":
            moves[int(r["value"]), r["state"]] += r["n"]
        else:
            shows[_FEATURES.index(r["what"])].setdefault(r["value"], np.full(size, 0.1))[r["state"]] += r["n"]
    # A speaker's mark mostly begins turns of one role; a word that is part of the text is also found elsewhere.
    speakers = frozenset(mark for mark, n in shows[0].items() if mark not in ("", "?") and 2 * n[::2].max() > n.sum())
    for table in shows:
        total = sum(table.values())
        for k in table:
            table[k] = np.log(table[k] / total)
    return TurnModel(np.log(first / first.sum()), np.log(moves / moves.sum(axis=1, keepdims=True)), shows, speakers)


def rendered(turns: list[dict[str, str]]) -> str:
    """Turns in the canonical form: a role line in angle brackets, the text, and an end mark."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def parse_transcripts(docs: DataFrame, model: TurnModel) -> DataFrame:
    """``conv_id``, ``turns`` (``role``, ``text``) and ``rendered`` for each transcript of ``docs`` (``conv_id``, ``text``).

    A null, empty or blank transcript has no turns and renders as an empty text. Blank lines
    are dropped, and so are marks of known speakers where a turn begins. Repeated rows are parsed each for itself; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    given = docs.sparkSession.sparkContext.broadcast(model)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_turns = []
            for text in batch.column("text").to_pylist():
                lines, turns = transcript_lines(text or ""), []
                for (line, rest, seen), (role, begins) in zip(lines, given.value.roles([seen for _, _, seen in lines]), strict=True):
                    if begins and seen[0] in given.value.speakers:
                        line = rest
                    if begins or not turns or turns[-1]["role"] != role:
                        turns.append({"role": role, "text": line})
                    else:
                        turns[-1]["text"] += "\n" + line
                all_turns.append(turns)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(all_turns, pa.list_(turn)), pa.array(map(rendered, all_turns), pa.string())], names=["conv_id", "turns", "rendered"])

    return docs.select(F.col("conv_id").cast("long").alias("conv_id"), "text").mapInArrow(parse, "conv_id long, turns array<struct<role string, text string>>, rendered string")
