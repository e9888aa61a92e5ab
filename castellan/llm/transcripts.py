"""Turning raw chat transcripts into turns with known roles.

Transcripts mark their speakers in many ways, often not in every turn. A hidden
Markov model reads a transcript line by line: its states are the roles, each as the
first line of a turn or a further one, and it sees a line's speaker marker, length and
ending. The most likely path of states gives the turns, which are then written alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that may mark a speaker. Which role each stands for is learned.
MARKERS = ("system", "instructions", "user", "human", "question", "q", "assistant", "bot", "ai", "answer", "a", "model")
MARKER = re.compile(rf"^\s*[#*<\[|>]*\s*({'|'.join(MARKERS)})\s*[\]*|>]*\s*[:>\]]\s*", re.IGNORECASE)
#: Labelled transcripts that the model is fitted on, about; never more than twice as many.
SAMPLE_TRANSCRIPTS = 2000


def features(lines: Sequence[str]) -> np.ndarray:
    """Per line: its marker or none, its length on a log scale, how it ends, what is before it."""
    out = np.zeros((len(lines), 4), np.int64)
    blank = True
    for k, line in enumerate(lines):
        found = MARKER.match(line)
        marker = MARKERS.index(found[1].lower()) + 1 if found else 0
        ending = {"?": 1, ".": 2, ":": 3}.get(line.rstrip()[-1:], 0) if line.strip() else 4
        out[k] = marker, min(len(line).bit_length(), 12), ending, 2 if k == 0 else int(blank)
        blank = not line.strip()
    return out


FEATURE_SIZES = (len(MARKERS) + 1, 13, 5, 3)


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities; state ``2 * role`` begins a turn and ``2 * role + 1`` goes on with it."""

    start: np.ndarray
    step: np.ndarray
    emit: tuple[np.ndarray, ...]

    def decode(self, lines: Sequence[str]) -> np.ndarray:
        """The most likely states, by Viterbi's algorithm."""
        seen = sum(table[:, column] for table, column in zip(self.emit, features(lines).T)).T
        came = np.zeros(seen.shape, np.int8)
        score = self.start + seen[0]
        for k in range(1, len(seen)):
            ways = score[:, None] + self.step
            came[k] = ways.argmax(axis=0)
            score = ways.max(axis=0) + seen[k]
        path = np.empty(len(seen), np.int64)
        path[-1] = score.argmax()
        for k in range(len(seen) - 1, 0, -1):
            path[k - 1] = came[k, path[k]]
        return path


def fit(labelled: DataFrame, sample: int = SAMPLE_TRANSCRIPTS) -> RoleModel:
    """Fit on transcripts with ``text`` and ``states``, the true state of every line.

    A random sample of bounded size is used, repeated texts once; every count starts from a tenth, so what
    the sample lacks stays possible. Transcripts whose states do not match their lines
    are ignored, and without any the model only knows that turns go on or change.
    """
    states = 2 * len(ROLES)
    start, step = np.full(states, 0.1), np.full((states, states), 0.1)
    emit = [np.full((states, size), 0.1) for size in FEATURE_SIZES]
    one_in = labelled.count() // sample + 1
    chosen = labelled.select("text", "states").filter(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0).distinct().limit(2 * sample)
    for row in chosen.collect():
        lines = (row["text"] or "").split("\n")
        if len(lines) != len(row["states"] or ()):
            continue
        path = np.array(row["states"])
        start[path[0]] += 1
        np.add.at(step, (path[:-1], path[1:]), 1)
        for table, column in zip(emit, features(lines).T):
            np.add.at(table, (path, column), 1)
    onward = np.arange(states)
    start[onward % 2 == 1] = 1e-12
    step[:, onward % 2 == 1] *= np.where(onward[:, None] // 2 == onward[None, 1::2] // 2, 1, 1e-12)
    log = [np.log(t / t.sum(axis=-1, keepdims=True)) for t in (start, step, *emit)]
    return RoleModel(log[0], log[1], tuple(log[2:]))


def turns(model: RoleModel, text: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns, without speaker markers and outer white space."""
    found: list[tuple[str, list[str]]] = []
    lines = text.split("\n")
    for line, state in zip(lines, model.decode(lines)):
        if state % 2 == 0 or not found:
            found.append((ROLES[state // 2], [MARKER.sub("", line, count=1)]))
        else:
            found[-1][1].append(line)
    return [(role, body) for role, part in found if (body := "\n".join(part).strip())]


def render(parts: Sequence[tuple[str, str]]) -> str:
    return "".join(f"<|{role}|>\n{body}\n<|end|>\n" for role, body in parts)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """One row per transcript: ``conv_id``, ``n_turns``, its ``roles`` in order and the ``chat``.

    Empty, blank and null texts have no turns and an empty chat. Rows are read one by
    one, so repeated rows come out alike; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [turns(model, text) if text and text.strip() else [] for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "n_turns": pa.array([len(parts) for parts in found], pa.int32()),
                    "roles": pa.array([[role for role, _ in parts] for parts in found], pa.list_(pa.string())),
                    "chat": pa.array([render(parts) for parts in found], pa.string()),
                }
            )

    rows = transcripts.select(F.col("conv_id").cast("long"), "text")
    return rows.mapInArrow(read, "conv_id BIGINT, n_turns INT, roles ARRAY<STRING>, chat STRING")
