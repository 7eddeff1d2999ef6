"""Chat formatting in windows of a token budget, with a loss mask.

A turn reads ``<s>[INST] role [/INST]text</s>``.  Control strings inside a role
or text are broken up by a backslash, which `unescape` takes out again.

A conversation longer than the budget gives several windows, cut between turns
where the running sum of tokens would pass it.  Each later window repeats the
system turn and as many of the last turns as fit ``history`` tokens.  The loss
mask covers the text of assistant turns, each in one window only: repeated
turns are never targets.  Tokens are those of the turn as written, with its role and
marks.  No turn is cut: where the system turn and one other pass the budget together,
their window is longer than the budget, and repeats nothing else.

Turns are ordered by turn, then role and text, nulls first; repeated rows are
turns of their own.  A null role or text is empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

BUDGET, HISTORY = 1024, 256
#: Turns whose tokens are counted in one call.
TOGETHER = 200

OPEN, ROLE, TEXT, CLOSE = "<s>", "[INST] ", " [/INST]", "</s>"
_CONTROL = re.compile(r"\\|(?:<(?=/?s>)|\[(?=/?INST\]))")
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)

WINDOW = (
    "conv_id bigint, window bigint, formatted string, loss array<struct<start:bigint,end:bigint>>,"
    "new_from bigint, n_tokens bigint"
)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def count_bytes(texts: list[str]) -> list[int]:
    """UTF-8 bytes: no byte-level tokenizer needs more tokens."""
    return [len(text.encode("utf-8")) for text in texts]


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as the template writes it, and where its text starts and ends."""
    head = f"{OPEN}{ROLE}{escape(role)}{TEXT}"
    body = escape(text)
    return f"{head}{body}{CLOSE}", len(head), len(head) + len(body)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def windows(
    turns: Iterator[tuple[str, tuple[str, int, int], int]], budget: int, history: int
) -> Iterator[tuple[str, list[dict[str, int]], int, int]]:
    """(formatted, loss spans, where new turns begin, tokens) of each window of turns (role, turn as written, tokens).

    Holds one window's turns at a time, so a conversation may be of any length.
    """
    system: list[tuple] = []
    held: list[tuple] = []  # turns of the open window: repeated ones, then new ones
    sums, n_old = [0], 0  # running sums of their tokens; how many turns are repeated

    def written() -> tuple[str, list[dict[str, int]], int, int]:
        parts, loss, at, new_from = [], [], 0, 0
        for place, (role, (text, start, end), _) in enumerate(held):
            if place == n_old:
                new_from = at
            if place >= n_old and role == "assistant":
                loss.append({"start": at + start, "end": at + end})
            parts.append(text)
            at += len(text)
        return "".join(parts), loss, new_from, sums[-1]

    for turn in turns:
        if len(held) > n_old and sums[-1] + turn[2] > budget:
            yield written()
            # Repeat no more than the budget leaves room for beside the new turn.
            room = min(history, max(0, budget - turn[2] - sum(own[2] for own in system)))
            first = max(bisect_left(sums, sums[-1] - room), len(system) if held[: len(system)] == system else 0)
            held = system + held[first:]
            n_old, sums = len(held), [0]
            for own in held:
                sums.append(sums[-1] + own[2])
        if not system and not n_old and not held and turn[0] == "system":
            system = [turn]
        held.append(turn)
        sums.append(sums[-1] + turn[2])
    if len(held) > n_old:
        yield written()


def format_conversations(
    conversations: DataFrame,
    budget: int = BUDGET,
    history: int = HISTORY,
    count: Callable[[list[str]], list[int]] = count_bytes,
) -> DataFrame:
    """One row per window: conv_id, window (from 0), formatted, loss (spans of code points),
    new_from (where turns begin that no earlier window holds) and n_tokens.

    ``conversations`` has conv_id, turn, role and text; ``count`` gives the tokens of
    each text, such as :func:`dumpscope.llm.bpe.token_counter` makes.  Turns stream through
    their task in order; no conversation is held as a whole.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                conversation, roles, texts = (column.to_pylist() for column in batch.slice(at, TOGETHER).columns)
                turns = [format_turn(role or "", text or "") for role, text in zip(roles, texts)]
                yield from zip(conversation, roles, turns, count([turn[0] for turn in turns]))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, own in groupby(written(batches), key=lambda row: row[0]):
            turns = (turn for _, *turn in own)
            for at, (text, loss, new_from, n_tokens) in enumerate(windows(turns, budget, history)):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conversation, "window": at, "formatted": text, "loss": loss, "new_from": new_from, "n_tokens": n_tokens}],
                    _SCHEMA,
                )

    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(formatted, WINDOW)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("formatted", pa.string()),
        ("loss", pa.list_(_SPAN)),
        ("new_from", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their text.

    Per conv_id: n_turns, turns_sha256 (role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    from hashlib import sha256

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            turns, targets = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, loss, new_from in own:
                formatted_chars += len(text)
                for role, said in parse(text[new_from:]):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in loss:
                    target = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(target)
                    targets.update(target.encode())
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": pa.array([conversation], pa.int64()),
                    "n_turns": [n_turns],
                    "turns_sha256": [turns.hexdigest()],
                    "loss_chars": [loss_chars],
                    "loss_sha256": [targets.hexdigest()],
                    "formatted_chars": [formatted_chars],
                }
            )

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "formatted", "loss", "new_from").mapInArrow(
        digested,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
