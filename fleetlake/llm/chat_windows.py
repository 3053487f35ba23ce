"""Chat conversations as training windows under a token budget.

A window is a run of whole turns chosen from the prefix sums of their token
counts. It starts with the conversation's opening system turns and repeats a
limited history before the run; only assistant turns that appear for the first
time are under the loss mask, so every target is learnt once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tokenization import chunk_encoder

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers or chat templates give a meaning; inside texts they are written apart.
CONTROL = (START, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(rf"{re.escape(START)}((?:\\.|[^\\\n])*)\n(.*?){re.escape(END)}\n", re.DOTALL)

WINDOWS = "array<struct<text:string,repeated:int,loss:array<struct<start:int,end:int>>,tokens:int,over_budget:boolean>>"


def escape(text: str) -> str:
    """Double every backslash and put one after the first character of a control string."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where its escaped text starts and ends."""
    head = f"{START}{escape(role).replace(chr(10), chr(92) + chr(10))}\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def budgeted_spans(tokens: list[int], system: int, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """(first repeated turn, first new turn, end) of each window; turns before ``system`` are in every window."""
    sums = [0, *accumulate(tokens)]
    start = system
    while start < len(tokens) or start == system == len(tokens):
        room = budget - sums[system]
        again = bisect_right(sums, sums[start] - history - 1, system, start + 1) if start > system else start
        # The history gives way where the next turn would not fit beside it.
        while again < start and sums[start + 1] - sums[again] > room:
            again += 1
        end = max(start + 1, bisect_right(sums, sums[again] + room, start, len(sums)) - 1)
        yield again, start, min(end, len(tokens))
        start = max(end, start + 1)


def windows_of(turns: list[tuple[str, str]], count, budget: int, history: int) -> list[dict]:
    """The windows of one conversation; ``count`` gives the tokens of a text."""
    made = [format_turn(role, text) for role, text in turns]
    tokens = [count(m[0]) for m in made]
    system = next((i for i, (role, _) in enumerate(turns) if role != "system"), len(turns))
    windows = []
    for again, start, end in budgeted_spans(tokens, system, budget, history):
        first = not windows
        shown = [*range(system), *range(again, end)]
        text, loss = [], []
        at = 0
        for i in shown:
            whole, a, b = made[i]
            if i >= start and turns[i][0] == "assistant":
                loss.append({"start": at + a, "end": at + b})
            text.append(whole)
            at += len(whole)
        total = sum(tokens[i] for i in shown)
        repeated = (0 if first else system) + start - again
        windows.append({"text": "".join(text), "repeated": repeated, "loss": loss, "tokens": total, "over_budget": total > budget})
    return windows


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    budget: int = 1024,
    history: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: the id column, and ``windows`` with

    ``text``, ``repeated`` (turns at its start that earlier windows had),
    ``loss`` (code-point ranges of the texts to learn), ``tokens`` and
    ``over_budget``. A window exceeds the budget only if one turn with the
    system turns does; turns are never cut. Turns come in order of
    ``turn_col``, then role and text; null roles and texts are empty. Rows
    with a null id are one conversation. A conversation must fit one row.
    """
    part = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col(id_col).alias(id_col)).agg(F.sort_array(F.collect_list(part)).alias("turns"))
    kind = pa.list_(
        pa.struct(
            [
                ("text", pa.string()),
                ("repeated", pa.int32()),
                ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("tokens", pa.int32()),
                ("over_budget", pa.bool_()),
            ]
        )
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)

        def count(text: str) -> int:
            return len(encoder.encode(text)) // 4

        for batch in batches:
            made = [windows_of([(t["role"], t["text"]) for t in c.as_py()], count, budget, history) for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, kind)], names=[id_col, "windows"])

    id_type = turns.schema[id_col].dataType.simpleString()
    return whole.mapInArrow(task, f"`{id_col}` {id_type}, windows {WINDOWS}")


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Recover each conversation from its windows: ``turns`` and ``learnt`` (all text under the loss mask), unescaped.

    Also ``formatted_chars``, the length of all windows together.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt, chars = [], [], []
            for windows in batch.column(1):
                windows = windows.as_py()
                turns.append([{"role": r, "text": t} for w in windows for r, t in read_turns(w["text"])[w["repeated"] :]])
                learnt.append("".join(unescape(w["text"][s["start"] : s["end"]]) for w in windows for s in w["loss"]))
                chars.append(sum(len(w["text"]) for w in windows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, kind), pa.array(learnt, pa.string()), pa.array(chars, pa.int64())],
                names=[id_col, "turns", "learnt", "formatted_chars"],
            )

    id_type = formatted.schema[id_col].dataType.simpleString()
    return formatted.select(id_col, "windows").mapInArrow(
        task, f"`{id_col}` {id_type}, turns array<struct<role:string,text:string>>, learnt string, formatted_chars long"
    )
