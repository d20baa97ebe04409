"""Format conversations with any chat template and derive the loss mask from the output.

The template is treated as a black-box function from turns to text. It is called on successively
longer prefixes of the conversation, and the text appended by each call is the span of the new turn.
If a call changes earlier output, the template rewrites history and those spans are unreliable.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm import chat_template
from lendlake.llm.chat_template import Turn
from lendlake.llm.corpus import text_or_empty
from lendlake.operators.joins import broadcast_if_small, join_aggregates
from lendlake.operators.scans import OrderedGroups, sum_before

Render = Callable[[Sequence[Turn]], str]

# Parts after the first are rendered with this many preceding turns, so they get no preamble.
_CONTEXT_TURNS = 2

_PARTS_SCHEMA = """
    conv_id long, part long, n_parts long, formatted string,
    turns array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>,
    rewrites_history boolean
"""


class Span(NamedTuple):
    """Offsets of a turn in the output, with and without its markup. Ends are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


def format_conversations(
    df: DataFrame,
    render: Render = chat_template.render,
    escape: Callable[[Turn], Turn] = chat_template.escape,
    *,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render `(conv_id, turn, role, text)` rows with a chat template and compute the loss mask.

    Returns `conv_id`, `part`, `n_parts`, `formatted`, `turns`, `rewrites_history` and
    `loss_spans`. Each conversation produces one row per `part_turns` turns, so a very long one is
    spread across tasks; concatenating its parts in order gives the full text. `turns` holds each
    turn's role and `Span` in `formatted`, in code points, and `loss_spans` holds the text spans of
    the turns whose role is in `loss_roles`.

    Turns are ordered by `turn` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns. Null roles and texts become empty strings, and rows with a null `conv_id` form
    one conversation. If the template rewrites history, each part is rendered as if the conversation
    ended there, and a turn's span covers only what remains of its text in that output.
    """
    if part_turns < _CONTEXT_TURNS:
        raise ValueError(f"a part needs at least {_CONTEXT_TURNS} turns")
    schema = StructType.fromDDL(_PARTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        parts = (
            _format_part(list(part), render, escape)
            for _, part in groupby(records, itemgetter("conv_id", "part"))
        )
        for chunk in batched(parts, 256):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(*loss_roles))
    loss_spans = transform(
        loss_turns,
        lambda t: struct(t["text_start"].alias("start"), t["text_end"].alias("end")),
    )
    return (
        _split_into_parts(df, part_turns)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", "number", "unnumbered", "turn", "role", "text"
        )
        .select("conv_id", "part", "n_parts", "role", "text")
        .mapInArrow(format_parts, schema)
        .withColumn("loss_spans", loss_spans)
    )


def locate_turns(render: Render, turns: Sequence[Turn]) -> tuple[str, list[Span], bool]:
    """Return the rendered text, each turn's span, and whether the template rewrote history."""
    suffix = _get_template_suffix(render, turns)
    spans, prefix, output = [], "", ""
    for count in range(1, len(turns) + 1):
        output = render(turns[:count])
        if not (output.startswith(prefix) and output.endswith(suffix, len(prefix))):
            output = render(turns)
            text_spans = [
                _find_text_span(render, turns, i, output) for i in range(len(turns))
            ]
            return (
                output,
                [Span(*text_span, *text_span) for text_span in text_spans],
                True,
            )
        end = len(output) - len(suffix)
        spans.append(
            Span(
                len(prefix),
                end,
                *_find_text_span(render, turns[:count], count - 1, output),
            )
        )
        prefix = output[:end]
    return output, spans, False


def _get_template_suffix(render: Render, turns: Sequence[Turn]) -> str:
    """Return the text appended only after the last turn, such as an end-of-text token."""
    if len(turns) < 2:
        return ""
    probes = [(role, "a") for role, _ in turns[:2]]
    output = render(probes[:1])
    prefix_len = _common_prefix_length(output, render(probes))
    return (
        output[prefix_len:]
        if prefix_len >= _find_text_span(render, probes[:1], 0, output)[1]
        else ""
    )


def _find_text_span(
    render: Render, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Find the offsets of a turn's text by substituting probe texts and diffing the outputs."""
    role = turns[index][0]
    probes = [
        render([*turns[:index], (role, text), *turns[index + 1 :]]) for text in "ab"
    ]
    start = min(_common_prefix_length(output, probe) for probe in probes)
    reversed_tail = output[start:][::-1]
    return start, len(output) - min(
        _common_prefix_length(reversed_tail, p[start:][::-1]) for p in probes
    )


def _common_prefix_length(first: str, second: str) -> int:
    """Return the length of the longest common prefix of two strings, using binary search."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first[low:middle] == second[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _format_part(
    records: list[dict], render: Render, escape: Callable[[Turn], Turn]
) -> dict:
    conv_id, part, n_parts = itemgetter("conv_id", "part", "n_parts")(records[0])
    turns = [escape((record["role"], record["text"])) for record in records]
    output, spans, rewrites_history = locate_turns(render, turns)
    n_context = _CONTEXT_TURNS if part else 0
    start = max(
        (span.end for span in spans[:n_context] if span.start < span.end), default=0
    )
    end = len(output) if rewrites_history or part == n_parts - 1 else spans[-1].end
    return {
        "conv_id": conv_id,
        "part": part,
        "n_parts": n_parts,
        "formatted": output[start:end],
        "turns": [
            (record["role"], *(max(offset - start, 0) for offset in span))
            for record, span in zip(records[n_context:], spans[n_context:], strict=True)
        ],
        "rewrites_history": rewrites_history,
    }


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add `part` and `n_parts` to each turn, duplicating context turns into the next part."""
    turns = df.select(
        col("conv_id").cast("long").alias("conv_id"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    part_counts = turns.groupBy("conv_id").agg(
        ceil(F.count("*") / part_turns).alias("n_parts")
    )
    long_convs = broadcast_if_small(part_counts.where(col("n_parts") > 1))
    defaults = {"number": 0, "part": 0, "n_parts": 1}
    unsplit = turns.withColumns(
        {name: lit(value).cast("long") for name, value in defaults.items()}
    )
    if long_convs.isEmpty():
        return unsplit

    # The row id spreads even identical rows across ranges. It is assigned before any shuffle, so
    # it is deterministic.
    long_turns = join_aggregates(
        turns.withColumn("row", monotonically_increasing_id()), long_convs, "conv_id"
    )
    sort_keys = ["unnumbered", "turn", "role", "text", "row"]
    numbered = OrderedGroups.of(long_turns, ["conv_id"], sort_keys).scan(
        number=sum_before(lit(1))
    )
    first_part, last_part = (
        floor((col("number") + offset) / part_turns) for offset in (0, _CONTEXT_TURNS)
    )
    parts = sequence(first_part, least(last_part, col("n_parts") - 1))
    return join_aggregates(
        unsplit, long_convs.select("conv_id"), "conv_id", "left_anti"
    ).unionByName(numbered.withColumn("part", explode(parts)).drop("row"))
