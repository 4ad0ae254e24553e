"""Build chat training text from event logs by replaying the events and rendering the final messages.

A log has the columns ``conv_id, turn, message_id, seq, kind, role, text``. ``turn`` and ``message_id`` identify
a message, and ``seq``, which may be of any orderable type, orders a conversation's events. The event kinds are:

``message``
    creates or overwrites a message with a role and text;
``delta``
    appends streamed text;
``edit``, ``regenerate``
    replace the text and discard existing messages in later turns;
``delete``
    removes the message.

The log is partitioned by conversation and sorted by sequence. To bound task size, each conversation is also
split into *parts* of consecutive turns. A metadata row gives each part the latest edit in any earlier part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.functions.expressions import sql_literals, named_exprs
from martlet.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from martlet.llm.documents import TEXT_EXPR
from martlet.llm.tasks import Columns, map_partitions
from martlet.operators.joins import union_by_name

_REWIND_KINDS = ("edit", "regenerate")
EVENT_KINDS = ("message", "delta", *_REWIND_KINDS, "delete")

_MAX_LONG_SQL = "9223372036854775807L"
_BATCH_ROWS = 256
_PART_COLUMNS = {
    "conv_id": "long",
    "part": "long",
    "n_parts": "long",
    "n_turns": "long",
    "text": "string",
    "loss_spans": "array<struct<start: int, stop: int>>",
}
_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_PART_OR_DIGEST_COLUMNS = {
    name: _PART_COLUMNS[name] for name in ("conv_id", "part", "text", "loss_spans")
} | {"digests": f"struct<{', '.join(map(': '.join, _DIGEST_COLUMNS.items()))}>"}


def format_chats(
    events: DataFrame,
    template: ChatTemplate = INSTRUCT,
    learned_role: str = "assistant",
    part_turns: int = 256,
) -> DataFrame:
    """Render each conversation as one row per part, where a part covers ``part_turns`` turn numbers.

    Returns ``conv_id, part, n_parts, n_turns, text, loss_spans``. Concatenating ``text`` in ``part`` order gives
    the full formatted conversation. ``loss_spans`` are the code point ranges of the ``learned_role`` messages
    within the part.

    Redelivered events are deduplicated, and ties on ``seq`` are broken by ``EVENT_KINDS`` order and then by
    content. Messages within a turn are sorted by role and then text. A null turn sorts last and a null ``seq``
    first. A null kind defaults to ``message`` and an unknown kind is ignored. A null role keeps the message's
    existing role, or defaults to empty, and null text is treated as empty. Null is a valid conversation or
    message id. Text length is unlimited, other columns are ignored, and an empty log returns no rows.
    """
    typed = events.select(
        *named_exprs(
            conv_id="CAST(conv_id AS BIGINT)",
            turn=f"coalesce(CAST(turn AS BIGINT), {_MAX_LONG_SQL})",
            message_id=f"coalesce(CAST(message_id AS BIGINT), {_MAX_LONG_SQL})",
            seq="seq",
            kind="coalesce(CAST(kind AS STRING), 'message')",
            role="make_valid_utf8(CAST(role AS STRING))",
            text=TEXT_EXPR,
        )
    )
    kind_order = f"array_position(array({sql_literals(EVENT_KINDS)}), kind)"
    event_log = typed.select(
        "*", *named_exprs(part=f"turn div {part_turns}", step=kind_order)
    )
    sort_columns = [
        "conv_id",
        "part",
        "seq",
        "step",
        "turn",
        "message_id",
        "role",
        "text",
    ]
    ordered = (
        union_by_name([event_log, _build_part_metadata(event_log)])
        .repartition("conv_id", "part")
        .sortWithinPartitions(*sort_columns)
    )
    return _map_rows(
        ordered,
        partial(_render_parts, template=template, learned_role=learned_role),
        _PART_COLUMNS,
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Parse formatted parts and compute counts and digests for each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. ``turns_sha256`` covers
    the role and text of every turn, each followed by a line feed; ``loss_sha256`` covers the unescaped text in
    the loss spans. ``parts`` is read once, and single-part conversations are hashed before the shuffle.
    SHA-256 is sequential, so a multipart conversation is streamed through a single task, one part at a time.
    """
    partially_hashed = _map_rows(
        parts,
        partial(_digest_single_part_chats, template=template),
        _PART_OR_DIGEST_COLUMNS,
    )
    ordered = partially_hashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(
        ordered, partial(_digest_multipart_chats, template=template), _DIGEST_COLUMNS
    )


def _build_part_metadata(event_log: DataFrame) -> DataFrame:
    """Build one row per part with its index, the part count and the ``seq`` of the latest edit in earlier parts."""
    last_rewind_expr = (
        f"max(seq) FILTER (WHERE kind IN ({sql_literals(_REWIND_KINDS)}))"
    )
    parts = event_log.groupBy("conv_id", "part").agg(
        *named_exprs(rewound=last_rewind_expr)
    )
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    position_expr = (
        f"array(count(*) {preceding_window}, count(*) OVER (PARTITION BY conv_id))"
    )
    metadata_exprs = named_exprs(
        seq=f"max(rewound) {preceding_window}",
        notice=position_expr,
        step=f"{EVENT_KINDS.index('edit') + 1}L",
    )
    return parts.select("conv_id", "part", *metadata_exprs)


def _render_parts(
    rows: Iterable[dict], template: ChatTemplate, learned_role: str
) -> Iterator[tuple]:
    for (conv_id, part), events in groupby(rows, itemgetter("conv_id", "part")):
        turns, (part_index, n_parts) = _replay_events(
            event for event, _ in groupby(events)
        )
        yield conv_id, part, n_parts, len(turns), *template.render(
            turns, learned_role, opens=not part_index
        )


def _replay_events(events: Iterable[dict]) -> tuple[list[Turn], list[int]]:
    """Replay one part's events and return its final turns and its metadata.

    Messages are indexed by turn, so an edit can drop all later turns at once.
    """
    turns: dict[int, dict[int, tuple[str, list[str]]]] = {}
    metadata = None
    for event in events:
        turn, message_id, kind = event["turn"], event["message_id"], event["kind"]
        if event["notice"]:
            metadata = event["notice"]
            if event["seq"] is not None:
                turns.clear()
        elif kind == "delete":
            turns.get(turn, {}).pop(message_id, None)
        elif kind in EVENT_KINDS:
            if kind in _REWIND_KINDS:
                turns = {
                    turn_number: messages
                    for turn_number, messages in turns.items()
                    if turn_number <= turn
                }
            messages = turns.setdefault(turn, {})
            role, chunks = messages.get(message_id, ("", []))
            chunks = chunks if kind == "delta" else []
            chunks.append(event["text"])
            messages[message_id] = (
                role if event["role"] is None else event["role"]
            ), chunks
    final_messages = sorted(
        (turn, role, "".join(chunks))
        for turn in turns
        for role, chunks in turns[turn].values()
    )
    return [(role, text) for _, role, text in final_messages], metadata


def _digest_single_part_chats(
    rows: Iterable[dict], template: ChatTemplate
) -> Iterator[tuple]:
    for row in rows:
        if row["n_parts"] == 1:
            yield row["conv_id"], row["part"], None, None, _compute_digests(
                row["conv_id"], [row], template
            )
        else:
            yield row["conv_id"], row["part"], row["text"], row["loss_spans"], None


def _digest_multipart_chats(
    rows: Iterable[dict], template: ChatTemplate
) -> Iterator[tuple]:
    for (conv_id, digests), parts in groupby(rows, itemgetter("conv_id", "digests")):
        yield (
            tuple(digests.values())
            if digests
            else _compute_digests(conv_id, parts, template)
        )


def _compute_digests(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["stop"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    columns: dict[str, str],
) -> DataFrame:
    """Stream each partition through ``func``, holding only a few hundred rows as Python objects at a time."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        input_chunks = (
            chunk.to_pylist()
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        results = func(chain.from_iterable(input_chunks))
        while output_chunk := list(islice(results, _BATCH_ROWS)):
            yield dict(zip(columns, map(list, zip(*output_chunk))))

    return map_partitions(
        rows,
        process_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
    )
