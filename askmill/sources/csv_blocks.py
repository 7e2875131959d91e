"""Task-level logic for splitting blocks of a large CSV file into records using per-line quote flags.

``opens`` is true if a line ends inside quotes when it starts outside them. ``stays_open`` is true if
it ends inside quotes when it starts inside them.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_KEY = ["file_name", "block"]

# Result of scanning a block from one initial quote state: whether it ends inside quotes, how many
# records end in it, and the exclusive end line offsets of the first and last of those records.
_SCAN_STATE_TYPE = pa.struct(
    {
        "is_open": pa.bool_(),
        "ends": pa.int64(),
        "first_end": pa.int64(),
        "last_end": pa.int64(),
    }
)
_KEY_FIELDS = {"file_name": pa.string(), "block": pa.int64()}
_BOUNDARY_LINES_TYPE = pa.list_(pa.struct({"line_no": pa.int64(), "line": pa.string()}))
SUMMARY_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        "lines": pa.int64(),
        "outside": _SCAN_STATE_TYPE,
        "inside": _SCAN_STATE_TYPE,
        "margin": _BOUNDARY_LINES_TYPE,
    }
)

# Lines before head_end belong to record head_no, which is the header or began in an earlier block.
# Complete records follow. Lines in [tail_start, tail_end) belong to record tail_no, which does not end
# in this block. Any remaining lines follow an unterminated quote and are numbered from loose_no.
_SPLIT_COLUMNS = [
    "head_end",
    "head_no",
    "tail_start",
    "tail_end",
    "tail_no",
    "loose_no",
]
PLAN_SCHEMA = pa.schema({**_KEY_FIELDS, **dict.fromkeys(_SPLIT_COLUMNS, pa.int64())})

RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "source_table": pa.string(),
        "record_no": pa.int64(),
        "csv_text": pa.string(),
        "is_loose": pa.bool_(),
    }
)

Batches = Iterator[pa.RecordBatch]


def summarise(batches: Batches, margin_lines: int) -> Batches:
    """Yield one ``SUMMARY_SCHEMA`` row per block, scanned starting both ``outside`` and ``inside`` quotes.

    ``margin`` holds the leading and trailing lines that could belong to a record at a block boundary.
    """
    for (file_name, block), chunks in _blocks(batches):
        scan_states = [
            {"is_open": starts_open, "ends": 0, "first_end": 0, "last_end": 0}
            for starts_open in (False, True)
        ]
        head_lines = tail_lines = pa.array([], pa.string())
        line_count = 0
        for chunk in chunks:
            for state in scan_states:
                in_quotes = _compute_quote_states(chunk, state["is_open"])
                record_ends = line_count + 1 + np.flatnonzero(~in_quotes)
                state.update(
                    is_open=bool(in_quotes[-1]), ends=state["ends"] + len(record_ends)
                )
                if len(record_ends):
                    state.update(
                        first_end=state["first_end"] or record_ends[0],
                        last_end=record_ends[-1],
                    )
            head_lines = pa.concat_arrays(
                [head_lines, chunk["line"][: margin_lines - len(head_lines)]]
            )
            tail_lines = pa.concat_arrays([tail_lines, chunk["line"][-margin_lines:]])[
                -margin_lines:
            ]
            line_count += len(chunk)

        head_end = scan_states[block > 0]["first_end"]
        tail_start = min(
            (state["last_end"] for state in scan_states if state["ends"]),
            default=line_count,
        )
        boundary_lines = dict(enumerate(head_lines[:head_end].to_pylist()))
        boundary_lines |= {
            i: line
            for i, line in enumerate(
                tail_lines.to_pylist(), line_count - len(tail_lines)
            )
            if i >= tail_start
        }
        yield pa.record_batch(
            [
                [value]
                for value in (
                    file_name,
                    block,
                    line_count,
                    *scan_states,
                    [*boundary_lines.items()],
                )
            ],
            SUMMARY_SCHEMA,
        )


def plan_file(summaries: pa.Table) -> pa.Table:
    """Build one ``PLAN_SCHEMA`` row per block of a single file.

    A file starts outside quotes, which determines the initial quote state of every block.
    """
    plans = []
    line_counts = []
    in_quotes = False
    record_no = 0
    last_record_block = 0
    for summary in summaries.sort_by("block").to_pylist():
        state = summary["inside" if in_quotes else "outside"]
        line_count = summary["lines"]
        if state["ends"] or not in_quotes:
            last_record_block = len(plans)
        plans.append(
            {
                **{name: summary[name] for name in BLOCK_KEY},
                "head_end": state["first_end"] if in_quotes or not record_no else 0,
                "head_no": record_no,
                "tail_start": state["last_end"],
                "tail_end": line_count,
                "tail_no": record_no + state["ends"],
                "loose_no": 0,
            }
        )
        line_counts.append(line_count)
        in_quotes = state["is_open"]
        record_no = record_no + state["ends"]

    if in_quotes:
        # The last record has an unterminated quote, so truncate it to its first line.
        tail_length, next_record_no = 1, record_no + 1
        for plan, line_count in zip(
            plans[last_record_block:], line_counts[last_record_block:]
        ):
            plan.update(
                tail_end=plan["tail_start"] + tail_length, loose_no=next_record_no
            )
            tail_length = 0
            next_record_no = next_record_no + line_count - plan["tail_end"]
    return pa.Table.from_pylist(plans, PLAN_SCHEMA)


def cut_in_place(batches: Batches) -> Batches:
    """Yield each block's complete records, plus any lines after an unterminated quote (``is_loose``).

    Each input row must include its block's plan columns.
    """
    for _, chunks in _blocks(batches):
        plan, pending, lines_read = None, [], 0
        for chunk in chunks:
            if plan is None:
                [plan] = chunk[:1].to_pylist()
                record_no = plan["head_no"] + (plan["head_end"] > 0)
            split_points = plan["head_end"], plan["tail_start"], plan["tail_end"]
            head_end, tail_start, tail_end = (
                max(point - lines_read, 0) for point in split_points
            )

            body = pa.concat_batches(
                [
                    *pending,
                    chunk.select(["line", "opens", "stays_open"])[head_end:tail_start],
                ]
            )
            offsets = np.append(
                0, 1 + np.flatnonzero(~_compute_quote_states(body, False))
            )
            csv_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, body["line"]), "\n"
            )
            yield _build_record_batch(plan, record_no, csv_texts, False)
            yield _build_record_batch(
                plan,
                plan["loose_no"] + max(lines_read - plan["tail_end"], 0),
                chunk["line"][tail_end:],
                True,
            )
            pending, record_no, lines_read = (
                [body[offsets[-1] :]],
                record_no + len(offsets) - 1,
                lines_read + len(chunk),
            )


def _blocks(batches: Batches) -> Iterator[tuple[tuple[str, int], Batches]]:
    """Group batches into ``(block key, chunks)`` pairs. Relies on the scan returning lines in order."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            key_changed = pc.or_(
                *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in BLOCK_KEY)
            )
            for start, end in pairwise(
                [0, *(1 + np.flatnonzero(key_changed)), len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in BLOCK_KEY), batch[
                    start:end
                ]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(chunk: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return a boolean array indicating whether each line ends inside quotes.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state after a
    line is therefore the latest reset value (or the initial state), inverted once per subsequent toggle.
    """
    opens, stays_open = (
        chunk[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(chunk)), -1)
    )
    return (
        np.where(last_reset >= 0, (opens ^ toggle_parity)[last_reset], starts_open)
        ^ toggle_parity
    )


def _build_record_batch(
    plan: dict, first_record_no: int, csv_texts: pa.Array, is_loose: bool
) -> pa.RecordBatch:
    constants = plan["file_name"], plan["source_table"], is_loose
    file_names, source_tables, loose_flags = (
        pa.repeat(value, len(csv_texts)) for value in constants
    )
    return pa.record_batch(
        [
            file_names,
            source_tables,
            first_record_no + np.arange(len(csv_texts)),
            csv_texts,
            loose_flags,
        ],
        RECORDS_SCHEMA,
    )
