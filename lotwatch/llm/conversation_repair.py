"""Repair conversation structure with minimum-cost edits.

Spark classifies each row's fault and groups the rows by conversation. Only one symbol per row is
sent to the ``repair_grammar`` parser, and Spark applies the returned edit script (the ``audit``).

A conversation too large for one task is split into parts that are parsed independently. Their
parse cells are merged without the edit scripts, and each part then applies its selected script.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema

from lotwatch.llm.batches import iter_batches, iter_rows
from lotwatch.llm.repair_grammar import (
    LEGAL_PAIRS,
    Costs,
    RepairParser,
    merge_adjacent_cells,
)
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import measure
from lotwatch.scaling.workspace import checkpoint, written_table

PART_BYTES = 8 << 20

# Estimated size of a row excluding its text. This also bounds the number of rows per part.
_ROW_OVERHEAD_BYTES = 256
_WHITE_SPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text")
_FAULT_TYPES = ("blank", "duplicate", "truncated")
_SUM_COLUMNS = (*_FAULT_TYPES, "illegal", "cost", "distinct_turns")

_REPAIR_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string()})
_CELL_TYPE = pa.list_(pa.struct([("fragment", pa.string()), *_REPAIR_TYPE]))
_CHOICES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["part", "rank", "cost", "offset", "total"], pa.int64()),
        "tail": pa.string(),
    }
)

_SYMBOLS_SQL = """array_join(transform(rows, row -> CASE
    WHEN row.fault IS NULL THEN row.speaker
    WHEN row.fault = 'truncated' THEN upper(row.speaker)
    ELSE 'x' END), '')"""

# The source row index of each turn produced by an edit script, or -1 for an inserted turn.
_SOURCE_INDICES_SQL = """flatten(transform(regexp_extract_all(audit, 'I*[DKR]|I+', 0), (edits, at) -> concat(
    array_repeat(-1, length(btrim(edits, 'DKR'))),
    array_repeat(at, length(btrim(edits, 'ID'))))))"""

# A valid conversation ends with the assistant, so its ``total`` turn count determines every role.
_EXPECTED_ROLES_SQL = """transform(sources, (_, n) -> CASE
    WHEN (total - offset - n) % 2 = 0 THEN 'user'
    WHEN offset + n = 0 THEN 'system'
    ELSE 'assistant' END)"""

_TURNS_SQL = f"""zip_with(transform(sources, at -> get(rows, at)), {_EXPECTED_ROLES_SQL}, (row, due) -> struct(
    if(row.speaker = left(due, 1), row.role, due) AS role,
    nvl(row.text, '') AS text,
    row.turn AS original_turn,
    if(row IS NULL, 'I', if(row.speaker = left(due, 1), 'K', 'R')) AS edit))"""


def repair_conversations(
    conversations_df: DataFrame, costs: Costs = Costs(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per conversation, or one per part for conversations larger than
    ``part_bytes``. Pass the result to ``repaired_turns`` and ``repair_report``, whose output does
    not depend on that limit. Conversations within the limit are shuffled once.

    Each row gets the first matching fault: blank, duplicate (same role and text as an earlier row),
    or truncated (not ending in . ! or ?). Blank and duplicate rows are always deleted. Roles are
    matched by first letter. Cost ties go to the repair whose edit script sorts first.

    Rows are ordered by turn (nulls first), then role and text; repeated rows are duplicates.
    Null text is blank, a null or empty role is never valid, and rows with a null conv_id
    form one conversation. Texts are compared in full at any length. Empty input returns no rows.
    """
    if min(costs) < 0 or costs.insert < 1 or part_bytes < _ROW_OVERHEAD_BYTES:
        raise ValueError(
            f"need costs of 0 or more, 1 to insert, and parts of {_ROW_OVERHEAD_BYTES} bytes"
        )
    turns_df = conversations_df.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "role",
        "nvl(text, '') AS text",
        "struct(conv_id) AS key",
    )
    sizes_df = turns_df.groupBy("conv_id").agg(
        F.sum(_estimate_row_bytes()).alias("size")
    )
    oversized_keys = measure(
        sizes_df.where(F.col("size") > part_bytes).selectExpr("struct(conv_id) AS key")
    )
    if oversized_keys.rows.isEmpty():
        return _repair_whole(turns_df, costs)
    regular_df, oversized_df = (
        lookup_join(turns_df, oversized_keys, ["key"], how, ["turn"])
        for how in ("left_anti", "left_semi")
    )
    parts_df = _repair_in_parts(oversized_df, costs, part_bytes)
    return _repair_whole(regular_df, costs).unionByName(parts_df)


def repaired_turns(repairs_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with a zero-based ``turn``, ``original_turn`` and ``edit``."""
    exploded_df = repairs_df.selectExpr("conv_id", "offset", "posexplode(turns)")
    return exploded_df.selectExpr("conv_id", "offset + pos AS turn", "col.*")


def repair_report(repairs_df: DataFrame) -> DataFrame:
    """Return one row per conversation summarizing its faults and the edits applied.

    ``gaps`` counts missing numbers between the minimum and maximum turn, and ``illegal`` counts
    invalid role transitions. ``repaired_sha256`` is the digest of the repaired turns as
    role:text lines. The digest cannot be computed in parallel, so the parts of an oversized
    conversation are streamed through it in order; only the edit script is held fully in memory.
    """
    lines = F.expr("transform(turns, turn -> concat(turn.role, ':', turn.text))")
    serialized_df = repairs_df.withColumn(
        "lines", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    unsplit_df = serialized_df.where("is_whole").withColumn(
        "repaired_sha256", F.sha2("lines", 256)
    )
    unsplit_df = unsplit_df.select(
        "conv_id", *_SUM_COLUMNS, "first_turn", "last_turn", "audit", "repaired_sha256"
    )
    schema = to_arrow_schema(unsplit_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_conversation = groupby(iter_rows(batches), itemgetter("conv_id"))
        reports = (
            dict(_build_report(parts), conv_id=conv_id)
            for conv_id, parts in by_conversation
        )
        return iter_batches(reports, schema, lambda report: len(report["audit"]))

    parts_df = serialized_df.where("NOT is_whole").repartition("conv_id")
    merged_df = parts_df.sortWithinPartitions("conv_id", "part").mapInArrow(
        merge_parts, unsplit_df.schema
    )
    gaps_sql = (
        "nvl(CAST(last_turn AS DECIMAL(21)) - first_turn + 1 - distinct_turns, 0)"
    )
    return unsplit_df.unionByName(merged_df).selectExpr(
        *("conv_id", f"try_cast({gaps_sql} AS BIGINT) AS gaps", *_FAULT_TYPES),
        *("illegal", "cost", "audit", "repaired_sha256"),
    )


def _estimate_row_bytes() -> Column:
    return F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _repair_whole(turns_df: DataFrame, costs: Costs) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def find_min_cost_repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = RepairParser(costs)
        for symbols in batches:
            yield pa.array(map(parser.repair, symbols.to_pylist()), _REPAIR_TYPE)

    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged_df = (
        turns_df.drop("key")
        .repartition("conv_id")
        .withColumn("is_repeat", occurrence > 1)
    )
    parsed_df = _aggregate_turns(flagged_df, "conv_id").withColumn(
        "repair", find_min_cost_repair(F.expr(_SYMBOLS_SQL))
    )
    position_exprs = (
        "0L AS part",
        "0L AS offset",
        "bigint(length(replace(repair.audit, 'D'))) AS total",
    )
    return _apply_edits(
        parsed_df.selectExpr("*", "repair.*", *position_exprs), is_whole=True
    )


def _repair_in_parts(turns_df: DataFrame, costs: Costs, part_bytes: int) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_CELL_TYPE))
    def parse_parts(symbols: pa.Array) -> pa.Array:
        cells = map(RepairParser(costs).cell, symbols.to_pylist())
        return pa.array(
            [[(fragment, *best) for fragment, best in cell.items()] for cell in cells],
            _CELL_TYPE,
        )

    def choose_repairs(parts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _choose_part_repairs(parts.sort_by("part").to_pylist(), costs),
            _CHOICES_SCHEMA,
        )

    parts_df = _aggregate_turns(
        _split_into_parts(turns_df, part_bytes), "conv_id", "block", "part"
    )
    parsed_df = checkpoint(
        parts_df.withColumn("cell", parse_parts(F.expr(_SYMBOLS_SQL))).withColumn(
            "audits", F.expr("array_sort(array_distinct(cell.audit))")
        )
    )
    options_sql = """transform(cell, best -> struct(best.fragment, best.cost,
        array_position(audits, best.audit) AS rank, length(replace(best.audit, 'D')) AS turns))"""
    options_df = parsed_df.selectExpr("conv_id", "part", f"{options_sql} AS options")
    chosen_df = parsed_df.join(
        options_df.groupBy("conv_id").applyInArrow(
            choose_repairs, from_arrow_schema(_CHOICES_SCHEMA)
        ),
        "part",
    )
    audit = F.expr("concat(element_at(audits, int(rank)), tail)")
    return _apply_edits(chosen_df.withColumn("audit", audit), is_whole=False)


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``is_repeat``, ``block`` and a ``part`` ID that subdivides each block in conversation order."""
    # A materialized row ID breaks ties, so even identical rows spread across the sort's partitions.
    row_id = F.monotonically_increasing_id()
    numbered_df = written_table(turns_df.drop("key").withColumn("place", row_id))
    sorted_df = written_table(
        numbered_df.orderBy("conv_id", *_SORT_COLUMNS, "place").withColumns(
            {
                "place": row_id,
                "saying": F.expr("struct(conv_id, role, sha2(text, 256) AS digest)"),
            }
        )
    )
    occurrences_df = sorted_df.groupBy("saying").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("place")
    preceding_bytes = F.sum(F.least(_estimate_row_bytes(), F.lit(part_bytes))).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup_join(
            sorted_df,
            occurrences_df.where("first < last"),
            ["saying"],
            "left",
            ["place"],
        )
        .withColumn("is_repeat", F.expr("(place > first) IS TRUE"))
        .withColumn("block", F.expr(f"place DIV {part_bytes // _ROW_OVERHEAD_BYTES}"))
        .withColumn("filled", F.floor(F.nvl(preceding_bytes, F.lit(0)) / part_bytes))
        .withColumn("part", F.first("place").over(block_window) + F.col("filled"))
    )


def _aggregate_turns(flagged_df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect sorted, fault-labeled ``rows`` and count each fault type per conversation or part."""
    trimmed_text = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault_sql = """CASE WHEN ending = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
        WHEN NOT ending LIKE ANY ('%.', '%!', '%?') THEN 'truncated' END AS fault"""
    speaker_sql = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') AS speaker"
    return (
        flagged_df.withColumn("ending", trimmed_text)
        .selectExpr("*", fault_sql, speaker_sql)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(*_SORT_COLUMNS, "is_repeat", "fault", "speaker")
                )
            ),
            *(F.count_if(F.col("fault") == name) for name in _FAULT_TYPES),
        )
        .toDF(*group_cols, "rows", *_FAULT_TYPES)
    )


def _apply_edits(parts_df: DataFrame, is_whole: bool) -> DataFrame:
    """Apply each part's edit script, producing turns starting at ``offset`` out of ``total``."""
    legal_pattern = "|".join(f"{first}(?={second})" for first, second in LEGAL_PAIRS)
    speakers_sql = "array_join(rows.speaker, '')"
    annotated_df = parts_df.selectExpr(
        "*", f"{_SOURCE_INDICES_SQL} AS sources", f"{speakers_sql} AS speakers"
    )
    return annotated_df.selectExpr(
        *(
            "conv_id",
            "part",
            f"{is_whole} AS is_whole",
            "offset",
            f"{_TURNS_SQL} AS turns",
        ),
        *("cost", "audit", "speakers", *_FAULT_TYPES),
        f"size(rows) - 1L - regexp_count(speakers, '{legal_pattern}') AS illegal",
        "array_min(rows.turn) AS first_turn",
        "array_max(rows.turn) AS last_turn",
        "bigint(size(array_distinct(array_compact(rows.turn)))) AS distinct_turns",
    )


def _choose_part_repairs(parts: list[dict], costs: Costs) -> list[dict]:
    """Choose each part's repair by merging parse cells, with edit scripts encoded as one-digit ranks."""
    cells = [
        {o["fragment"]: (o["cost"], str(o["rank"])) for o in p["options"]}
        for p in parts
    ]
    _, audit = RepairParser(costs).finish(merge_adjacent_cells(cells))
    chosen = [
        next(
            dict(o, part=part["part"], tail="")
            for o in part["options"]
            if o["rank"] == int(rank)
        )
        for part, rank in zip(parts, audit)
    ]
    last, tail = chosen[-1], audit[len(parts) :]
    last.update(
        tail=tail,
        cost=last["cost"] + costs.insert * len(tail),
        turns=last["turns"] + len(tail),
    )
    *offsets, total = accumulate((option["turns"] for option in chosen), initial=0)
    return [
        dict(option, offset=offset, total=total)
        for option, offset in zip(chosen, offsets)
    ]


def _build_report(parts: Iterable[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    first_turn = last_turn = last_speaker = None
    for part in parts:
        totals.update({name: part[name] for name in _SUM_COLUMNS})
        if last_speaker:
            totals["illegal"] += last_speaker + part["speakers"][0] not in LEGAL_PAIRS
        if last_turn is None:
            first_turn = part["first_turn"]
        else:
            totals["distinct_turns"] -= part["first_turn"] == last_turn
        last_turn = part["last_turn"]
        last_speaker = part["speakers"][-1]
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(b"\n" * (part["offset"] > 0) + part["lines"])
    turn_range = dict(first_turn=first_turn, last_turn=last_turn)
    return dict(
        totals, **turn_range, audit="".join(audits), repaired_sha256=digest.hexdigest()
    )
