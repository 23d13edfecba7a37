"""Parse CSV files of any size into numbered records, reading input splits in parallel.

Spark's CSV reader assigns a whole file to one task in multiline mode, and it does not number
records. This module reads files as lines instead and groups each split's lines into blocks.
Whether a block starts inside quotes is not known up front, so both cases are parsed
speculatively. One summary row per block is then used to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.operators.distribution import broadcast_if_small
from daymark.session import pin_columnar

# Each task sorts its entire partition. Partitioning by block rather than by split avoids skew.
BLOCK_LINES = 4096

_QUOTED = r'(?:"[^"]*+")*+'
_ENDS_IN_QUOTES = rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"[^"]*+\z'
_BLOCK = ["file", "split", "block"]
_CASES = {"outside": False, "inside": True}


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``landed_at`` for each file at a path or glob."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        *alias_columns(
            file_id=_file_id(), file_name="path", landed_at="modificationTime"
        )
    )


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record`` with its ``file_id`` and ``record_no``. The header is record 0."""
    lines = pin_columnar(_parse_lines_speculatively(spark, path))
    resolved_lines = lines.join(
        broadcast_if_small(_resolve_block_starts(lines)), _BLOCK
    )
    state = F.when(F.col("starts_inside"), F.col("inside")).otherwise(F.col("outside"))
    is_complete_record = state["begins"] & ~state["open"]
    resolved_lines = resolved_lines.select(
        *alias_columns(
            file_id="file",
            record_no=F.col("before") + state["begun"] - 1,
            whole=is_complete_record,
        ),
        F.struct("split", "line", "text").alias("piece"),
    ).filter(state["begins"] | state["continues"])
    record_text = F.array_join(F.array_sort(F.collect_list("piece"))["text"], "\n")
    multiline_records = (
        resolved_lines.filter("NOT whole")
        .groupBy("file_id", "record_no")
        .agg(record_text)
    )
    records = (
        resolved_lines.filter("whole")
        .select("file_id", "record_no", "piece.text")
        .union(multiline_records)
    )
    return records.withColumn("record", F.regexp_replace("text", r"\r\z", "")).drop(
        "text"
    )


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path")


def _parse_lines_speculatively(spark: SparkSession, path: str) -> DataFrame:
    """Compute each line's parser state for a block starting ``outside`` and ``inside`` quotes.

    Each state holds whether the line ``begins`` or ``continues`` a record, whether it leaves a
    quote ``open``, and the running count of records started in the block (``begun``).
    """
    text = F.col("value")
    has_quote = text.contains('"')
    lines = spark.read.text(path, lineSep="\n").select(
        *alias_columns(
            file=_file_id(),
            split="_metadata.file_block_start",
            line=F.monotonically_increasing_id(),
            text=text,
            opens=has_quote & text.rlike(_ENDS_IN_QUOTES),
            stays=~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES),
        )
    )
    lines = lines.withColumn("block", F.expr(f"line DIV {BLOCK_LINES}"))
    block_window = Window.partitionBy(*_BLOCK).orderBy("line")
    lines = _with_quote_states(lines, block_window)
    states = {}
    for name in _CASES:
        continues_record = F.col(name)
        begins_record = ~continues_record & ~F.col("text").isin("", "\r")
        record_count = F.count_if(begins_record).over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        ends_in_quotes = F.when(continues_record, F.col("stays")).otherwise(
            F.col("opens")
        )
        state = alias_columns(
            begins=begins_record,
            continues=continues_record,
            open=ends_in_quotes,
            begun=record_count,
        )
        states[name] = F.struct(*state)
    return lines.select(*_BLOCK, "line", "text", *alias_columns(**states))


def _with_quote_states(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Add whether each row starts in quotes, for initial states ``outside`` and ``inside``.

    A row ends in quotes if it starts outside and ``opens`` is true, or inside and ``stays`` is
    true. Each row therefore resets the state to a known value, toggles it or leaves it unchanged.
    The current state is the value of the last reset with all later toggles applied.
    """
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("opens")
    stays = F.col("stays")
    flipped = F.col("flipped")
    transitions = transitions.withColumn(
        "flipped", F.count_if(opens & ~stays).over(preceding_rows) % 2 == 1
    )
    last_reset = F.last(
        F.when(opens == stays, opens != flipped), ignorenulls=True
    ).over(preceding_rows)
    states = {
        name: F.coalesce("fixed", F.lit(initial_state)) != flipped
        for name, initial_state in _CASES.items()
    }
    return transitions.withColumn("fixed", last_reset).withColumns(states)


def _resolve_block_starts(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``starts_inside``) and record offset (``before``)."""
    end_state_columns = {
        "opens": "outside.open",
        "stays": "inside.open",
        "from_outside": "outside.begun",
        "from_inside": "inside.begun",
    }
    blocks = lines.groupBy(*_BLOCK).agg(
        *(F.max_by(v, "line").alias(k) for k, v in end_state_columns.items())
    )
    file_window = Window.partitionBy("file").orderBy("split", "block")
    blocks = _with_quote_states(blocks, file_window).withColumnRenamed(
        "outside", "starts_inside"
    )
    record_count = F.expr("IF(starts_inside, from_inside, from_outside)")
    record_offset = F.sum(record_count).over(file_window) - record_count
    return blocks.select(*_BLOCK, "starts_inside", record_offset.alias("before"))
