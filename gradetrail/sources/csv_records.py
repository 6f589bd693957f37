"""Detect record boundaries in parallel in CSV files whose quoted values may contain line breaks.

A line starts in one of two states: outside a quoted value (0) or inside one (1). Spark splits the
file into blocks of lines. Each block computes its record count and end state for both possible
start states. A prefix scan over one row per block then resolves each block's actual start state.

As in Spark's own reader, only a quote at the start of a value opens it. Any other quote outside a
quoted value is a literal character, as in `a 5" disk`, so counting quotes is not sufficient.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lead,
    lit,
    when,
    zeroifnull,
)

from gradetrail.operators.checks import require_empty, strict_union
from gradetrail.sources.scratch import materialize

_BLOCK_KEYS = ["part", "block"]
_QUOTE_STATES = (0, 1)
_PRECEDING_FRAME = Window.unboundedPreceding, -1

# Match a line that starts a record and ends inside an unclosed quoted value.
_QUOTED_REGEX = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_REGEX = rf'\A(?:(?:{_QUOTED_REGEX}"|(?!"))[^,]*+,)*+{_QUOTED_REGEX}\z'


def _ends(line: Column) -> Column:
    """Return a line's end states as an array indexed by its start state."""
    variants = (line, concat(lit('"'), line))
    end_states = array(
        *(text.rlike(_UNCLOSED_QUOTE_REGEX).cast("int") for text in variants)
    )
    return when(line.contains('"'), end_states).otherwise(lit(list(_QUOTE_STATES)))


def _with_start_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `begins`: the start state of each line or block, indexed by the window's initial state.

    Each transition in `ends` preserves, toggles or resets the state. Only toggles since the last
    reset matter, and the initial state matters only if there has been no reset.
    """
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    toggles = col("turns")
    toggles_at_reset = F.max(when(expr("ends[0] = ends[1]"), toggles)).over(
        preceding_window
    )
    start_states = array(
        *(
            (toggles + coalesce(toggles_at_reset, lit(state))) % 2
            for state in _QUOTE_STATES
        )
    )
    return (
        transitions_df.withColumn(
            "turns", count_if(expr("ends[0] = 1")).over(preceding_window)
        )
        .withColumn("begins", start_states.cast("array<int>"))
        .drop("turns")
    )


def _read_lines_with_states(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with quote states and a running record count (`starts`) per block start state."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
        r"value NOT IN ('', '\r') AS is_filled",
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    record_counts = (
        count_if(expr(f"is_filled AND begins[{s}] = 0")).over(running_window)
        for s in _QUOTE_STATES
    )
    states_df = _with_start_state(
        lines_df.withColumn("ends", _ends(col("line"))), block_window
    )
    return states_df.withColumn("starts", array(*record_counts))


def _resolve_block_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each block's start `state`, preceding record count and `unclosed` quote flag."""
    part_window = Window.partitionBy("part").orderBy("block")
    global_window = Window.orderBy(*_BLOCK_KEYS).rowsBetween(*_PRECEDING_FRAME)
    is_last_block = lead("block").over(part_window).isNull()
    blocks_df = lines_df.groupBy(*_BLOCK_KEYS).agg(
        expr("max_by(array(ends[begins[0]], ends[begins[1]]), serial) AS ends"),
        F.max("starts").alias("starts"),
    )
    return (
        _with_start_state(blocks_df, part_window)
        .withColumn("state", expr("begins[0]"))
        .withColumn("records", expr("starts[state]"))
        .withColumn(
            "earlier",
            zeroifnull(
                F.sum("records").over(part_window.rowsBetween(*_PRECEDING_FRAME))
            ),
        )
        .withColumn("unclosed", is_last_block & expr("ends[state] = 1"))
        .withColumn("header", expr("int(earlier = 0 AND records > 0)"))
        .withColumn(
            "rows_before",
            zeroifnull(F.sum(expr("records - header")).over(global_window)),
        )
        .withColumn("shift", expr("rows_before - header"))
        .select(*_BLOCK_KEYS, "state", "records", "earlier", "shift", "unclosed")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of each non-header `record`, with a global `record_no` across part files.

    Empty lines between records are skipped. An unclosed quoted value fails the job, since it would
    otherwise consume the rest of its part file.
    """
    lines_df = materialize(_read_lines_with_states(spark, path))
    blocks_df = materialize(_resolve_block_states(lines_df))
    unclosed_df = blocks_df.filter("unclosed").selectExpr(
        "part", "shift + records AS record_no"
    )
    require_empty(unclosed_df, f"a quoted value of {path} is never closed")

    body_df = (
        lines_df.join(blocks_df, _BLOCK_KEYS)
        .filter("earlier + starts[state] > 1")
        .withColumn("is_whole", expr("begins[state] = 0 AND ends[0] = 0"))
        .withColumn("record_no", expr("shift + starts[state]"))
    )
    single_line_df = body_df.filter("is_whole AND is_filled").select(
        "record_no", "line"
    )
    multiline_df = (
        body_df.filter("NOT is_whole")
        .groupBy("record_no")
        .agg(
            expr("sort_array(collect_list(struct(block, serial, line))).line AS lines")
        )
        .selectExpr("record_no", r"array_join(lines, '\n') AS line")
    )
    # Like Spark's own reader, normalise the file's line endings to LF inside values too.
    record_expr = r"if(endswith(line, '\r'), replace(left(line, length(line) - 1), '\r\n', '\n'), line)"
    return strict_union(single_line_df, multiline_df).selectExpr(
        "record_no", f"{record_expr} AS record"
    )
