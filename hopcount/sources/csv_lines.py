"""CSV records from object content stored one physical line per row.

An object's content is its lines in ``line_no`` order, each followed by a
newline. A CSV record normally is one line, but a quoted field may hold a
newline, so a record can span several lines; lines that are empty or hold
only spaces or tabs outside quotes are not records.

Whether a line starts inside a quoted field depends on all lines before it in
the same object. A quote opens a field only at the field's start, so a line is
read for both cases, starting outside and inside quotes: it keeps the state,
swaps it, or ends in one state either way. Such effects can be composed, and
one object may hold a large share of all lines, so the state is computed as a
two-level scan instead of one window per object:

1. lines are cut into chunks of at most ``chunk_lines`` consecutive line
   numbers; a window per ``(object_id, chunk)`` gives in-chunk running values;
2. one summary row per chunk is scanned per object (a small table) to give
   each chunk its incoming quote state and the number of records before it;
3. the chunk offsets are joined back and combined with the in-chunk values.

No task ever holds more than one chunk of one object, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_LINES = 1 << 17

# A comma and the CSV field after it: a quoted field (``""`` is an escaped
# quote, text after the closing quote belongs to the field; without one it
# reaches to the end) or unquoted text up to the next comma. Possessive
# quantifiers keep long fields from recursing.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*|\z)|[^,]*)'

# Within quotes; then whole fields with their commas and a quoted field that the line leaves open.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
LEFT_OPEN = rf'(?:(?:"{QUOTED_TEXT}"[^,]*+|(?!")[^,]*+),)*+"{QUOTED_TEXT}\z'


def leaves_open() -> Column:
    """A line that starts outside quotes ends inside a quoted field."""
    return F.col("line").contains('"') & F.col("line").rlike("^" + LEFT_OPEN)


def _stays_open() -> Column:
    """A line that starts inside quotes ends inside a quoted field, the same or a later one."""
    return ~F.col("line").contains('"') | F.col("line").rlike(rf'^{QUOTED_TEXT}(?:\z|"[^,]*+,{LEFT_OPEN})')


def _with_state(rows: DataFrame, keys: list[str], order: str, ends: tuple[str, str], states: tuple[str, str]) -> DataFrame:
    """Adds the quote state (1 inside) before each row, for either state before
    the first row of its group. ``ends``: the row's own end state for either start."""
    outside, inside = map(F.col, ends)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.when((outside == 1) & (inside == 0), 1).otherwise(0)
    rows = rows.select("*", F.coalesce(F.sum(swaps).over(before), F.lit(0)).alias("_swaps"))
    fixed = F.last(F.when(outside == inside, F.struct(outside.alias("state"), F.col("_swaps").alias("swaps"))), ignorenulls=True)
    rows = rows.select("*", fixed.over(before).alias("_fixed"))
    since = (F.col("_fixed.state") + F.col("_swaps") - F.col("_fixed.swaps")) % 2
    return rows.select("*", F.coalesce(since, F.col("_swaps") % 2).alias(states[0]),
                       F.coalesce(since, (F.col("_swaps") + 1) % 2).alias(states[1])).drop("_swaps", "_fixed")


def spaces_only() -> Column:
    return F.col("line").rlike(r"^[ \t]*\z")


def quote_profile(lines: DataFrame) -> DataFrame:
    """Per object, from one aggregation over its lines: whether any line that
    starts outside quotes leaves a field open (only then can one span lines), its line
    count, its empty or spaces-only lines, and its first other line."""
    return lines.groupBy("object_id").agg(
        F.max(leaves_open()).alias("has_open_quotes"),
        F.count(F.lit(1)).alias("physical_lines"),
        F.count(F.when(spaces_only(), 1)).alias("space_lines"),
        F.min(F.when(~spaces_only(), F.col("line_no"))).alias("first_line_no"))


def _split(lines: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of objects without open quotes (with their first non-blank line
    number), and lines of the other objects."""
    plain = lines.join(profile.where(~F.col("has_open_quotes")).select("object_id", "first_line_no"),
                       "object_id")
    quoted = lines.join(profile.where("has_open_quotes").select("object_id"), "object_id", "left_semi")
    return plain, quoted


class LineScan(NamedTuple):
    """What is known of objects before their records are read: one small row
    per object, and one per chunk of the objects with open quotes."""

    profile: DataFrame
    chunks: DataFrame


def scan_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
               keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> LineScan:
    """Scan of all objects in ``lines``. ``keep`` may store its two small tables,
    so that later steps don't repeat the passes over the lines."""
    profile = keep(quote_profile(lines))
    return LineScan(profile, keep(chunk_states(_split(lines, profile)[1], chunk_lines)))


def object_stats(scan: LineScan) -> DataFrame:
    """Per object: physical, blank and continuation lines, records and records
    spanning lines (the columns of :func:`line_stats`).

    In an object where no line leaves a quoted field open, every line starts
    outside quotes, so its counts come straight from the quote profile. Those of
    other objects are summed over their chunks.
    """
    plain = scan.profile.where(~F.col("has_open_quotes")).select(
        "object_id", "physical_lines", F.col("space_lines").alias("blank_lines"),
        (F.col("physical_lines") - F.col("space_lines")).alias("parsed_records"),
        F.lit(0).cast("long").alias("continuation_lines"), F.lit(0).cast("long").alias("multiline_records"))
    # A record left open by the object's last line spans no other line.
    spanning = F.sum("opened") - F.max_by("opened_last", "_chunk")
    quoted = scan.chunks.groupBy("object_id").agg(
        F.sum("lines").alias("physical_lines"), F.sum("blank").alias("blank_lines"),
        F.sum("starts").alias("parsed_records"), F.sum("inside").alias("continuation_lines"),
        spanning.alias("multiline_records"))
    return plain.unionByName(quoted)


def record_texts(lines: DataFrame, scan: LineScan, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Record texts without positions, of the objects in the scan's profile:
    ``object_id, is_first, text``.

    ``is_first`` marks each object's first record (a header where the file has
    one). Objects without open quotes need no line scan: each non-blank
    line is one record.
    """
    plain, quoted = _split(lines, scan.profile)
    simple = (plain.where(~spaces_only())
              .select("object_id", (F.col("line_no") == F.col("first_line_no")).alias("is_first"),
                      F.col("line").alias("text")))
    spanning = (records(annotate_lines(quoted, chunk_lines, scan.chunks))
                .select("object_id", (F.col("record_no") == 1).alias("is_first"), "text"))
    return simple.unionByName(spanning)


def _within_chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Running values within each chunk, for either quote state before it:
    ``_l0, _l1`` the state before a line, ``_s0, _s1`` the records started so far."""
    base = lines.select("*", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long").alias("_chunk"),
                        leaves_open().cast("int").alias("_e0"), _stays_open().cast("int").alias("_e1"), spaces_only().alias("_sp"))
    in_chunk = Window.partitionBy("object_id", "_chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _with_state(base, ["object_id", "_chunk"], "line_no", ("_e0", "_e1"), ("_l0", "_l1")).select(
        "*",
        F.sum(F.when((F.col("_l0") == 0) & ~F.col("_sp"), 1).otherwise(0)).over(upto).alias("_s0"),
        F.sum(F.when((F.col("_l1") == 0) & ~F.col("_sp"), 1).otherwise(0)).over(upto).alias("_s1"),
        F.row_number().over(in_chunk).alias("_i"))


def chunk_states(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per chunk: the quote state it starts in (``_p``), the records and
    lines before it (``_b``, ``_lb``), and its counts: ``lines``, ``blank``,
    ``starts`` of records, lines that start ``inside`` quotes, record starts that
    leave a field open (``opened``), and whether its last line is one (``opened_last``)."""
    names = ("end", "blank", "starts", "inside", "opened", "opened_last")

    # The chunk's values for one incoming state. The grouping keys match the
    # windows' partitioning.
    def summary(state: int) -> list[Column]:
        inside = F.col(f"_l{state}") == 1
        opened = (~inside & (F.col("_e0") == 1)).cast("long")
        values = (F.max_by(F.when(inside, F.col("_e1")).otherwise(F.col("_e0")), "line_no"),
                  F.count(F.when(~inside & F.col("_sp"), 1)), F.max(f"_s{state}"), F.count(F.when(inside, 1)),
                  F.sum(opened), F.max_by(opened, "line_no"))
        return [value.alias(f"{name}{state}") for name, value in zip(names, values)]

    chunks = (_within_chunks(lines, chunk_lines).groupBy("object_id", "_chunk")
              .agg(*summary(0), *summary(1), F.count(F.lit(1)).alias("lines")))
    entered = _with_state(chunks, ["object_id"], "_chunk", ("end0", "end1"), ("_p", "_unused")).select(
        "object_id", "_chunk", "_p", "lines",
        *[F.when(F.col("_p") == 0, F.col(f"{n}0")).otherwise(F.col(f"{n}1")).alias(n) for n in names[1:]])
    prior = Window.partitionBy("object_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return entered.select("*", F.coalesce(F.sum("starts").over(prior), F.lit(0)).alias("_b"),
                          F.coalesce(F.sum("lines").over(prior), F.lit(0)).alias("_lb"))


def annotate_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                   chunks: DataFrame | None = None) -> DataFrame:
    """Per-line CSV state. ``chunks`` holds the lines' chunk states if they are known.

    Input columns: ``object_id, line_no, line`` (other columns are kept).
    Added columns:

    * ``in_quote`` – the line starts inside a quoted field (a continuation);
    * ``blank`` – the line starts outside quotes and is empty or spaces/tabs;
    * ``is_start`` – the line starts a record;
    * ``ends_open`` – a quoted field is still open at the end of the line;
    * ``record_no`` – 1-based position of the record the line belongs to
      (blank lines carry the number of the preceding record);
    * ``line_pos`` – 1-based position of the line in its object.
    """
    chunks = chunks if chunks is not None else chunk_states(lines, chunk_lines)
    start = F.when(F.col("_p") == 0, F.col("_l0")).otherwise(F.col("_l1"))
    joined = _within_chunks(lines, chunk_lines).join(
        chunks.select("object_id", "_chunk", "_p", "_b", "_lb"), ["object_id", "_chunk"])
    return joined.select(
        *lines.columns,
        (start == 1).alias("in_quote"),
        ((start == 0) & F.col("_sp")).alias("blank"),
        ((start == 0) & ~F.col("_sp")).alias("is_start"),
        (F.when(start == 0, F.col("_e0")).otherwise(F.col("_e1")) == 1).alias("ends_open"),
        (F.col("_b") + F.when(F.col("_p") == 0, F.col("_s0")).otherwise(F.col("_s1"))).cast("long").alias("record_no"),
        (F.col("_lb") + F.col("_i")).cast("long").alias("line_pos"))


def line_stats(annotated: DataFrame) -> DataFrame:
    """Per object: physical lines, blank lines, records, continuation lines and
    records spanning several lines. Objects without lines have no row."""
    return (annotated.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("physical_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("is_start"), 1)).alias("parsed_records"),
        F.count(F.when(F.col("in_quote"), 1)).alias("continuation_lines"),
        F.count_distinct(F.when(F.col("in_quote"), F.col("record_no"))).alias("multiline_records"),
    ))


def records(annotated: DataFrame) -> DataFrame:
    """One row per CSV record: ``object_id, record_no, text`` where text is the
    record's physical lines joined by newlines.

    Single-line records (the common case) need no regrouping. Only lines of
    records that span lines are grouped by ``(object_id, record_no)``; such a
    group holds the lines of one record.
    """
    single = (annotated.where(F.col("is_start") & ~F.col("ends_open"))
              .select("object_id", "record_no", F.col("line").alias("text")))
    spanning = (annotated
                .where((F.col("is_start") & F.col("ends_open")) | F.col("in_quote"))
                .groupBy("object_id", "record_no")
                .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
                .select("object_id", "record_no",
                        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text")))
    return single.unionByName(spanning)


def split_fields(text: str | Column) -> Column:
    """Raw CSV fields of a record (quotes still in place)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), t), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Cell text of one raw field: outer quotes removed and ``""`` read as ``"``."""
    body = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"', 1)
    tail = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    closed = field.rlike(r'(?s)^"(?:[^"]++|"")*+"')
    quoted = F.when(closed, F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)) \
        .otherwise(F.replace(F.substring(field, 2, 1 << 30), F.lit('""'), F.lit('"')))
    return F.when(field.startswith('"'), quoted).otherwise(field)


def cells(text: str | Column) -> Column:
    """Unquoted cell texts of a record, in field order."""
    return F.transform(split_fields(text), unquote)


def field_count(text: str | Column) -> Column:
    """Number of CSV fields in a record; a comma inside quotes does not split."""
    return F.size(split_fields(text)).cast("long")
