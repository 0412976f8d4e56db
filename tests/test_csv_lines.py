"""CSV records rebuilt from object lines: counting, multi-line fields, cells."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import lines_frame
from hopcount.sources import csv_lines as C


def parse(spark, texts, chunk_lines=C.DEFAULT_CHUNK_LINES):
    ann = C.annotate_lines(lines_frame(spark, texts), chunk_lines)
    recs = C.records(ann).withColumn("cells", C.cells("text")).withColumn("n", C.field_count("text"))
    return {oid: [(r.text, list(r.cells), r.n) for r in
                  sorted(recs.where(F.col("object_id") == oid).collect(), key=lambda r: r.record_no)]
            for oid in texts}


def test_blank_and_space_lines_are_not_records(spark):
    out = parse(spark, {1: "1,a\n\n   \n2,b\n\n", 2: ",\n   ,\n1,a\n"})
    assert [t for t, _, _ in out[1]] == ["1,a", "2,b"]
    assert [c for _, c, _ in out[2]] == [["", ""], ["   ", ""], ["1", "a"]]


def test_quoted_newline_and_escaped_quote(spark):
    out = parse(spark, {1: '1,"x\ny"\n2,"q""r,s"\n'})
    assert [c for _, c, _ in out[1]] == [["1", "x\ny"], ["2", 'q"r,s']]
    assert out[1][0][0] == '1,"x\ny"'


def test_a_quote_within_an_unquoted_field_is_text(spark):
    out = parse(spark, {1: '1,19" wheel,3\n2,b,4\n3,c,5\n', 2: '1,a"\n2,"x"y"\nz",3" "\n4,"p\nq"r,s"\n5,t\n'}, chunk_lines=20)
    assert [c for _, c, _ in out[1]] == [["1", '19" wheel', "3"], ["2", "b", "4"], ["3", "c", "5"]]
    assert len(C.object_stats(C.scan_lines(lines_frame(spark, {1: '1,19" wheel,3\n2,b,4\n3,c,5\n'}))).where("parsed_records = 3").collect()) == 1


def test_a_quote_never_closed_takes_the_rest_of_the_file(spark):
    out = parse(spark, {1: 'x,"abc,def', 2: 'x,y\nz,"a""b\n\nc,d\ne', 3: 'x,"', 4: 'x,"a,'})
    assert [c for _, c, _ in out[1]] == [["x", "abc,def"]]
    assert [c for _, c, _ in out[2]] == [["x", "y"], ["z", 'a"b\n\nc,d\ne']] and [c for _, c, _ in out[3]] == [["x", ""]]
    assert [c for _, c, _ in out[4]] == [["x", "a,"]]


def test_field_counts_of_ragged_rows(spark):
    out = parse(spark, {1: "1,a,b,c\n2\n3,c\n"})
    assert [n for _, _, n in out[1]] == [4, 1, 2]


def test_line_stats_and_positions(spark):
    ann = C.annotate_lines(lines_frame(spark, {7: 'h,x\n\n1,"a\n\nb"\n2,c\n'}), chunk_lines=2)
    s = C.line_stats(ann).collect()[0]
    assert (s.physical_lines, s.blank_lines, s.parsed_records, s.continuation_lines, s.multiline_records) \
        == (6, 1, 3, 2, 1)
    assert sorted(r.line_pos for r in ann.collect()) == [1, 2, 3, 4, 5, 6]


def brute_force_records(text):
    """Brute-force records: Python's csv reader over the whole text, blank
    records dropped."""
    out = []
    for row in csv.reader(io.StringIO(text)):
        if not row or (len(row) == 1 and row[0].strip(" \t") == ""):
            continue
        out.append(row)
    return out


cell = st.text(alphabet='ab ,"\n', max_size=5)


def render(rows, bare=False, unclosed=None):
    """CSV text. With ``bare``, cells whose quotes come after their start stay
    unquoted. ``unclosed`` is the text of a last cell that lacks its closing quote."""
    def plain(c):
        return not any(ch in c for ch in ',"\n') or (bare and not c.startswith('"') and "," not in c and "\n" not in c)

    lines = []
    for row in rows:
        if row is None:
            lines.append(" ")
            continue
        lines.append(",".join(c if plain(c) else '"' + c.replace('"', '""') + '"'
                              for c in row))
    if unclosed is not None:
        lines.append('x,"' + unclosed.replace('"', '""').rstrip("\n"))
    return "\n".join(lines) + ("\n" if unclosed is None else "")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(cell, min_size=2, max_size=3)), min_size=1, max_size=8),
       st.integers(min_value=1, max_value=4), st.booleans(), st.one_of(st.none(), st.text(alphabet='ab ,"\n', max_size=12)))
def test_matches_brute_force_parser_across_chunks(spark, rows, chunk, bare, unclosed):
    text = render(rows, bare, unclosed)
    expected = brute_force_records(text)
    got = parse(spark, {1: text}, chunk_lines=chunk * 10)[1]
    assert [c for _, c, _ in got] == expected


def test_fast_paths_agree_with_line_scan(spark):
    texts = {1: 'h,x\n\n1,"a\n\nb"\n2,c\n', 2: "h,y\n \n3,d\n3,d\n", 4: '"q""x",1\n\t\n', 5: '"open\n'}
    lines = lines_frame(spark, texts)
    ann = C.annotate_lines(lines, chunk_lines=20)
    assert sorted(map(tuple, C.object_stats(C.scan_lines(lines)).collect())) == \
        sorted(map(tuple, C.line_stats(ann).collect()))
    fast = sorted(map(tuple, C.record_texts(lines, C.scan_lines(lines)).collect()))
    full = sorted((r.object_id, r.record_no == 1, r.text) for r in C.records(ann).collect())
    assert fast == full
