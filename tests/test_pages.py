"""HTML extraction: the per-page helper and its Spark wrapper, on pages written here."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from sightings import schemas
from sightings.sources import html_text
from sightings.sources import pages as page_src

PAGE = """<html><body><h2>Group</h2>
<table class="legend"><tr><td>Ditch</td><td>Gate</td></tr></table>
<table><thead><tr><th>Address</th><th>Start</th></tr></thead>
<tbody>
<tr><td>  1 A &amp; B&nbsp;St </td><td>07:00</td></tr>
<tr><th>header only</th></tr>
<tr><td><span class="a">2 <b>Nested</b> Rd</span></td><td>x</td></tr>
<tr><td>3 First<br>Line</td></tr>
</tbody>
<tr><td>4 Direct Row</td></tr>
</table>
<script>var x = '<td>not an address</td>';</script></body></html>"""


def test_address_table_rows():
    assert html_text.address_cells(PAGE) == [" 1 A & B\xa0St ", "2 Nested Rd", "3 First\nLine", "4 Direct Row"]


def test_no_matching_table_gives_no_rows():
    assert html_text.address_cells("<table><tr><td>Ditch</td></tr></table>") == []


def test_browser_rendering_trims_and_hides():
    page = '<table><tr><th>ADDRESS</th></tr><tr><td>  5 Oak <span style="display:none">x</span> </td></tr></table>'
    assert html_text.address_cells(page, browser=True) == ["5 Oak"]


def test_option_values():
    page = '<mat-option value="1"> A </mat-option><p>x</p><mat-option> B &amp; C</mat-option><mat-option value="">D</mat-option>'
    assert html_text.option_texts(page) == [(" A ", "1"), (" B & C", None), ("D", "")]


def test_spark_extraction_carries_capture_columns(spark):
    t = dt.datetime(2026, 1, 5, 1, 0)
    caps = spark.createDataFrame(
        [(1, 1, "schedule", "7", PAGE, t), (2, 1, "schedule", "8", None, t), (3, 1, "listing", None, '<mat-option value="7">G</mat-option>', t)],
        schemas.CAPTURES,
    )
    rows = page_src.html_table_rows(caps).orderBy("pos").collect()
    assert [(r.seq, r.group_id, r.pos) for r in rows] == [(1, "7", 0), (1, "7", 1), (1, "7", 2), (1, "7", 3)]
    assert rows[0].observed_at == t
    opts = page_src.html_option_rows(caps).collect()
    assert [(o.seq, o.pos, o.text, o.value) for o in opts] == [(3, 0, "G", "7")]


def test_stray_end_tag_in_a_cell_keeps_the_rows():
    # A deliberately broken page: the first cell closes a div that was opened around the table.
    page = "<div><table><tr><th>Address</th></tr><tr><td>1 A St</div></td></tr><tr><td>2 B St</td></tr></table></div>"
    assert html_text.address_cells(page) == ["1 A St", "2 B St"]


def test_browser_breaks_lines_at_blocks_and_keeps_hidden_first_cells():
    page = (
        "<table><tr><th>Address</th></tr><tr><td><div>2 B St</div><div>Gate 3</div></td><td>x</td></tr>"
        "<tr><td hidden>3 C St</td><td>07:00</td></tr></table>"
    )
    assert html_text.address_cells(page, browser=True) == ["2 B St\nGate 3", ""]


def test_rows_of_tables_nested_in_the_body_count():
    head = "<table><thead><tr><td>Address</td></tr></thead><tbody>"
    in_cell = "<tr><td>1 A St<table><tr><td>2 B St</td></tr></table></td></tr>"
    assert html_text.address_cells(f"{head}{in_cell}</tbody></table>") == ["1 A St2 B St", "2 B St"]
    in_header_cell = "<tr><th>x<table><tr><td>3 C St</td><td>y</td></tr></table></th><td>z</td></tr>"
    assert html_text.address_cells(f"{head}{in_header_cell}</tbody></table>") == ["3 C St", "3 C St"]
    own_head = "<tr><td>4 D St<table><thead><tr><td>5 E St</td></tr></thead></table></td></tr>"
    assert html_text.address_cells(f"{head}{own_head}</tbody></table>") == ["4 D St5 E St", "5 E St"]


def test_rows_outside_the_body_do_not_count():
    page = (
        "<table><thead><tr><td>Address<table><tr><td>a</td></tr></table></td></tr></thead>"
        "<tr><td>1 A St</td></tr><tfoot><tr><td>Total</td></tr></tfoot></table><table><tr><td>2 B St</td></tr></table>"
    )
    assert html_text.address_cells(page) == ["1 A St"]


def test_cells_leave_in_batches_of_few_pages():
    """A worker's memory depends on a few pages, not on how many Spark sends at once."""
    n = 100
    html = "<table><tbody><tr><td>Address</td></tr><tr><td>1 Elm</td></tr></tbody></table>"  # made up for the test
    batch = pa.RecordBatch.from_pydict(
        {"seq": list(range(n)), "run_id": [1] * n, "group_id": ["g"] * n, "html": [html] * n, "observed_at": [None] * n}
    )
    found = [b.column("seq").to_pylist() for b in page_src._cells(False)(iter([batch]))]
    assert max(len(set(seqs)) for seqs in found) <= page_src.PAGES_AT_ONCE < n
    assert [seq for seqs in found for seq in seqs] == [seq for seq in range(n) for _ in range(2)]
