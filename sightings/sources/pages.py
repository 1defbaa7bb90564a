"""Captured pages to rows, with the HTML helper running in Arrow batches on Python workers.

Only the columns the extraction needs are sent to Python; the capture's other columns are
carried by index (`take`) on the Arrow side, never converted to Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightings.session import ship_package
from sightings.sources import html_text

_OPTION_SCHEMA = "seq long, run_id long, pos int, text string, value string, observed_at timestamp"
_CELL_SCHEMA = "seq long, run_id long, group_id string, pos int, text string, observed_at timestamp"
PAGES_AT_ONCE = 32


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same pages in small batches, so that a worker holds the texts of a few pages only."""
    for b in batches:
        for start in range(0, b.num_rows, PAGES_AT_ONCE):
            yield b.slice(start, PAGES_AT_ONCE)


def _options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in _few(batches):
        idx, pos, text, value = [], [], [], []
        for i, page in enumerate(b.column("html").to_pylist()):
            if page is None:
                continue
            for k, (t, v) in enumerate(html_text.option_texts(page)):
                idx.append(i)
                pos.append(k)
                text.append(t)
                value.append(v)
        take = pa.array(idx, type=pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                b.column("seq").take(take),
                b.column("run_id").take(take),
                pa.array(pos, type=pa.int32()),
                pa.array(text, type=pa.string()),
                pa.array(value, type=pa.string()),
                b.column("observed_at").take(take),
            ],
            names=["seq", "run_id", "pos", "text", "value", "observed_at"],
        )


def _cells(browser: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _few(batches):
            idx, pos, text = [], [], []
            for i, page in enumerate(b.column("html").to_pylist()):
                if page is None:
                    continue
                for k, t in enumerate(html_text.address_cells(page, browser=browser)):
                    idx.append(i)
                    pos.append(k)
                    text.append(t)
            take = pa.array(idx, type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("seq").take(take),
                    b.column("run_id").take(take),
                    b.column("group_id").take(take),
                    pa.array(pos, type=pa.int32()),
                    pa.array(text, type=pa.string()),
                    b.column("observed_at").take(take),
                ],
                names=["seq", "run_id", "group_id", "pos", "text", "observed_at"],
            )

    return run


def html_option_rows(captures: DataFrame) -> DataFrame:
    """One row per mat-option of each listing capture, in page order.

    Columns: seq, run_id, pos (0-based), text (rendered, untrimmed), value (NULL if the
    attribute is absent, '' if empty), observed_at. Failed captures give no rows.
    """
    pages = captures.where((F.col("kind") == "listing") & F.col("html").isNotNull()).select(
        "seq", "run_id", "html", "observed_at"
    )
    ship_package(captures.sparkSession)
    return pages.mapInArrow(_options, _OPTION_SCHEMA)


def _schedule_pages(captures: DataFrame) -> DataFrame:
    ship_package(captures.sparkSession)
    return captures.where((F.col("kind") == "schedule") & F.col("html").isNotNull()).select(
        "seq", "run_id", "group_id", "html", "observed_at"
    )


def html_table_rows(captures: DataFrame) -> DataFrame:
    """First cell of each body row of the address table in each schedule capture.

    Columns: seq, run_id, group_id, pos (0-based among kept rows), text (rendered,
    untrimmed), observed_at. Pages without a table mentioning 'Address' give no rows.
    """
    return _schedule_pages(captures).mapInArrow(_cells(False), _CELL_SCHEMA)


def browser_rendered_cells(captures: DataFrame) -> DataFrame:
    """Address cells as a browser shows them: like `html_table_rows`, but collapsible
    whitespace at the start and end of each line is removed and hidden elements (the
    `hidden` attribute, inline display:none or visibility:hidden) give no text."""
    return _schedule_pages(captures).mapInArrow(_cells(True), _CELL_SCHEMA)
