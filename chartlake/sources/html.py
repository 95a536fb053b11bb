"""Table-row extraction from fetched HTML pages, as a distributed table function.

Spark has no HTML parser (``xpath`` needs well-formed XML), so each partition of the page
table runs the standard library's ``html.parser`` inside ``mapInArrow``: pages go in
as Arrow batches, raw cell rows come out. Everything after extraction (header skip,
completeness rules, numbering, stripping checks) is plain DataFrame work.

Rules, for a table spec (table class, cell classes, first table or all tables):

* rows are the ``tr`` elements inside matching tables, in document order; ``row_ord``
  numbers them from 0 across all matching tables of a page, so a header row is 0;
* a class matches when it is one token of the element's class list (``"odd pos"`` holds
  ``pos``);
* a cell is the first ``td`` of the row with that class; its text is all descendant
  text joined with no separator, entities decoded, stripped of the whitespace set;
* a missing cell is null; an empty cell is ``''``;
* a table inside a cell adds its rows after the row that holds it, which keeps its later cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import WHITESPACE
from chartlake.operators.partitioning import spread

#: Pages that one task parses, and those whose rows it holds at a time.
PAGES_PER_TASK, PAGES_AT_ONCE = 2000, 50


@dataclass(frozen=True)
class TableSpec:
    table_class: str
    cells: tuple[tuple[str, str], ...]  # (class, output column) in output order
    first_table_only: bool = False

    @property
    def columns(self) -> list[str]:
        return [c for _, c in self.cells]


# Cell classes of an album row and of a chart catalogue row, in column order.
ALBUM_TABLE = TableSpec(
    "albumlist",
    (("pos", "pos"), ("aat", "artist"), ("att", "title"), ("ayr", "year"), ("ach", "entries")),
)
CHART_TABLE = TableSpec(
    "chartlist",
    (("nam", "name"), ("sta", "period_covered"), ("max", "max_pos"), ("ent", "num_entries"),
     ("reg", "region"), ("typ", "type"), ("des", "description")),
    first_table_only=True,
)


def _classes(attrs) -> set[str]:
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


class _RowCollector(HTMLParser):
    def __init__(self, spec: TableSpec):
        super().__init__(convert_charrefs=True)
        self.spec = spec
        self.wanted = {cls for cls, _ in spec.cells}
        self.tables: list[bool] = []  # stack: is each open table a matching one
        self.done = False  # first-table-only and that table has closed
        self.seen_match = False
        self.rows: list[dict[str, list[str]]] = []  # text pieces by cell class, in order of their start tags
        # The open row and its open cells, for each open table: a cell may hold a table of its own.
        self.open: list[tuple[dict[str, list[str]] | None, list[list[str]]]] = [(None, [])]

    def _inside_match(self) -> bool:
        return not self.done and any(self.tables)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            match = self.spec.table_class in _classes(attrs)
            if match and self.spec.first_table_only and self.seen_match:
                match = False
            if match:
                self.seen_match = True
            self.tables.append(match)
            self.open.append((None, []))
        elif tag == "tr" and self._inside_match():
            self.rows.append({})
            self.open[-1] = (self.rows[-1], [])
        elif tag == "td" and self.open[-1][0] is not None:
            text: list[str] = []
            self.open[-1][1].append(text)
            # A row also holds the cells of tables inside it.
            for row, _ in self.open:
                if row is not None:
                    for c in self.wanted & _classes(attrs):
                        row.setdefault(c, text)

    def handle_endtag(self, tag):
        if tag == "td" and self.open[-1][1]:
            self.open[-1][1].pop()
        elif tag == "tr":
            self.open[-1] = (None, [])
        elif tag == "table" and self.tables:
            self.open.pop()
            was_match = self.tables.pop()
            if was_match and self.spec.first_table_only:
                self.done = True

    def handle_data(self, data):
        for _, cells in self.open:
            for text in cells:
                text.append(data)

    def result(self) -> list[dict[str, str]]:
        self.close()
        return [{c: "".join(text).strip(WHITESPACE) for c, text in row.items()} for row in self.rows]


def parse_rows(html: str | None, spec: TableSpec) -> list[list[str | None]]:
    """Raw cell rows of one page: one list per ``tr``, cells in spec order, missing as None."""
    if not html:
        return []
    collector = _RowCollector(spec)
    collector.feed(html)
    return [[r.get(cls) for cls, _ in spec.cells] for r in collector.result()]


def extract_rows(pages: DataFrame, spec: TableSpec, id_col: str = "page_id", html_col: str = "html",
                 carry: Sequence[str] = ()) -> DataFrame:
    """Explode each page into its raw table rows: ``id, *carry, row_ord, *cells``.

    ``row_ord`` starts at 0 on each page and runs across all matching tables.
    """
    carry = list(carry)
    in_cols = [id_col, *carry, html_col]
    # Parsing is CPU-bound Python work per page.
    src = spread(pages.select(*in_cols), PAGES_PER_TASK)
    out_fields = [src.schema[c] for c in [id_col, *carry]]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    ddl += ", row_ord int, " + ", ".join(f"`{c}` string" for c in spec.columns)
    keys = [id_col, *carry]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                some = batch.slice(start, PAGES_AT_ONCE)
                parsed = [parse_rows(page, spec) for page in some.column(html_col).to_pylist()]
                page = pa.array([i for i, rows in enumerate(parsed) for _ in rows], pa.int32())
                row_ord = pa.array([i for rows in parsed for i in range(len(rows))], pa.int32())
                cells = [pa.array([row[c] for rows in parsed for row in rows], pa.string()) for c in range(len(spec.columns))]
                yield pa.RecordBatch.from_arrays([*(some.column(k).take(page) for k in keys), row_ord, *cells],
                                                 names=[*keys, "row_ord", *spec.columns])

    return src.mapInArrow(run, ddl)


def missing_cells(spec: TableSpec) -> "F.Column":
    """Comma-joined classes of the spec's cells that are null in a row, in spec order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(cls)) for cls, c in spec.cells])


def is_complete(spec: TableSpec) -> "F.Column":
    """True when a row has every cell of the spec (an empty cell counts as present)."""
    cond = None
    for _, c in spec.cells:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond
