"""Parse a DataFrame of HTML pages into rows. Each task processes its partition in Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, posexplode, size, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from chartlake.operators.constraints import any_null
from chartlake.runtime import limit_arrow_batches
from chartlake.sources.markup import Page

# Target bytes of HTML parsed at a time per task. The resulting Python objects are several times larger.
_SLICE_BYTES = 2**20
_CELL_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("table_no", "row_no")]
    + [(name, pa.string()) for name in ("table_class", "cell_class", "cell_text")]
)


@dataclass(frozen=True)
class TableLayout:
    """Describes which HTML tables and cells to extract records from.

    `cells` maps each cell's CSS class to an output field. The first `header_rows` rows are skipped per page
    (not per table), regardless of their content.
    """

    table_class: str
    cells: Mapping[str, str]
    first_table_only: bool = False
    header_rows: int = 1

    @property
    def fields(self) -> list[str]:
        return list(self.cells.values())

    def missing_cells(self) -> Column:
        """Return the comma-separated CSS classes of a record's missing cells."""
        return concat_ws(
            ",",
            *[when(isnull(field), css_class) for css_class, field in self.cells.items()]
        )

    def incomplete_records(self) -> Column:
        """Count the records in a parsed page that have at least one missing cell."""
        return size(
            F.filter(
                "records",
                lambda record: any_null([record[field] for field in self.fields]),
            )
        )


def parse_records(pages_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Replace the `html` column with a `records` array in document order, retaining pages with no records.

    Missing cells become null and empty cells become ''.
    """

    def extract_records(page: Page) -> list[tuple]:
        rows = page.records(
            layout.table_class, list(layout.cells), layout.first_table_only
        )
        return list(rows)[layout.header_rows :]

    return _scan_pages(
        pages_df,
        extract_records,
        pa.struct([(field, pa.string()) for field in layout.fields]),
    )


def explode_records(parsed_df: DataFrame, position_col: str = "row_no") -> DataFrame:
    """Explode `records` into one row per record, with the page columns and a 1-based position within the page."""
    page_cols = [name for name in parsed_df.columns if name != "records"]
    exploded_df = parsed_df.select(
        *page_cols, posexplode("records").alias(position_col, "record")
    )
    return exploded_df.select(
        *page_cols, (col(position_col) + 1).alias(position_col), "record.*"
    )


def extract_cells(pages_df: DataFrame) -> DataFrame:
    """Return one row per `td` in any table, with its innermost table and row, table and cell classes, and text."""
    return explode_records(
        _scan_pages(pages_df, Page.table_cells, _CELL_TYPE), "cell_no"
    )


def _scan_pages(
    pages_df: DataFrame,
    extract: Callable[[Page], list[tuple]],
    record_type: pa.StructType,
) -> DataFrame:
    list_type = pa.list_(record_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            # Dictionary-encode the HTML so redelivered and unchanged pages are parsed only once per slice.
            encoded_html = batch.column("html").dictionary_encode(
                null_encoding="encode"
            )
            records = pa.array(
                [extract(Page(html.as_py())) for html in encoded_html.dictionary],
                list_type,
            )
            yield batch.append_column(
                "records", records.take(encoded_html.indices)
            ).drop_columns("html")
        # Python workers are reused across tasks, and Arrow would otherwise retain the largest slice's memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(pages_df.sparkSession, 2 * _SLICE_BYTES)
    schema = StructType(
        [
            *pages_df.drop("html").schema,
            StructField("records", from_arrow_type(list_type)),
        ]
    )
    return pages_df.mapInArrow(parse_batches, schema)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of whole pages. A slice ends once it reaches `_SLICE_BYTES` or the end of its batch."""
    for batch in batches:
        start = slice_bytes = 0
        for end, page_bytes in enumerate(
            pc.binary_length(batch.column("html")).to_pylist(), start=1
        ):
            slice_bytes += page_bytes or 0
            if slice_bytes >= _SLICE_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, slice_bytes = end, 0
