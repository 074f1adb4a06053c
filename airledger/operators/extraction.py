"""Extract values and records from a table of HTML pages.

Each page is parsed once, in the task that reads it, so the raw HTML is never shuffled.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, arrow_udf, inline, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from airledger.functions import markup, selectors
from airledger.functions.selectors import Field, select_values

# Pickle the parser modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(selectors)


def parse_pages(
    pages: DataFrame,
    page_fields: Mapping[str, Field],
    container: str | None = None,
    record_fields: Mapping[str, Field] | None = None,
) -> DataFrame:
    """Replace ``html`` with ``n_records``, a string per page field and an array per record field.

    A record is an element that matches ``container`` and is not nested in another such element. The
    arrays hold one value per record, in document order.
    """
    page_fields, record_fields = dict(page_fields), dict(record_fields or {})
    result_type = pa.struct(
        {
            "n_records": pa.int64(),
            **dict.fromkeys(page_fields, pa.string()),
            **dict.fromkeys(record_fields, pa.list_(pa.string())),
        }
    )

    @arrow_udf(from_arrow_type(result_type))
    def parse_html(html: pa.Array) -> pa.Array:
        extracted = [
            select_values(page.as_py(), page_fields, container, record_fields)
            for page in html
        ]
        return pa.array(extracted, result_type)

    # Wrap the UDF in a generator so predicate pushdown cannot duplicate its evaluation.
    return pages.select("*", inline(array(parse_html("html")))).drop("html")


def explode_records(parsed: DataFrame, record_fields: Sequence[str]) -> DataFrame:
    """Explode the arrays from :func:`parse_pages` into one row per record, with a zero-based ``pos``."""
    page_columns = [
        name for name in parsed.columns if name not in (*record_fields, "n_records")
    ]
    records = posexplode(arrays_zip(*record_fields)).alias("pos", "_record")
    return parsed.select(*page_columns, records).select(
        *page_columns, "pos", "_record.*"
    )


def page_text(pages: DataFrame, paths: Mapping[str, Sequence[str]]) -> DataFrame:
    """Extract the text at each named path, returning one row per page."""
    fields = {name: Field(path) for name, path in paths.items()}
    return parse_pages(pages, fields).drop("n_records")


def page_records(
    pages: DataFrame, container: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Extract the text and attributes in ``fields``, returning one row per ``container`` element."""
    return explode_records(parse_pages(pages, {}, container, fields), list(fields))
