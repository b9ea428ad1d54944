"""Infer the fields and types of raw feeds to detect schema drift."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    md5,
    posexplode,
    struct,
    unhex,
    when,
)

from tickflow.functions.csv_text import csv_fields
from tickflow.functions.fields import read_date, read_price, read_text, read_whole
from tickflow.functions.json_text import (
    outline,
    build_string_schema,
    with_columns_evaluated_once,
    with_json_object,
)
from tickflow.operators.replies import SERIES_KEY
from tickflow.session import pin

_DELIVERY_KEY = ("feed", "ingest_date")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

# CSV value counters in the order they are checked, each mapped to the type it implies.
_CSV_TYPE_BY_COUNTER = {
    "n_whole": "bigint",
    "n_decimal": "decimal",
    "n_date": "date",
    "n_text": "string",
}


def infer_json_fields(documents: DataFrame) -> DataFrame:
    """Count documents per feed, ingestion date, key path and JSON type, with the date each field was first seen.

    ``documents`` has ``feed``, ``ingest_date``, ``payload`` and a ``document_id`` shared by duplicates.
    Only strict JSON objects are counted. Objects are traversed recursively, arrays are not, and the
    date keys of a daily series collapse into one field, ``*``. Documents are reduced to their shapes.
    Only a shape hash is shuffled with each document ID, and each distinct shape is traversed once.
    """
    valid_documents = with_json_object(
        documents, "_object", col("payload"), build_string_schema(["_"])
    ).filter("_object IS NOT NULL")
    with_shape = with_columns_evaluated_once(
        valid_documents, shape=outline(col("payload"))
    )
    # Emit two rows per document: an occurrence row, and a shape row that is deduplicated within each task.
    is_occurrence = col("is_sighting")
    deduplicated = pin(
        with_shape.withColumn("shape_id", unhex(md5("shape")))
        .withColumn("is_sighting", explode(array(lit(True), lit(False))))
        .select(
            "shape_id",
            *[
                when(is_occurrence, col(name)).alias(name)
                for name in (*_DELIVERY_KEY, "document_id")
            ],
            when(~is_occurrence, col("shape")).alias("shape"),
        )
        .distinct()
    )
    shape_counts = (
        deduplicated.filter("shape IS NULL")
        .groupBy(*_DELIVERY_KEY, "shape_id")
        .agg(count("document_id").alias("n"))
    )
    shapes = deduplicated.filter("shape IS NOT NULL").select("shape_id", "shape")
    field_key = ["field_path", "json_type"]
    return (
        shapes.mapInArrow(
            _extract_shape_fields,
            "shape_id binary, field_path string, json_type string",
        )
        .join(shape_counts, "shape_id")
        .groupBy(*_DELIVERY_KEY, *field_key)
        .agg(F.sum("n").alias("n_documents"))
        .withColumn(
            "first_seen",
            F.min("ingest_date").over(Window.partitionBy("feed", *field_key)),
        )
    )


def _extract_shape_fields(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"shape_id": pa.binary(), "field_path": pa.string(), "json_type": pa.string()}
    )
    for batch in batches:
        records = [
            {
                "shape_id": shape_id.as_py(),
                "field_path": path.encode(errors="replace"),
                "json_type": json_type,
            }
            for shape_id, shape in zip(batch["shape_id"], batch["shape"])
            for path, json_type in _extract_json_fields(json.loads(shape.as_py()))
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _extract_json_fields(document: dict) -> set[tuple[str, str]]:
    fields, stack = set(), [("", document)]
    while stack:
        prefix, node = stack.pop()
        in_series = node is document.get(SERIES_KEY)
        for key, value in node.items():
            path = prefix + ("*" if in_series else key)
            fields.add((path, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack.append((f"{path}/", value))
    return fields


def infer_csv_columns(csv_files: DataFrame) -> DataFrame:
    """Return the file count, value counts by type and most common type per ingestion date and column name.

    ``csv_files`` has one row per file, with ``ingest_date``, ``header`` and ``lines``. Malformed lines
    are skipped, and only the first column with a duplicate header name is counted.
    """
    # Prepend a null sentinel line to represent the file, so header-only files are counted too.
    lines = with_columns_evaluated_once(csv_files, names=col("header")).select(
        "ingest_date",
        "names",
        explode(concat(array(lit(None).cast("string")), "lines")).alias("line"),
    )
    is_sentinel = col("line").isNull()
    valid_lines = with_columns_evaluated_once(
        lines, cells=csv_fields(col("line"))
    ).filter(is_sentinel | (array_size("cells") == array_size("names")))
    column_name = col("column_name")
    position = col("place")
    cells = valid_lines.select(
        "*", posexplode("names").alias("place", "column_name")
    ).filter(
        (column_name != "") & (array_position("names", column_name) == position + 1)
    )
    cell = get("cells", position)
    category = (
        when(is_sentinel, "n_files")
        .when(read_text(cell).isNull(), "n_missing")
        .when(read_whole(cell).isNotNull(), "n_whole")
        .when(read_price(cell).isNotNull(), "n_decimal")
        .when(read_date(cell).isNotNull(), "n_date")
        .otherwise("n_text")
    )
    counts = (
        with_columns_evaluated_once(cells, kind=category)
        .groupBy("ingest_date", "column_name")
        .agg(
            *[
                count_if(col("kind") == counter).alias(counter)
                for counter in ("n_files", "n_missing", *_CSV_TYPE_BY_COUNTER)
            ]
        )
    )
    type_candidates = [
        struct(
            col(counter).alias("n"),
            lit(order).alias("order"),
            lit(data_type).alias("type"),
        )
        for order, (counter, data_type) in enumerate(_CSV_TYPE_BY_COUNTER.items())
    ]
    return counts.withColumn("usual_type", greatest(*type_candidates)["type"])
