"""Parse XML reports of monthly inflation and the key rate.

Spark's ``xpath`` functions fail the job on a single malformed document, and ``from_xml`` requires
records at a fixed depth. An Arrow UDF therefore validates each document and extracts its records,
whose fields are then parsed with ``from_xml``.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    col,
    exists,
    from_xml,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from fundgauge.functions.dates import period_start_text
from fundgauge.functions.text import WHITE_SPACE
from fundgauge.sources.schemas import MACRO_FIELDS, RESPONSE_KEY

# XML tags for the result, a monthly record, and the record's children in MACRO_FIELDS order.
RESULT_TAG = "InflationXMLResult"
RECORD_TAG = "RI"
FIELD_TAGS = ("DTS", "KeyRate", "infVal", "AimVal")


def decode_reports(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``records``, and a ``rejection`` reason if invalid.

    A report without a result element is accepted with no records and a ``warning``. A report whose
    records are ignored because they are namespaced also gets a warning.
    """
    has_body = isnull("error") & isnotnull("body")
    extracted_df = responses.select(
        *RESPONSE_KEY,
        has_body.alias("has_body"),
        _extract_xml_records(when(has_body, col("body"))).alias("found"),
    )
    field_texts = transform("found.records", _extract_field_texts)
    dated_records = F.filter(field_texts, lambda fields: fields[0].isNotNull())
    rejection = (
        when(~col("has_body"), "no answer")
        .when(isnull("records"), "malformed XML")
        .when(exists("records", lambda record: record["period"].isNull()), "bad period")
    )
    warning = (
        when(isnotnull("rejection"), None)
        .when(col("found.ignored") > 0, "records in a namespace")
        .when(size("records") == 0, "no records")
    )
    return (
        extracted_df.withColumn("records", transform(dated_records, _build_raw_record))
        .withColumn("rejection", rejection)
        .select(*RESPONSE_KEY, "rejection", warning.alias("warning"), "records")
    )


def extract_macro_rows(reports: DataFrame) -> DataFrame:
    """Explode the records of accepted decoded reports into rows of the raw macro table."""
    accepted_df = reports.filter(isnull("rejection"))
    return accepted_df.select(inline("records"), col("fetched_at").alias("ingested_at"))


def _build_raw_record(texts: Column) -> Column:
    values = [period_start_text(texts[0]), texts[1], texts[2], texts[3]]
    return struct(*(value.alias(name) for value, name in zip(values, MACRO_FIELDS)))


def _extract_field_texts(record: Column) -> Column:
    """Return the trimmed text of the first child with each tag, or null if missing or blank."""
    schema = ", ".join(f"{tag} array<string>" for tag in FIELD_TAGS)
    children = from_xml(record, schema, {"excludeAttribute": "true"})
    first_values = array(*(get(children[tag], 0) for tag in FIELD_TAGS))
    trimmed_values = transform(first_values, lambda text: btrim(text, lit(WHITE_SPACE)))
    return transform(trimmed_values, lambda text: when(text != "", text))


def _extract_xml_records(body: Column) -> Column:
    """Extract ``records`` as XML and the ``ignored`` count; both are null for a malformed body."""

    # Nested so they are pickled by value and executors do not need this package installed.
    def find_by_local_name(parent, name):
        return [
            element
            for element in parent.iter()
            if element.tag.rpartition("}")[2] == name
        ]

    def extract_records(document):
        try:
            results = find_by_local_name(
                ElementTree.fromstring(document or ""), RESULT_TAG
            )
            elements = find_by_local_name(results[0], RECORD_TAG) if results else []
            for element in elements:
                element.tail = None
            records = [
                ElementTree.tostring(e, "unicode")
                for e in elements
                if e.tag == RECORD_TAG
            ]
        except (ElementTree.ParseError, RecursionError):
            return None, None
        return records, len(elements) - len(records)

    @arrow_udf("records array<string>, ignored int")
    def extract_records_udf(documents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"records": pa.list_(pa.string()), "ignored": pa.int32()}
        )
        return pa.array(list(map(extract_records, documents.to_pylist())), result_type)

    return extract_records_udf(body)
