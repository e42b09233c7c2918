"""Parse envelopes: classify their payloads and unpack records, lines, images and e-mails.

Every operator works row by row, so it supports both batch and streaming DataFrames. None of them
deduplicates redelivered envelopes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    inline_outer,
    lit,
    map_entries,
    map_keys,
    map_values,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mailsieve.functions import json_text, text
from mailsieve.functions.binding import let, optimizer_barrier
from mailsieve.functions.labels import encode_label

# Maps each e-mail column to its source field in a record.
EMAIL_FIELDS = {"subject": "feature0", "message": "feature1", "ham_spam": "feature2"}

# Up to nine digits without leading zeros: a record key, or the numeric suffix of a field name.
_POSITION = "(0|[1-9][0-9]{0,8})"


def parse_records(payload: Column) -> Column:
    """Parse the payload as a map; return null unless it is a JSON object mapping unique row numbers to objects."""

    def validate_records(records: Column) -> Column:
        keys = map_keys(records)
        is_valid = (
            forall(
                keys, lambda key: json_text.as_string(key).rlike(rf"\A{_POSITION}\z")
            )
            & forall(map_values(records), lambda record: record.isNotNull())
            & (size(array_distinct(keys)) == size(keys))
        )
        return when(is_valid, records)

    return when(
        json_text.starts_with_bracket(payload, "{"),
        let(json_text.parse_nested_objects(payload), validate_records),
    )


def classify(envelopes: DataFrame) -> DataFrame:
    """Add ``status`` (blank, empty, records, lines or malformed), ``n_entries`` and ``records``."""
    payload = col("payload")
    records = col("records")
    lines = col("lines")
    status = (
        when(text.is_blank(payload), "blank")
        .when(json_text.is_empty_container(payload), "empty")
        .when(records.isNotNull(), "records")
        .when(lines.isNotNull(), "lines")
        .otherwise("malformed")
    )
    n_entries = coalesce(array_size(map_keys(records)), array_size(lines), lit(0))
    return (
        envelopes.select(
            "*",
            optimizer_barrier(
                records=parse_records(payload),
                lines=json_text.parse_string_array(payload),
            ),
        )
        .withColumns({"status": status, "n_entries": n_entries})
        .drop("lines")
    )


def count_emails(records: Column) -> Column:
    """Count the records in an envelope that are labelled ham or spam."""
    labelled = F.filter(
        map_values(records),
        lambda record: encode_label(_email_text(record, "ham_spam")).isNotNull(),
    )
    return coalesce(array_size(labelled), lit(0))


def unpack_records(envelopes: DataFrame) -> DataFrame:
    """Explode to one row per record, replacing the envelope's content with ``row_no`` and ``record``.

    Uses the ``records`` column if ``classify`` has added it; otherwise parses ``payload``.
    """
    records = (
        col("records")
        if "records" in envelopes.columns
        else parse_records(col("payload"))
    )
    return (
        envelopes.select("*", explode(records).alias("row_no", "record"))
        .withColumn("row_no", json_text.as_string(col("row_no")).cast("int"))
        .drop("payload", "records")
    )


def unpack_fields(envelopes: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode records of any width to one row per field, with ``field_name`` and ``cell``.

    With ``keep_empty``, a record without fields produces one row in which both are null.
    """
    record = col("record")
    names = map_keys(record)
    fields = map_entries(record)
    deduplicated_fields = F.filter(
        reverse(fields),
        lambda field, index: array_position(reverse(names), field["key"]) == index + 1,
    )
    unique_fields = when(size(array_distinct(names)) == size(names), fields).otherwise(
        deduplicated_fields
    )
    return (
        unpack_records(envelopes)
        .select(
            "*", inline_outer(unique_fields) if keep_empty else inline(unique_fields)
        )
        .withColumns(
            {
                "field_name": json_text.as_string(col("key")),
                "cell": json_text.as_text(col("value")),
            }
        )
        .drop("record", "key", "value")
    )


def unpack_emails(envelopes: DataFrame) -> DataFrame:
    """Return one row per record, with its raw ``subject``, ``message`` and ``ham_spam``."""
    columns = {name: _email_text(col("record"), name) for name in EMAIL_FIELDS}
    return unpack_records(envelopes).withColumns(columns).drop("record")


def is_email(record: Column) -> Column:
    """Check whether a record has exactly the three e-mail fields, regardless of their values."""
    names = transform(map_keys(record), lambda key: json_text.as_string(key))
    return sort_array(array_distinct(names)) == lit(sorted(EMAIL_FIELDS.values()))


def unpack_lines(envelopes: DataFrame) -> DataFrame:
    """Explode line envelopes to one row per line: ``line_no`` and ``line_text`` without its trailing LF."""
    lines = posexplode(json_text.parse_string_array(col("payload"))).alias(
        "line_no", "line_text"
    )
    return (
        envelopes.select("*", lines)
        .withColumn("line_text", regexp_replace("line_text", r"\n\z", ""))
        .drop("payload")
    )


def unpack_images(envelopes: DataFrame) -> DataFrame:
    """Return one row per labelled image: ``layout`` (flat or nested), ``label`` and flattened ``pixels``."""
    record = col("record")
    img = json_text.get_field(record, "img")
    pixels = when(img.isNull(), _flat_pixels(record)).otherwise(
        json_text.as_flat_ints(img, depth=3)
    )
    valid_images = F.filter(
        array(pixels), lambda image: forall(image, lambda pixel: pixel.isNotNull())
    )
    return (
        unpack_records(envelopes)
        .withColumn("layout", when(img.isNull(), "flat").otherwise("nested"))
        .withColumn(
            "label", let(json_text.get_field(record, "label"), json_text.as_int)
        )
        .filter(col("label").isNotNull())
        .withColumn("pixels", explode(valid_images))
        .drop("record")
    )


def may_contain_images(payload: Column) -> Column:
    """Pre-filter on a literal or possibly escaped ``label`` key, to avoid parsing most non-image envelopes."""
    return payload.contains('"label"') | payload.contains("\\u006")


def _email_text(record: Column, name: str) -> Column:
    return json_text.as_text(json_text.get_field(record, EMAIL_FIELDS[name]))


def _flat_pixels(record: Column) -> Column:
    """Return the values of ``feature0`` to ``featureN``, or null unless those are exactly the non-label fields."""

    def parse_pixel_field(field: Column, index: Column) -> Column:
        feature_no = regexp_extract(
            json_text.as_string(field["key"]), rf"\Afeature{_POSITION}\z", 1
        )
        return struct(
            nullif(feature_no, lit("")).cast("int").alias("number"),
            index.alias("place"),
            json_text.as_int(field["value"]).alias("pixel"),
        )

    def deduplicate_keep_last(fields: Column) -> Column:
        return F.filter(
            fields,
            lambda field, index: coalesce(
                get(fields, index + 1)["number"] != field["number"], lit(True)
            ),
        )

    def get_pixels_if_contiguous(fields: Column) -> Column:
        return when(
            fields["number"] == sequence(lit(0), size(fields) - 1), fields["pixel"]
        )

    pixel_fields = F.filter(
        map_entries(record), lambda field: json_text.as_string(field["key"]) != "label"
    )
    return let(
        let(
            sort_array(transform(pixel_fields, parse_pixel_field)),
            deduplicate_keep_last,
        ),
        get_pixels_if_contiguous,
    )
