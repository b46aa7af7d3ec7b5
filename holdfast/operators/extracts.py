"""Parse and audit the CSV extracts delivered by billing offices.

The input has one row per line of a file and follows the ``extract_lines`` table schema.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize, with_columns_evaluated_once
from holdfast.functions.csv_text import parse_csv_fields
from holdfast.functions.numbers import NUMBER_PARSERS
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import first_per_key, last_per_key
from holdfast.schema import CUSTOMER_COLUMNS, CUSTOMER_TYPES

REJECTION_COLUMNS = ("file_name", "line_no", "reason", "line_text")
LINES_PER_CHUNK = 1024

_NUMBER_FIELDS = {
    name: NUMBER_PARSERS[dtype]
    for name, dtype in CUSTOMER_TYPES.items()
    if dtype in NUMBER_PARSERS
}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Parse and validate the header of each file that has a first line.

    Reports whether the header contains exactly the customer columns, and the position of each.
    """
    expected = F.lit(list(CUSTOMER_COLUMNS))
    header_names = F.col("names")
    missing_count = F.size(F.array_except(expected, header_names))
    extra_count = F.size(
        F.filter(header_names, lambda name: ~F.array_contains(expected, name))
    )
    first_lines = lines.filter("line_no = 1").select(
        "file_name", "line_id", "line_text"
    )
    headers = with_columns_evaluated_once(
        first_per_key(first_lines, ["file_name"], ["line_id"]),
        names=F.coalesce(parse_csv_fields(F.col("line_text")), F.array()),
    )
    header_summary = headers.select(
        "file_name",
        ((missing_count == 0) & (F.size(header_names) == len(CUSTOMER_COLUMNS))).alias(
            "header_ok"
        ),
        missing_count.alias("absent_columns"),
        extra_count.alias("extra_columns"),
        F.transform(
            expected, lambda n: F.array_position(header_names, n).cast("int")
        ).alias("places"),
    )
    return materialize(header_summary)


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Parse each line and set its ``verdict``: ``header``, ``empty``, ``sound`` or ``quarantined``.

    Valid (``sound``) lines get typed customer columns, matched by header name. Quarantined lines
    get a ``reason``; if a file has no valid header or no extract date, all of its data lines are
    quarantined. Lines are not shuffled unless there are too many files to broadcast their headers.
    """
    headers = parse_file_headers(lines) if headers is None else headers
    valid_headers = headers.filter("header_ok").select("file_name", "places")
    joined = join_dimension(lines, valid_headers, "file_name", spread_by="line_no")
    tokenized = with_columns_evaluated_once(
        joined, fields=parse_csv_fields(F.col("line_text"))
    )
    raw_fields = tokenized.selectExpr(
        *lines.columns,
        "places IS NOT NULL AS header_ok",
        "array_size(fields) AS field_count",
        *[
            f"nullif(get(fields, places[{index}] - 1), '') AS {name}"
            for index, name in enumerate(CUSTOMER_COLUMNS)
        ],
    )
    parsed_numbers = {
        f"{name}_number": parse(F.col(name)) for name, parse in _NUMBER_FIELDS.items()
    }
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND {name}_number IS NULL THEN 'bad_{name}'"
        for name in _NUMBER_FIELDS
    )
    reason_sql = f"""CASE
        WHEN line_no <= 1 OR line_text = '' THEN NULL
        WHEN NOT header_ok THEN 'bad_header'
        WHEN extract_date IS NULL THEN 'no_extract_date'
        WHEN field_count IS NULL THEN 'bad_quoting'
        WHEN field_count != {len(CUSTOMER_COLUMNS)} THEN 'bad_field_count'
        {invalid_number_cases} END"""
    verdict_sql = """CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN reason IS NULL THEN 'sound'
        ELSE 'quarantined' END"""
    typed_columns = [
        f"{n}_number AS {n}" if n in _NUMBER_FIELDS else n for n in CUSTOMER_COLUMNS
    ]
    return (
        with_columns_evaluated_once(raw_fields, **parsed_numbers)
        .selectExpr(*lines.columns, *typed_columns, f"{reason_sql} AS reason")
        .withColumn("verdict", F.expr(verdict_sql))
    )


def validate_data_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed data lines, treating a missing customer ID as a rejection ``reason``.

    Only rejected lines retain their ``line_text``.
    """
    reason_sql = (
        "if(verdict = 'sound' AND customer_id IS NULL, 'no_customer_id', reason)"
    )
    return (
        parse_lines(lines)
        .filter("verdict IN ('sound', 'quarantined')")
        .withColumn("reason", F.expr(reason_sql))
        .withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))
    )


def get_latest_lines(
    valid_lines: DataFrame,
    key: Sequence[str] = ("customer_id",),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the latest line for each key, ordered by extract date and then delivery time.

    A correction supersedes its original, but a late-arriving file never overrides a newer extract.
    If an ``earlier`` result is given, the lines are upserted into it. Incoming lines win ties,
    which handles files that were modified in place.
    """
    recency_columns = ["extract_date", "delivered_at", "line_id", "file_name"]
    columns = dict.fromkeys([*CUSTOMER_COLUMNS, *key, *recency_columns])
    rows = valid_lines.filter("customer_id IS NOT NULL").selectExpr(
        *columns, "true AS is_new"
    )
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("is_new", F.lit(False)))
    return last_per_key(rows, key, [*recency_columns, "is_new"]).drop("is_new")


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's header validation results, line counts by verdict, and checksum."""
    headers = parse_file_headers(lines)
    line_counts = (
        parse_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(verdict != 'header') AS data_lines"),
            F.expr("count_if(verdict = 'empty') AS empty_lines"),
            F.expr("count_if(verdict = 'sound') AS sound_lines"),
            F.expr("count_if(verdict = 'quarantined') AS rejected_lines"),
        )
    )
    header_defaults = {
        "header_ok": False,
        "absent_columns": len(CUSTOMER_COLUMNS),
        "extra_columns": 0,
    }
    audited = (
        headers.drop("places")
        .join(line_counts, "file_name", "right")
        .fillna(header_defaults)
    )
    return audited.join(compute_file_checksums(lines), "file_name")


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute the MD5 checksum of each file, with every line terminated by a line feed.

    Partial MD5 digests cannot be merged. Lines are therefore sorted and concatenated into chunks
    in parallel, and only the hashing itself runs in a single task for each file, one chunk at a
    time.
    """
    sorted_lines_sql = (
        "sort_array(collect_list(struct(line_no, line_id, line_text))).line_text"
    )
    chunk_sql = f"concat(array_join({sorted_lines_sql}, chr(10)), chr(10))"
    return (
        lines.groupBy("file_name", F.expr(f"line_no div {LINES_PER_CHUNK} AS chunk_no"))
        .agg(F.expr(f"binary({chunk_sql}) AS chunk"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "chunk_no")
        .mapInArrow(_digest_files, "file_name string, content_md5 string")
    )


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["file_name"].to_pylist(), batch["chunk"], strict=True)
    )
    digests = []
    for file_name, file_chunks in groupby(chunks, key=itemgetter(0)):
        digest = hashlib.md5(usedforsecurity=False)
        for _, chunk in file_chunks:
            digest.update(chunk.as_buffer())
        digests.append({"file_name": file_name, "content_md5": digest.hexdigest()})
    if digests:
        yield pa.RecordBatch.from_pylist(digests)
