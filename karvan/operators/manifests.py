"""Parse the manifests of landed extracts in bulk."""

from pyspark.sql import DataFrame

from karvan.operators.reshape import with_expressions

COMPLETE_STATUS = "EXTRACT_COMPLETE"
SOURCE_VERIFIED = "source_cache"
STAGING_VERIFIED = "staging"

_FIELDS = (
    "batch_id",
    "batch_type",
    "status",
    "extract_query_hash",
    "row_count",
    "source_row_count",
    "last_verified_step",
    "created_at",
    "column_names",
)
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_manifests(files: DataFrame) -> DataFrame:
    """Parse each ``manifest_json`` and flag whether its extract can be reused on restart.

    A manifest is ``readable`` only if it is exactly one complete JSON object. A field of the wrong type becomes
    null without affecting the other fields.
    """
    # The parser stops after the first value. Append a sentinel object: if it parses, there was no trailing content.
    json_with_sentinel = (
        """concat('[', manifest_json, ',{"seal":"', md5(manifest_json), '"}]')"""
    )
    schema = f"array<struct<seal string, {', '.join(f'{name} variant' for name in _FIELDS)}>>"
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    is_single_object = "size(objects) = 2 and get(objects, 1).seal = md5(manifest_json)"
    # Parse inside a generator so predicate pushdown doesn't duplicate the from_json call in downstream filters.
    parsed = with_expressions(
        files,
        objects=f"explode(array(from_json({json_with_sentinel}, '{schema}', {strict_options})))",
    )
    parsed = with_expressions(
        parsed, manifest=f"if({is_single_object}, get(objects, 0), null)"
    )
    fields = parsed.selectExpr(
        "batch_id",
        "batch_type",
        "manifest is not null as readable",
        f"{_integer_field_sql('batch_id')} as manifest_batch_id",
        f"{_string_field_sql('batch_type')} as manifest_batch_type",
        f"{_string_field_sql('status')} as status",
        f"{_string_field_sql('extract_query_hash')} as extract_query_hash",
        f"{_integer_field_sql('row_count')} as row_count",
        f"{_integer_field_sql('source_row_count')} as source_row_count",
        f"{_string_field_sql('last_verified_step')} as last_verified_step",
        f"try_cast(regexp_substr({_string_field_sql('created_at')}, r'{_TIMESTAMP_PATTERN}') as timestamp_ltz) as created_at",
        "array_size(try_cast(manifest.column_names as array<variant>)) as column_count",
    )
    is_verified = f"last_verified_step in ('{SOURCE_VERIFIED}', '{STAGING_VERIFIED}')"
    is_reusable = f"(status = '{COMPLETE_STATUS}' and extract_query_hash != '' and {is_verified}) is true"
    return with_expressions(fields, reusable=is_reusable)


def _string_field_sql(field: str) -> str:
    return f"if(schema_of_variant(manifest.{field}) = 'STRING', string(manifest.{field}), null)"


def _integer_field_sql(field: str) -> str:
    return f"if(schema_of_variant(manifest.{field}) = 'BIGINT', bigint(manifest.{field}), null)"
