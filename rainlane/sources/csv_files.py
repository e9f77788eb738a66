"""Read and write CSV files with headers so that values round-trip losslessly.

Quotes are escaped by doubling, whitespace is preserved, an empty field is null and ``""`` is an empty string.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rainlane.sources.csv_records import (
    BLOCK_BYTES,
    column_name,
    read_headers,
    read_records,
)
from rainlane.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any field equal to nullValue as null. Using Unicode non-characters preserves "" as an empty string.
_NULL_SENTINEL = "\ufdd0\ufdd1"

# Files of up to this many blocks fit in a typical partition, so they use Spark's built-in reader.
_BLOCKS_PER_TASK = 4


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows as a folder of CSV files, overwriting any existing table."""
    Folder(rows.sparkSession, path).require_table_or_nothing()
    # Spark's default timestamp format truncates to milliseconds.
    timestamp_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    output_df = rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_cols}
    )
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, normalising column names with :func:`column_name`.

    Values are read as strings unless ``infer_types`` is set. Mismatched headers fail the scan instead of
    misaligning columns. Multiline files are not splittable and are read by one task each; pass
    ``multiline=False`` for large files without embedded line breaks so that Spark can split them.
    """
    df = _csv_reader(spark, multiline).csv(path, inferSchema=infer_types)
    names = [column_name(header) for header in df.columns]
    renames = {
        alias: name for alias, name in (aliases or {}).items() if name not in names
    }
    return df.toDF(*[renames.get(name, name) for name in names])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    aliases: Mapping[str, str] | None = None,
    multiline: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the schema's columns by name rather than position. Values that cannot be cast become null.

    A missing column raises an error. Large ``.csv`` files are read in parallel blocks, even if fields contain
    line breaks. If none do, pass ``multiline=False`` to avoid an extra pass.
    """
    raw_df = scan_csv(spark, path, aliases, multiline)
    if multiline:
        files_df = spark.read.format("binaryFile").load(path).select("path", "length")
        if files_df.agg(
            F.expr(
                f"max(length) > {_BLOCKS_PER_TASK * block_bytes} AND every(path LIKE '%.csv')"
            )
        ).first()[0]:
            raw_df = _scan_in_blocks(files_df, raw_df.columns, block_bytes)
    return _cast_columns(raw_df, to_struct_type(schema))


def read_csv_with_partial_schema(
    spark: SparkSession,
    path: str,
    partial_schema: StructType | str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns, using the types declared in ``partial_schema`` and inferring the rest."""
    raw_df = scan_csv(spark, path, aliases)
    schema = to_struct_type(partial_schema)
    inferred = (
        scan_csv(spark, path, aliases, infer_types=True).schema
        if set(raw_df.columns) - set(schema.names)
        else []
    )
    fields = {field.name: field for field in (*inferred, *schema)}
    return _cast_columns(raw_df, [fields[name] for name in raw_df.columns])


def store_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as CSV and read them back with the original column types."""
    write_csv(rows, path)
    string_schema = StructType(
        [StructField(name, StringType()) for name in rows.columns]
    )
    return _cast_columns(
        _csv_reader(rows.sparkSession, multiline=True).schema(string_schema).csv(path),
        rows.schema,
    )


def parse_record(record: Column, num_fields: int) -> Column:
    """Parse a record's first ``num_fields`` fields into a struct of strings named ``_c0``, ``_c1`` and so on."""
    schema = ", ".join(f"_c{index} string" for index in range(num_fields))
    return F.from_csv(record, schema, _text_options(nullValue=_NULL_SENTINEL))


def to_csv_field(name: str, data_type: str) -> Column:
    """Format a column as a CSV field. Only strings can require quoting, and simple ones skip that step."""
    field = F.col(name).cast("string")
    if data_type == "string":
        field = F.when(
            ~field.rlike(r"\A[\w.-]+\z"), F.to_csv(F.struct(name), _text_options())
        ).otherwise(field)
    return F.coalesce(field, F.lit(""))


def parse_csv_field(field: Column, data_type: DataType) -> Column:
    """Cast a CSV field to ``data_type``, returning null on failure. Integers may be written as ``1982.0``."""
    if isinstance(data_type, IntegralType):
        field = F.when(
            field.contains("."), F.regexp_replace(field, r"\.0* *\z", "")
        ).otherwise(field)
    return field.try_cast(data_type.simpleString())


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _scan_in_blocks(
    files_df: DataFrame, column_names: list[str], block_bytes: int
) -> DataFrame:
    if read_headers(files_df).select("names").distinct().count() > 1:
        raise ValueError("The files' headers disagree")
    fields = parse_record(F.col("record"), len(column_names))
    return (
        read_records(files_df, block_bytes)
        .select(fields.alias("fields"))
        .select("fields.*")
        .toDF(*column_names)
    )


def _text_options(**overrides: str) -> dict[str, str]:
    return {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    } | overrides


def _csv_reader(spark: SparkSession, multiline: bool):
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
    )


def _cast_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    return df.select(
        [
            parse_csv_field(F.col(field.name), field.dataType).alias(field.name)
            for field in fields
        ]
    )
