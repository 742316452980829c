"""Readers for CSV seed files. Schemas are never inferred, and one malformed record rejects the whole file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint, new_scratch_path
from shopwright.sources.shop import Sources
from shopwright.storage.contract import RejectedWrite

CENTER_SCHEMA = "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE"
CENTER_SEED_FILE = "centers_new.csv"

# Matches either a quoted field (captured to preserve it) or the carriage return of a CRLF line ending.
_CARRIAGE_RETURN_OUTSIDE_QUOTES = r'("[^"]*")|\r(?=\n)'

# Valid field formats. Spark's parser alone would accept unclosed quotes and numbers such as 1.5d or 0x1p3.
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"\r\n][^,\r\n]*+'
_NUMERIC_FIELD_PATTERNS = {
    "bigint": r"[-+]?\d++",
    "double": r" *+[-+]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?|NaN|Inf(?:inity)?) *+",
}


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the CSV files under `path`, returning `file_path`, `accepted` and the columns of `schema`.

    A file is rejected if its header does not exactly match the schema, or if it contains a record with the
    wrong field count, an unparseable value, an unclosed quote, or a line ending other than LF or CRLF.
    A rejected file produces a single row with null data columns.
    """
    columns = StructType.fromDDL(schema).names
    file_path = F.col("_metadata.file_path").alias("file_path")
    parsed_df = spark.read.csv(
        path,
        f"{schema}, _malformed STRING",
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="_malformed",
        recursiveFileLookup=True,
    )
    # Spark validates only the columns that a query reads, so checkpoint to parse all of them once.
    records_df = checkpoint(parsed_df.select(file_path, "*"))
    raw_text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    malformed_df = raw_text_df.where(
        ~_is_well_formed(StructType.fromDDL(schema))
    ).select(file_path)
    rejected_df = (
        records_df.where(F.col("_malformed").isNotNull())
        .select("file_path")
        .union(malformed_df)
        .distinct()
    )
    accepted_df = lookup_join(records_df, rejected_df, "file_path", "left_anti")
    return accepted_df.select(
        "file_path", F.lit(True).alias("accepted"), *columns
    ).unionByName(
        rejected_df.withColumn("accepted", F.lit(False)), allowMissingColumns=True
    )


def read_csv_texts(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse (`file_name`, `csv_text`) rows with `read_csv_files`, keying the result by `file_name`."""
    spark = files_df.sparkSession
    scratch_path = new_scratch_path(spark, "csv_files")
    # Partition by a hash of the file name, since names may contain characters that are unsafe in paths.
    keyed_df = files_df.withColumn("file_key", F.md5("file_name"))
    normalized_text = F.regexp_replace(
        "csv_text", _CARRIAGE_RETURN_OUTSIDE_QUOTES, "$1"
    )
    keyed_df.select("file_key", normalized_text.alias("value")).write.partitionBy(
        "file_key"
    ).text(scratch_path)
    parsed_df = read_csv_files(spark, scratch_path, schema)
    records_df = parsed_df.withColumn(
        "file_key", F.regexp_extract("file_path", r"file_key=(\w+)/[^/]+$", 1)
    )
    return (
        keyed_df.select("file_name", "file_key")
        .join(records_df, "file_key")
        .drop("file_key", "file_path")
    )


def center_seed(sources: Sources, required: bool = False) -> DataFrame:
    """Read the manually maintained seed of distribution centers not yet in the source system.

    If the file is missing or malformed, return no rows, or raise RejectedWrite when `required` is set.
    """
    seed_file_df = sources["center_csv_files"].where(
        F.col("file_name") == CENTER_SEED_FILE
    )
    if required and seed_file_df.isEmpty():
        raise RejectedWrite(f"{CENTER_SEED_FILE} is missing")
    parsed_df = checkpoint(read_csv_texts(seed_file_df, CENTER_SCHEMA))
    if required and not parsed_df.where(~F.col("accepted")).isEmpty():
        raise RejectedWrite(f"{CENTER_SEED_FILE} is malformed")
    return parsed_df.where("accepted").drop("file_name", "accepted")


def _is_well_formed(schema: StructType) -> Column:
    """Check that the `value` column contains the expected header followed only by valid records and blank lines."""
    numeric_patterns = (
        _NUMERIC_FIELD_PATTERNS.get(field.dataType.simpleString()) for field in schema
    )
    record_pattern = ",".join(
        f'(?:"(?:{p})?"|{p})?' if p else f"(?:{_TEXT_FIELD_PATTERN})?"
        for p in numeric_patterns
    )
    return F.col("value").rlike(
        rf"\A\Q{','.join(schema.names)}\E(?:\r?\n(?:{record_pattern})?(?=\r?\n|\z))*+\z"
    )
