"""Reading delimited text files that hold broken lines, without failing and without losing count of them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.tables import SCHEMAS, MissingTablesError, table_path

MALFORMED = "malformed"
WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field, NULL if it is empty or can't be read. Dates are yyyy-MM-dd, whole numbers plain digits."""
    if isinstance(kind, T.DateType):
        text = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
    elif isinstance(kind, WHOLE_NUMBERS):
        text = F.when(text.rlike(r"^[+-]?\d+$"), text)
    return F.when(text != "", text).try_cast(kind)


def read_tolerant(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated lines below a line of column names, and mark the ``malformed`` ones.

    A line is malformed when it has more or fewer fields than there are columns, or a date or whole number that
    can't be read; all its columns are NULL then. Unreadable values of other types become NULL and are no fault.
    Nothing is quoted or escaped. ``path`` may be a folder of files that all begin with the column names. Types
    come from ``schema`` by name, and columns it doesn't know are text. Files without any line have no columns.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = lines.where("_metadata.file_block_start = 0").first()
    if header is None:
        return spark.createDataFrame([], T.StructType([T.StructField(MALFORMED, T.BooleanType())]))
    names = header["value"].split(",")
    kinds = {field.name: field.dataType for field in schema}
    fields = F.split("value", ",", -1)
    split = lines.where(F.col("value") != header["value"]).select(fields.alias("_f"))
    typed = {name: _typed(F.get("_f", F.lit(k)), kinds.get(name, T.StringType())) for k, name in enumerate(names)}
    unread = [(F.get("_f", F.lit(k)) != "") & typed[name].isNull() for k, name in enumerate(names)
              if isinstance(kinds.get(name), (T.DateType, *WHOLE_NUMBERS))]
    broken = F.size("_f") != len(names)
    for fault in unread:
        broken = broken | F.coalesce(fault, F.lit(False))
    return (split.withColumn(MALFORMED, broken)
            .select(*[F.when(~F.col(MALFORMED), value).alias(name) for name, value in typed.items()], MALFORMED))


def read_tolerant_tables(spark: SparkSession, folder: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Read ``<name>.csv`` for every name; fail once, naming every file that is missing."""
    frames, missing = {}, []
    for name in names:
        try:
            frames[name] = read_tolerant(spark, table_path(folder, name, "csv"), SCHEMAS[name])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    if missing:
        raise MissingTablesError(missing, folder)
    return frames
