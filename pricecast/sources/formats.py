"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        schema: StructType | None,
        **options: str
    ) -> DataFrame:
        paths = [paths] if isinstance(paths, str) else list(paths)
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}

PARQUET = FileFormat("parquet")

JSON_LINES = FileFormat(
    "json", write_options={"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}
)

# Nulls are written as empty fields and empty strings as "". By default Spark reads both as null; setting
# nullValue to a sentinel of Unicode noncharacters, which never occur in the files, keeps them distinct.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\ufdd0\ufdd1",
        "enforceSchema": "false",
    },
    write_options={
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so keep them small.
        "maxRecordsPerFile": "250000",
    },
)

# Quotes repeat their addresses and descriptions on every line. The ``CSV`` reader decompresses gzip automatically.
GZIPPED_CSV = replace(CSV, write_options={**CSV.write_options, "compression": "gzip"})

FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON_LINES, CSV)}
