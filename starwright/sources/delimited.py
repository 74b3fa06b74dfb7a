"""Reading delimited extracts by a declared schema, keeping rejects.

The extracts are comma-separated with a header line and CRLF line ends;
a field holding a comma, quote, CR or LF is quoted (quotes doubled inside),
null is an empty unquoted field and the empty string a quoted empty field.
Values must arrive exactly as delivered, so:

* ``lineSep`` is CRLF and ``multiLine`` is on, so a quoted CR or CR+LF
  inside a field survives unchanged (without an explicit separator the
  parser rewrites a quoted CR+LF to LF);
* ``nullValue`` is a character that never occurs, so only an empty
  *unquoted* field is null and a quoted empty field stays the empty string;
* blanks are never trimmed.

A line that does not parse under the declared types is kept aside with its
file name and text (``mode=PERMISSIVE`` and a corrupt-record column), so
one bad line never stops a load. ``multiLine`` makes each file one task;
a large extract should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
# Never present in the extracts; only an empty unquoted field becomes null.
NULL_MARKER = "\u0000"


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse delimited files at ``path`` by ``schema``.

    Columns are matched by the names in the header, in any order; columns
    that are not declared are left out. A missing name is an error, and so is
    a file whose header differs from that of the others.

    Returns the declared columns plus ``_rejected`` (boolean),
    ``_source_file`` and ``_line`` (the raw text; both null on good rows).
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("lineSep", "\r\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    header = reader.csv(path).columns
    if missing := [f.name for f in schema.fields if f.name not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    declared = {f.name: f for f in schema.fields}
    fields = [declared.get(c, StructField(c, StringType())) for c in header]
    raw = reader.schema(StructType([*fields, StructField(CORRUPT, StringType())])).csv(path)
    rejected = F.col(CORRUPT).isNotNull()
    return raw.select(
        *[F.col(f.name) for f in schema.fields],
        rejected.alias("_rejected"),
        F.when(rejected, F.input_file_name()).alias("_source_file"),
        F.col(CORRUPT).alias("_line"),
    )
