"""CSV deliveries: write a table as a delivery folder and load one back by position.

A delivery is a folder of CSV part files, each with one header line.  Fields
are separated by ``,``; a field is enclosed in ``"`` when it holds a comma,
a quote, a line break or a leading or trailing space, with quotes doubled
inside.  NULL is written as an empty, unenclosed field and empty text as
``""``, and loading keeps the two apart.  Loading skips each file's header
and binds fields to the declared columns by position, never by header name.
Each line is split by its own quotes (``sources.csv_lines``), so large files are
split between tasks, and a damaged line loads nothing and affects no other.
Fields with line breaks need ``multi_line=True``, which reads each part file in
one task; otherwise their lines count as damaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimflow.sources.csv_lines import split_line
from dimflow.spec import TableSpec

# Marks NULL while reading, so that a bare empty field and a quoted empty
# field can be told apart: Spark turns both into NULL under its defaults.
_NULL_SENTINEL = "\u0000dimflow-null\u0000"

#: Holds the text of a line whose number of fields is wrong, and else NULL.
DAMAGED_LINE = "_damaged_line"

# No line holds this, so reading by it gives whole lines.
_NO_SEPARATOR = "\u0000dimflow-line\u0000"


def _field(text: Column) -> Column:
    enclosed = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[",\r\n]|\A\s|\s\z'), enclosed).otherwise(text)


def write_delivery(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV delivery folder at ``path``, every value as text."""
    line = F.concat_ws(",", *[_field(F.col(f"`{c}`").cast("string")) for c in df.columns])
    header = ",".join(df.columns)
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its part file
    df.select(F.when(first, F.concat(F.lit(f"{header}\n"), line)).otherwise(line).alias("value")).write.mode("overwrite").text(path)


def load_delivery(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = False, keep_damaged: bool = False) -> DataFrame:
    """Read a CSV delivery as text columns named by ``spec``, bound by field position.

    Every value is text (NULL for an empty unenclosed field, ``''`` for
    ``""``); the typed load in ``dimflow.sources.typed_load`` converts it.
    ``keep_damaged`` adds the column ``DAMAGED_LINE``, by which that load
    rejects damaged lines.
    """
    reader = spark.read.option("header", "true").option("enforceSchema", "true").option("encoding", "UTF-8").option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if not multi_line:
        lines = reader.schema("_line string").option("sep", _NO_SEPARATOR).option("quote", "").csv(path)
        fields = lines.select("_line", split_line(F.col("_line"), bare_quotes=False).alias("_fields"))
        right = F.coalesce(F.size("_fields") == len(spec.columns), F.lit(False))
        values = [F.when(right, F.get("_fields", F.lit(i))).alias(c.name) for i, c in enumerate(spec.columns)]
        return fields.select(*values, *[F.when(~right, F.col("_line")).alias(DAMAGED_LINE)] * keep_damaged)
    positional = StructType([StructField(f"_c{i}", StringType()) for i in range(len(spec.columns))])
    if keep_damaged:
        positional = positional.add(DAMAGED_LINE, StringType())
    df = (
        reader.schema(positional)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _NULL_SENTINEL)
        .option("emptyValue", "")
        .option("columnNameOfCorruptRecord", DAMAGED_LINE)
        .option("columnPruning", "false")
        .csv(path)
    )
    return df.select(*[F.col(f"_c{i}").alias(c.name) for i, c in enumerate(spec.columns)], *[DAMAGED_LINE] * keep_damaged)
