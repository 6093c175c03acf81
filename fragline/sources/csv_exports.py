"""CSV stat exports: reading files into lines, and lines into validated rows.

An export file is a header line and one line per player with ten cells
meant by position.  Exports are dirty (byte-order marks, ``\\r\\n`` endings,
quoted cells, repeated headers, blank lines, lines of the wrong width), so
parsing is done on the raw lines with Spark string functions rather than by
the CSV reader, which cannot report a line's number or its cell count:

* ``read_export_lines`` turns a folder of files into ``file_name, line_no,
  line`` rows.  Large files are read in parts: the lines of each part are
  counted first, and a line's number is its place in its part after the lines
  of all earlier parts of the file (``numbered_lines``);
* ``parse_lines`` strips a leading byte-order mark and one trailing carriage
  return, drops blank lines and headers, splits at commas outside double
  quotes, unquotes cells and counts them;
* ``validated_rows`` keeps lines of exactly ten cells as ten STRING columns
  and ``rejected_lines`` lists the others.

``read_snapshot`` is the analytics reader: header names and inferred types.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fragline.functions.aggregates import nan_to_null
from fragline.schemas import CSV_COLUMNS

HEADER = ",".join(CSV_COLUMNS)
#: The byte-order mark, which some exports begin with.
MARK = "\ufeff"
_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])


def _require_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"CSV export folder not found: {path}")


def read_export_lines(spark: SparkSession, folder: str, glob: str = "**/*.csv") -> DataFrame:
    """Lines of every CSV file under ``folder``: file_name (relative path), line_no, line.

    A line ends at ``\\n`` only.
    """
    _require_folder(spark, folder)
    parts = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob.rsplit("/", 1)[-1])
    return numbered_lines(_located(parts.text(folder, lineSep="\n")), folder)


def stream_export_files(spark: SparkSession, folder: str, max_files_per_trigger: int = None) -> DataFrame:
    """A stream of the lines of CSV files arriving in ``folder``: path, size, part, line.

    Each file comes in one micro-batch, where ``numbered_lines`` numbers its lines.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _located(reader.text(folder))


def _located(lines: DataFrame) -> DataFrame:
    """``lines`` with the file they are from, its size, and where in it their part begins."""
    return lines.select(*(F.col(f"_metadata.file_{c}").alias(name) for c, name in (
        ("path", "path"), ("size", "size"), ("block_start", "part"))), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """Number (path, size, part, line) rows as read: file_name, line_no, line.

    ``file_name`` is the path relative to ``root`` unless the rows already carry one.  One task
    reads a part in order, so the ids it gives tell a line's place in the part.  Only a row per
    part is shuffled to count the lines before it.  Spark's reader drops a byte-order mark; the
    bytes that a file is then short of tell that it had one, and its first line gets it back.
    """
    if "file_name" in lines.columns:
        name = F.col("file_name")
    else:
        name = F.regexp_replace(F.col("path"), "^.*?" + _regex_literal(root.rstrip("/") + "/"), "")
    placed = lines.select("path", "size", "part", name.alias("file_name"), "line", F.monotonically_increasing_id().alias("id"))
    parts = placed.groupBy("path", "size", "part").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    whole = Window.partitionBy("path")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    # The last line end may be missing.
    marked = (F.col("size") - F.sum("bytes").over(whole)).isin(len(MARK.encode()), len(MARK.encode()) - 1)
    begins = parts.select(F.col("path").alias("of"), F.col("part").alias("at"), marked.alias("marked"),
                          (before - F.col("first") + 1).alias("shift"))
    rows = placed.join(begins, (F.col("path") == F.col("of")) & (F.col("part") == F.col("at")))
    number = F.col("id") + F.col("shift")
    return rows.select("file_name", number.cast("int").alias("line_no"),
                       F.when(F.col("marked") & (number == 1), F.concat(F.lit(MARK), "line")).otherwise(F.col("line")).alias("line"))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and split export lines.

    Adds ``kind`` (blank, header or data), ``cells`` (the unquoted cells, an
    empty cell as NULL) and ``n_cells``.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\r\z", "")
    df = lines.withColumn("_clean", text)
    is_header = (F.col("line_no") == 1) | (F.lower(F.col("_clean")) == HEADER)
    kind = (F.when(F.col("_clean") == "", F.lit("blank"))
             .when(is_header, F.lit("header"))
             .otherwise(F.lit("data")))
    raw_cells = F.split(F.col("_clean"), _OUTSIDE_QUOTES, -1)
    df = df.withColumn("kind", kind).withColumn("_raw_cells", raw_cells)

    def unquote(c):
        inner = F.regexp_replace(F.regexp_extract(c, '^"(.*)"$', 1), '""', '"')
        value = F.when(c.rlike('^".*"$'), inner).otherwise(c)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return (df.withColumn("cells", F.transform(F.col("_raw_cells"), unquote))
              .withColumn("n_cells", F.size("_raw_cells").cast("int"))
              .drop("_clean", "_raw_cells"))


def validated_rows(lines: DataFrame) -> DataFrame:
    """Data lines of exactly ten cells: line_id, file_name, line_no and the ten STRING cells."""
    parsed = parse_lines(lines).where((F.col("kind") == "data") & (F.col("n_cells") == 10))
    keys = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    return parsed.select(*keys, *[F.col("cells")[i].alias(c) for i, c in enumerate(CSV_COLUMNS)])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a number of cells other than ten."""
    parsed = parse_lines(lines).where((F.col("kind") == "data") & (F.col("n_cells") != 10))
    keys = [c for c in ("line_id", "file_name", "line_no") if c in lines.columns]
    return parsed.select(*keys, "n_cells", "line")


def read_stats_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's read of a CSV folder: explicit ten-column string schema, header
    skipped, columns by position; lines of another width go to ``_corrupt_record``."""
    _require_folder(spark, folder)
    schema = T.StructType(STRING_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").csv(folder))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A CSV snapshot for analytics: column names from a header, types inferred from the data.

    Every file loses its own header, however it is spelled, and so do headers repeated
    inside a file.  A column is BIGINT or DOUBLE when all its values read as such.
    """
    _require_folder(spark, path)
    rows = spark.read.option("header", True).csv(path)
    header = ",".join(rows.columns[:len(CSV_COLUMNS)]).lower()
    rows = rows.where(F.lower(F.concat_ws(",", *(F.col(f"`{c}`") for c in rows.columns[:len(CSV_COLUMNS)]))) != header)
    texts = [f.name for f in rows.schema if f.dataType == T.StringType()]

    def reads_as(name: str, kind: str):
        return F.bool_and(F.col(f"`{name}`").try_cast(kind).isNotNull() | F.col(f"`{name}`").isNull())

    fits = rows.agg(F.lit(True), *(reads_as(c, kind) for c in texts for kind in ("bigint", "double"))).first()[1:]
    kinds = {c: "bigint" if whole else "double" if number else "string"
             for c, whole, number in zip(texts, fits[::2], fits[1::2])}
    return rows.select(*(F.col(f"`{c}`").cast(kinds[c]).alias(c) if c in kinds else F.col(f"`{c}`") for c in rows.columns))


#: Columns of the file that the dashboard loads.
DASHBOARD_SCHEMA = ("player string, kd_ratio double, headshot_percentage double, damage_per_kill double, impact_score double, "
                    "tier string, kills double, deaths double, headshots double, assists double")
#: A quote in a cell is doubled, white space stays, and an empty cell is NULL.
_PLAIN_CSV = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "positiveInf": "Infinity", "negativeInf": "-Infinity"}


def write_snapshot(profiles: DataFrame, path: str) -> None:
    """Write the dashboard's columns of ``profiles`` to one new CSV file at ``path``.

    Rows are prepared in parallel; only the writing is left to a single task, as a single file
    needs.  NaN becomes an empty cell.
    """
    spark = profiles.sparkSession
    columns = [c.split() for c in DASHBOARD_SCHEMA.split(", ")]
    rows = profiles.select(*(nan_to_null(F.col(c)).alias(c) if kind == "double" else F.col(c) for c, kind in columns))
    rows.repartition(1).write.options(**_PLAIN_CSV).csv(f"{path}.parts")
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}.parts")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.parts/part-*"))[0].getPath()
    if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(path)):
        raise FileExistsError(path)
    fs.delete(folder, True)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """A file of ``write_snapshot`` as a table."""
    return spark.read.schema(DASHBOARD_SCHEMA).options(**_PLAIN_CSV, multiLine=True).csv(path)
