"""Parse delivered extract files held as text lines into typed raw rows.

A file is one (batch_id, source) of the extract lines. Line 1 is the header
and is skipped. Every other line splits at each comma with no quoting (a
quote is an ordinary character); an empty field is NULL and other fields
keep their spaces. A line is rejected, with the first failing reason, for:

- 'field_count': the number of fields differs from the file's layout;
- 'conversion': an int field that is not an optional '-' and digits within
  32 bits, a date that is no real yyyy-MM-dd date, a decimal(10,2) with more
  than 8 integer or 2 fraction digits, or a timestamp not 'yyyy-MM-dd' with an
  optional ' HH:mm:ss';
- 'too_long': a text field over its width (50 characters; 10 for gender).

A file with more than `max_rejects` (10) rejected lines contributes no rows.
All of it is expressed with built-in column functions, so parsing runs in
whole-stage generated code. Jobs over several file types parse all of them
in one pass and store the typed result (`ParsedFiles`); file outcomes come from
a small aggregate (one row per file) joined back without forcing a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.settings import fresh_folder
from strata.sources.schemas import BRONZE_DDL, SOURCE_BY_TABLE, SOURCE_FILES, SourceFile, schema

MAX_REJECTS = 10

_INT = r"-?[0-9]+"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_DECIMAL = r"-?[0-9]{1,8}(\.[0-9]{1,2})?"


def _is(raw: Column, pattern: str) -> Column:
    """Whether the whole text has the form; a line break at its end does not."""
    return raw.rlike(rf"^(?:{pattern})\z")


def _typed(raw: Column, kind: str, data_type) -> Column:
    """The field converted to its type, NULL when it does not convert."""
    if kind == "text":
        return raw
    if kind == "int":
        return F.when(_is(raw, _INT), raw.try_cast("int"))
    if kind == "date":
        return F.when(_is(raw, _DATE), raw.try_cast("date"))
    if kind == "timestamp":
        return F.when(_is(raw, _TIMESTAMP), raw.try_cast("timestamp_ntz"))
    if kind == "decimal":
        return F.when(_is(raw, _DECIMAL), raw.try_cast(data_type.simpleString()))
    raise ValueError(f"unknown field kind {kind}")


def parse_lines(lines: DataFrame, sources=SOURCE_FILES, keep_headers: bool = False) -> DataFrame:
    """Every line of the given file types, parsed in one pass over `lines`.

    Output: batch_id, source, line_no, line, `_layout` (position of the file
    type in `sources`), `_header` (line 1), reason (NULL when accepted or for
    a header) and, per field position and kind, the converted candidate
    `_<kind><i>` (`_text<i>` for raw text). Headers are dropped unless
    keep_headers. Raw fields, conversions and the outcome are separate
    projections, so each conversion is generated once, is attempted only for
    the layouts that have that kind at that position, and a later filter on a
    converted column does not drag every other conversion along.
    """
    sources = list(sources)
    keys = ["batch_id", "source", "line_no", "line"]
    width = max(len(s.kinds) for s in sources)
    layout = None
    for k, s in enumerate(sources):
        cond = F.col("source") == s.path
        layout = F.when(cond, F.lit(k)) if layout is None else layout.when(cond, F.lit(k))
    tagged = lines.select(*keys, layout.alias("_layout")).where(F.col("_layout").isNotNull())
    if not keep_headers:
        tagged = tagged.where(F.col("line_no") > 1)
    parts = tagged.select(
        *keys, "_layout", (F.col("line_no") == 1).alias("_header"), F.split(F.col("line"), ",", -1).alias("_f")
    )
    raw = parts.select(
        *keys, "_layout", "_header", F.size("_f").alias("_n"),
        *[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(f"_text{i}") for i in range(width)],
    )
    # Which layouts have which kind at each position.
    kinds: dict[tuple[str, int], list[int]] = {}
    decimal_types = {}
    for k, s in enumerate(sources):
        fields = schema(BRONZE_DDL[s.table]).fields
        for i, kind in enumerate(s.kinds):
            if kind != "text":
                kinds.setdefault((kind, i), []).append(k)
                decimal_types[(kind, i)] = fields[i].dataType
    converted = raw.select(
        "*",
        *[
            F.when(F.col("_layout").isin(ks), _typed(F.col(f"_text{i}"), kind, decimal_types[(kind, i)])).alias(
                f"_{kind}{i}"
            )
            for (kind, i), ks in sorted(kinds.items(), key=lambda x: (x[0][1], x[0][0]))
        ],
    )
    reason = None
    for k, s in enumerate(sources):
        bad, long = F.lit(False), F.lit(False)
        for i, kind in enumerate(s.kinds):
            if kind == "text":
                long = long | F.coalesce(F.length(F.col(f"_text{i}")) > s.text_limits[i], F.lit(False))
            else:
                bad = bad | (F.col(f"_text{i}").isNotNull() & F.col(f"_{kind}{i}").isNull())
        outcome_k = (
            F.when(F.col("_n") != len(s.kinds), F.lit("field_count"))
            .when(bad, F.lit("conversion"))
            .when(long, F.lit("too_long"))
        )
        cond = F.col("_layout") == k
        reason = F.when(cond, outcome_k) if reason is None else reason.when(cond, outcome_k)
    return converted.withColumn("reason", F.when(~F.col("_header"), reason))


def typed_columns(source: SourceFile) -> list[Column]:
    """The raw table's columns of `source`, taken from the parsed candidates."""
    fields = schema(BRONZE_DDL[source.table]).fields
    return [
        F.col(f"_{kind}{i}").cast(fields[i].dataType).alias(fields[i].name) for i, kind in enumerate(source.kinds)
    ]


def parse_file_lines(lines: DataFrame, source: SourceFile) -> DataFrame:
    """Every data line of `source` files with its typed fields and reject reason.

    Output: batch_id, source, line_no, line, reason (NULL when accepted) and
    the raw table's columns, meaningful only where reason is NULL.
    """
    parsed = parse_lines(lines, [source])
    return parsed.select("batch_id", "source", "line_no", "line", "reason", *typed_columns(source))


class ParsedFiles:
    """Delivered files whose lines are parsed once and stored by file type.

    Accepted rows, rejected lines and the outcome of each file are all read from the
    stored columns, so no line is split or converted again. `lines` holds whole files.
    """

    def __init__(self, lines: DataFrame, sources=SOURCE_FILES, max_rejects: int = MAX_REJECTS):
        self.sources, self.max_rejects = list(sources), max_rejects
        parsed = parse_lines(lines, self.sources, keep_headers=True)
        path = fresh_folder(lines.sparkSession, "parsed-lines")
        parsed.write.partitionBy("_layout").parquet(path)
        self._parsed = lines.sparkSession.read.schema(parsed.schema).parquet(path)

    def _lines_of(self, table: str) -> tuple[SourceFile, DataFrame]:
        k, source = next((k, s) for k, s in enumerate(self.sources) if s.table == table)
        return source, self._parsed.where(F.col("_layout") == k)

    def outcomes(self) -> DataFrame:
        """One row per file, those with a header only included: batch_id, source, accepted, rejected, loaded (rejected <= max)."""
        accepted = F.count(F.when(~F.col("_header") & F.col("reason").isNull(), 1)).cast("bigint")
        counts = self._parsed.groupBy("batch_id", "source").agg(accepted.alias("accepted"), F.count("reason").cast("bigint").alias("rejected"))
        return counts.withColumn("loaded", F.col("rejected") <= self.max_rejects)

    def accepted(self, table: str) -> DataFrame:
        """Typed raw rows of the table's files that are within the reject limit: batch_id, line_no and its columns."""
        source, lines = self._lines_of(table)
        failed = lines.groupBy("batch_id").agg(F.count("reason").alias("rejected")).where(F.col("rejected") > self.max_rejects)
        rows = lines.where(~F.col("_header") & F.col("reason").isNull()).join(failed, "batch_id", "left_anti")
        return rows.select("batch_id", "line_no", *typed_columns(source))

    def rejected(self) -> DataFrame:
        """Quarantine: every rejected line with its reason."""
        return self._parsed.where(F.col("reason").isNotNull()).select("batch_id", "source", "line_no", "reason", "line")

    def batches(self, table: str) -> DataFrame:
        """The batches (`batch_id`) that delivered a file of the table, whatever became of it."""
        return self._lines_of(table)[1].select("batch_id").distinct()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected data line of all six file types, with its reason (one pass)."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "batch_id", "source", "line_no", "reason", "line"
    )


def bronze_from_extracts(lines: DataFrame, table: str, max_rejects: int = MAX_REJECTS) -> DataFrame:
    """Typed raw rows of a table's files: batch_id, line_no and its columns."""
    return ParsedFiles(lines, [SOURCE_BY_TABLE[table]], max_rejects).accepted(table)


# Specification SQL (DuckDB dialect) for parsing, over a view `extract_lines`.


def _sql_field_checks(source: SourceFile) -> tuple[str, str, list[str]]:
    """(conversion failure, too-long, typed field expressions) for one file layout."""
    fields = [f"nullif(f[{i + 1}], '')" for i in range(len(source.kinds))]
    bad, long, typed = [], [], []
    for i, (kind, raw) in enumerate(zip(source.kinds, fields)):
        name = source.columns[i]
        if kind == "text":
            long.append(f"coalesce(length({raw}) > {source.text_limits[i]}, false)")
            typed.append(f"{raw} AS {name}")
            continue
        if kind == "int":
            conv = f"CASE WHEN regexp_full_match({raw}, '{_INT}') THEN try_cast({raw} AS INTEGER) END"
        elif kind == "date":
            conv = f"CASE WHEN regexp_full_match({raw}, '{_DATE}') THEN try_cast({raw} AS DATE) END"
        elif kind == "timestamp":
            conv = f"CASE WHEN regexp_full_match({raw}, '{_TIMESTAMP}') THEN try_cast({raw} AS TIMESTAMP) END"
        else:
            conv = f"CASE WHEN regexp_full_match({raw}, '{_DECIMAL}') THEN try_cast({raw} AS DECIMAL(10,2)) END"
        bad.append(f"({raw} IS NOT NULL AND ({conv}) IS NULL)")
        typed.append(f"{conv} AS {name}")
    return " OR ".join(bad) or "false", " OR ".join(long) or "false", typed


def _sql_parsed(source: SourceFile) -> str:
    bad, long, typed = _sql_field_checks(source)
    n = len(source.kinds)
    return f"""
SELECT batch_id, source, line_no, line,
       CASE WHEN len(f) <> {n} THEN 'field_count' WHEN {bad} THEN 'conversion' WHEN {long} THEN 'too_long' END AS reason,
       {", ".join(typed)}
FROM (SELECT *, string_split(line, ',') AS f FROM extract_lines
      WHERE source = '{source.path}' AND line_no > 1) split_lines"""


def _sql_bronze(source: SourceFile) -> str:
    return f"""WITH parsed AS ({_sql_parsed(source)}),
failed AS (SELECT batch_id, source FROM parsed GROUP BY ALL HAVING count(reason) > {MAX_REJECTS})
SELECT batch_id, line_no, {", ".join(source.columns)} FROM parsed
WHERE reason IS NULL AND NOT EXISTS (
  SELECT 1 FROM failed x WHERE x.batch_id = parsed.batch_id AND x.source = parsed.source)"""


BRONZE_SQL = {s.table: _sql_bronze(s) for s in SOURCE_FILES}

EXTRACT_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT batch_id, source, line_no, reason, line FROM ({_sql_parsed(s)}) p WHERE reason IS NOT NULL"
    for s in SOURCE_FILES
)

FILE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT batch_id, source, count(*) FILTER (WHERE reason IS NULL) AS accepted, count(reason) AS rejected "
    f"FROM ({_sql_parsed(s)}) p GROUP BY ALL"
    for s in SOURCE_FILES
)


def read_extract_file_lines(spark, path: str, of_file: dict[str, Column] | None = None) -> DataFrame:
    """Text lines of delivered CSV files under `path` with exact 1-based line numbers.

    Lines are read in parallel splits. Within a split, monotonically
    increasing ids are consecutive in line order, so a line's number is the
    count of lines in earlier splits of its file (a small per-split
    aggregate) plus its position inside its split. `of_file` names columns that
    follow from `file`; they are computed once per split, not for each line.
    The splits are few enough to broadcast, so the lines are not shuffled.
    Output: file, the columns of `of_file`, line_no, line.
    """
    of_file = of_file or {}
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = splits.select("file", "_block", "_first", before.alias("_before"), *[column.alias(name) for name, column in of_file.items()])
    return raw.join(F.broadcast(offsets), ["file", "_block"]).select(
        "file", *of_file, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )


def read_delivery_folders(spark, source_dir: str) -> DataFrame:
    """Extract lines of all delivered CSV files under `source_dir`, which has one folder per batch_id.

    Each folder holds up to six files, such as `7/source_crm/cust_info.csv`. Every part of
    this path may have a name before it, as in `batch_id=7/system=source_crm/file=cust_info.csv`.
    """
    name = "(?:[a-z_]+=)?"
    place = rf"/{name}([0-9]+)/{name}(source_[a-z]+)/{name}([a-z0-9_]+\.csv)(?:/[^/]+)?$"
    batch_id, system, file = (F.regexp_extract("file", place, i) for i in (1, 2, 3))
    of_file = {"batch_id": batch_id.cast("bigint"), "source": F.concat_ws("/", system, file)}
    return read_extract_file_lines(spark, f"{source_dir.rstrip('/')}/*/*/*.csv", of_file).drop("file")
