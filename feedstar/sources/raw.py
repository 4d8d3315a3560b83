"""Reading captured items out of the raw store's JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstar.session import spread
from feedstar.tables import ARRIVAL, DOC_FIELDS

# Every needed field is read as text: a JSON string gives its decoded value, any
# other JSON value its JSON text, and null or an absent key gives null.
_TEXT_FIELDS_SCHEMA = ", ".join(f"`{name}` STRING" for name in DOC_FIELDS)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark writes some numbers anew when it reads them as text: 3.10 becomes 3.1. Documents with such
# numbers are parsed with every number in quotes, behind a noncharacter that marks it as a number.
_MARK = "\ufdd0"
# A fraction that a time zone, a sign or a quote follows belongs to a time.
_REWRITTEN_NUMBER = r'[:\[,]\s*+(?:-0|-?[0-9]++(?:\.(?![0-9]*+[Z+"-])|[eE]))'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?![0-9.eE+-])"
# From the last number on, over whole strings, so that digits inside a string are left alone.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)'


def is_single_object(doc: Column) -> Column:
    """Whether the text holds one braced JSON value and nothing else; what is inside may still be broken.

    Spark's JSON functions stop reading where the first value ends. A text whose
    only closing brace is its last character cannot go on behind it. Others are
    read as the element of an array, which must then have exactly one element,
    and one more with another element behind it. Most texts have no white space
    around them and are told by three plain comparisons.
    """
    bare = doc.startswith("{") & doc.endswith("}") & (F.instr(doc, "}") == F.length(doc))
    trimmed = F.rtrim(doc, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), doc, F.lit(",0]"))) == 2
    other = doc.rlike(r"^\s*\{") & trimmed.endswith("}") & ((F.instr(doc, "}") == F.length(trimmed)) | (alone & followed))
    return F.when(bare, True).otherwise(other)


def doc_fields(doc: Column | str = "doc") -> Column:
    """The fifteen item fields of a JSON document as a struct of strings; :func:`field_text` gives their text.

    A document that is not a single JSON object gives null fields: JSON arrays,
    scalars, broken text and objects with something behind them alike.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    marked = F.regexp_replace(d, _UP_TO_NUMBER + f"({_NUMBER})", f'$1"{_MARK}$2"')
    return F.when(is_single_object(d), F.from_json(F.when(d.rlike(_REWRITTEN_NUMBER), marked).otherwise(d), _TEXT_FIELDS_SCHEMA, _STRICT_JSON))


def field_text(field: Column | str) -> Column:
    """The text of a field of :func:`doc_fields`: numbers, also those within an object or array, as the document has them."""
    f = F.col(field) if isinstance(field, str) else field
    return F.when(F.contains(f, F.lit(_MARK)), F.regexp_replace(f, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")).otherwise(f)


def present_keys(doc: Column | str = "doc") -> Column:
    """The keys of a document that is a single JSON object, else null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.when(is_single_object(d), F.json_object_keys(d))


def raw_fields(raw: DataFrame, *more: Column) -> DataFrame:
    """One row per raw row: capture_id, the fifteen fields as text, the arrival columns, and ``more`` named columns."""
    parsed = spread(raw, "capture_id").select("capture_id", doc_fields().alias("_doc"), *ARRIVAL, *more)
    return parsed.select("capture_id", *[field_text(F.col("_doc")[f]).alias(f) for f in DOC_FIELDS], *parsed.columns[2:])


def distinct_captures(df: DataFrame) -> DataFrame:
    """One row per capture_id.

    Rows that share a capture_id are copies of one stored document, so any of
    them stands for the capture. Grouping by the key alone, rather than by all
    columns, also keeps filters on the parsed fields above this step: Catalyst
    may push a filter below an aggregation only when it reads grouping columns
    alone, and pushed below the parse it would repeat the JSON parse for every
    field the filter reads.
    """
    return df.dropDuplicates(["capture_id"])


def scan_raw_documents(raw: DataFrame) -> DataFrame:
    """All raw captures as a table of the fifteen needed fields, all as text, before any typing."""
    return distinct_captures(raw_fields(raw))


def field_presence(raw: DataFrame) -> DataFrame:
    """Per distinct capture, whether its document is a JSON object holding each needed key.

    A key with a null value counts as present; key names compare exactly.
    """
    return distinct_captures(spread(raw, "capture_id").select("capture_id", *presence_flags(present_keys())))


def presence_flags(keys: Column | str) -> list[Column]:
    """For each needed field, whether a document's keys hold it."""
    return [F.coalesce(F.array_contains(keys, f), F.lit(False)).alias(f) for f in DOC_FIELDS]


def compacted(raw: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """The raw rows once per capture_id, arranged so that each ingest day is written to few files.

    A day gets one file per ``rows_per_file`` rows. Copies of a capture share a
    file, so one shuffle both removes them and gathers each file's rows.
    """
    # One row per calendar day, small enough for every task.
    files = raw.groupBy("ingest_date").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    numbered = raw.join(F.broadcast(files), "ingest_date", "left").withColumn(
        "_file", F.pmod(F.xxhash64("capture_id"), F.coalesce("_files", F.lit(1)))
    )
    gathered = numbered.repartition("ingest_date", "_file")
    return gathered.dropDuplicates(["ingest_date", "_file", "capture_id"]).select(*raw.columns)


def day_marks(raw: DataFrame) -> DataFrame:
    """Per ingest day, its number of rows and the sum of their id hashes: they change whenever the day's rows do."""
    id_sum = F.sum(F.xxhash64("capture_id").cast("decimal(20,0)")).cast("decimal(38,0)")
    return raw.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"), id_sum.alias("id_sum"))
