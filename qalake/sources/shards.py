"""JSON shard files of the file crawler.

The crawler appends one JSON object per line to files named
`SITE-START-END.json`, each line followed by a comma.  These readers turn such
lines into question records, tolerating the dirt real runs leave behind: blank
lines, lines cut short, lines that are not JSON at all, re-runs appended twice.

Two entry points share one parser:

* `parse_record_lines` works on any DataFrame of stored lines (a table of
  lines, a text scan, a stream), keeping whatever key columns the caller has;
* `read_shard_folder` scans a folder of real shard files in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qalake.schemas import RAW

# Strict JSON: Spark's reader would otherwise accept single quotes and NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Ending of the shard files a finished crawl leaves; `.json.tmp` files are still being written.
SHARD_SUFFIX = ".json"


def record_text(line) -> Column:
    """A stored line less one trailing comma."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, ",$", "")


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space line."""
    return text.rlike("^[\\t-\\r ]*$")


# A key with a number as its value, and all up to the next number outside strings.
NUMBER_FIELD = r'[^\\]"[\t-\r ]*:[\t-\r ]*-?[0-9]'
NEXT_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def parse_fields(text: Column, fields: T.StructType) -> Column:
    """Parse one JSON object into a struct of fields, in which string fields keep a scalar's JSON text.

    Spark's reader writes numbers anew (1.50 becomes 1.5), so texts that have some as values are read
    once more with all numbers in quotes.  Missing keys and JSON null give null, and so does every
    field of a text that is not one JSON object.
    """
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    kind = lambda names: "struct<" + ", ".join(f"`{f.name.replace('`', '``')}`: {f.dataType.simpleString()}" for f in fields if f.name in names) + ">"
    read = only_element(text, kind(fields.names)).alias("read")
    if not strings:
        return read
    quoted = F.when(text.rlike(NUMBER_FIELD), F.from_json(F.regexp_replace(text, NEXT_NUMBER, '$1"$2"'), kind(strings), JSON_OPTIONS)).alias("quoted")

    def field(both: Column, name: str) -> Column:
        value = both["read"].getField(name)
        if name not in strings:
            return value.alias(name)
        text = both["quoted"].getField(name)
        return F.when(value.isNotNull() & text.isNotNull() & ~value.rlike(r"^[\[{]"), text).otherwise(value).alias(name)

    # The lambda names the parsed values, so the text is parsed once for all fields.
    exact = lambda both: F.when(both["quoted"].isNull(), both["read"]).otherwise(F.struct(*[field(both, n) for n in fields.names]))
    return F.get(F.transform(F.array(F.struct(read, quoted)), exact), F.lit(0))


def parse_record(text: Column) -> Column:
    """Parse one JSON object into the eight raw fields.

    Missing keys and JSON null give null, scalars keep their JSON text, a
    category that is not an array of strings is null on its own, and anything
    that is not one JSON object gives a struct of eight nulls.
    """
    kinds = T.StructType([T.StructField(f, T.VariantType() if f == "category" else T.StringType()) for f in RAW.names])
    fields = lambda r: F.struct(*[(string_array(r[f]) if f == "category" else r[f]).alias(f) for f in RAW.names])
    return F.get(F.transform(F.array(parse_fields(text, kinds)), fields), F.lit(0))


def string_array(value: Column) -> Column:
    """A JSON value as an array of strings; null if it is anything else, such as an array with a number."""
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.variant_get(value, "$", "array<string>"))


def only_element(text: Column, kind: str) -> Column:
    """The text read as one JSON value of the given kind; null if anything stands before or after it.

    Spark's reader stops after the first value of a text, so the text is read as the content of an
    array, which must then hold one element.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", JSON_OPTIONS)
    # The lambda names the parsed value, so the text is parsed once.
    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)))), F.lit(0))


def object_keys(text: Column) -> Column:
    """The keys of a text that is one JSON object, repeated ones too; null for any other text."""
    return F.map_keys(only_element(text, "map<string,string>"))


def parse_record_lines(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Non-blank stored lines → `keep` columns followed by the eight raw fields."""
    text = record_text(line_col)
    return lines.where(~is_blank(text)).select(*keep, parsed_fields(text))


def parsed_fields(text: Column) -> Column:
    """The eight raw fields of a JSON line as columns, parsed once per line.

    The parse sits inside a generator (`inline` of a one-element array), which
    filters on the parsed fields cannot be pushed below; otherwise the
    optimizer would copy the parse into each predicate and parse a line once
    per field tested.
    """
    return F.inline(F.array(parse_record(text)))


def json_shards_only(lines: DataFrame, shard_col: str = "shard") -> DataFrame:
    """Keep lines of finished shard files (name ends in '.json', case-sensitively)."""
    return lines.where(F.col(shard_col).endswith(SHARD_SUFFIX))


def scan_shards_typed(lines: DataFrame) -> DataFrame:
    """Every stored line, whatever its file, as line_id plus the eight raw fields."""
    return parse_record_lines(lines, ["line_id"])


def scan_json_folder(lines: DataFrame) -> DataFrame:
    """Lines of finished `.json` shards only, as shard, line_id and the raw fields."""
    return parse_record_lines(json_shards_only(lines), ["shard", "line_id"])


def read_shard_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `*.json` file directly in `folder` in one scan.

    Returns shard (the file name) and the eight raw fields; an empty folder
    gives an empty table with these columns.
    """
    text = (
        spark.read.option("pathGlobFilter", f"*{SHARD_SUFFIX}")
        .option("recursiveFileLookup", "false")
        .text(folder)
        .select(F.col("_metadata.file_name").alias("shard"), F.col("value").alias("line"))
    )
    return parse_record_lines(text, ["shard"])


# --- schema inference for the quick-look reader -------------------------------------------

_INTEGER_KINDS = {"TINYINT", "SMALLINT", "INT", "BIGINT"}
_FLOAT_KINDS = {"FLOAT", "DOUBLE"}


def _kind(type_name: str) -> str:
    """Coarse JSON kind of a variant type name, as schema inference votes."""
    if type_name == "VOID":
        return "null"
    if type_name == "STRING":
        return "string"
    if type_name == "BOOLEAN":
        return "boolean"
    if type_name in _INTEGER_KINDS:
        return "integer"
    if type_name in _FLOAT_KINDS or type_name.startswith("DECIMAL"):
        return "number"
    if type_name in ("ARRAY<STRING>", "ARRAY<VOID>"):
        return "string_array"
    return "other"


def _outer_type(type_name: Column) -> Column:
    """A variant type name less its parameters and inner types; arrays of strings keep theirs."""
    return F.regexp_extract(type_name, "^(ARRAY<(STRING|VOID)>$|[A-Z]+)", 1)


def _merge_kinds(kinds: set[str]) -> T.DataType:
    kinds = kinds - {"null"}
    if kinds == {"boolean"}:
        return T.BooleanType()
    if kinds == {"integer"}:
        return T.LongType()
    if kinds and kinds <= {"integer", "number"}:
        return T.DoubleType()
    if kinds == {"string_array"}:
        return T.ArrayType(T.StringType())
    return T.StringType()


def infer_record_schema(texts: DataFrame, text_col: str = "text") -> tuple[T.StructType, bool]:
    """Infer a schema over JSON lines as one distributed aggregation.

    Each top-level key of each object votes with the kinds of its non-null
    values; one kind gives that type, mixed kinds give string.  Lines that are
    not objects vote for a corrupt-record column.  Only the distinct (key,
    kind) pairs reach the driver, without the inner types of nested values, so
    its share is bounded by the number of keys.
    Returns the schema and whether a corrupt-record column is needed.
    """
    text = F.col(text_col)
    values = only_element(text, "map<string,variant>")
    vote = lambda key, kind: F.struct(key.alias("k"), kind.alias("t"))
    votes = F.transform(F.map_entries(values), lambda e: vote(e["key"], _outer_type(F.schema_of_variant(e["value"]))))
    # an object that repeats a key inside a value has no variants, only texts
    texts_only = F.transform(object_keys(text), lambda key: vote(key, F.lit("OBJECT")))
    corrupt = F.array(vote(F.lit(None).cast("string"), F.lit(CORRUPT_KIND)))
    pairs = (
        texts.select(F.explode(F.coalesce(votes, texts_only, corrupt)).alias("p"))
        .select("p.k", "p.t")
        .distinct()
        .collect()
    )
    kinds: dict[str, set[str]] = {}
    has_corrupt = False
    for row in pairs:
        if row["t"] == CORRUPT_KIND:
            has_corrupt = True
        else:
            kinds.setdefault(row["k"], set()).add(_kind(row["t"]))
    schema = T.StructType([T.StructField(k, _merge_kinds(kinds[k])) for k in sorted(kinds)])
    return schema, has_corrupt


CORRUPT_KIND = "CORRUPT"


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object with nothing before or after it; keys may repeat."""
    return object_keys(text).isNotNull()


def scan_shards_inferred(lines: DataFrame) -> DataFrame:
    """Stored lines read with a schema inferred from the data.

    Columns: line_id, then one column per key in name order, then
    `_corrupt_record` (the stored line) when some non-blank line is not a JSON
    object.
    """
    texts = lines.where(~is_blank(record_text("line"))).select(
        "line_id", "line", record_text("line").alias("text")
    )
    schema, has_corrupt = infer_record_schema(texts, "text")
    # Keys that differ only in case can't share a struct, so each such key goes to the next one.
    structs: list[T.StructType] = []
    place: dict[str, int] = {}
    taken: dict[str, int] = {}
    for f in schema.fields:
        place[f.name] = taken[f.name.lower()] = taken.get(f.name.lower(), -1) + 1
        if place[f.name] == len(structs):
            structs.append(T.StructType())
        structs[place[f.name]].add(f)
    parsed = texts.select(
        "line_id",
        "line",
        is_json_object(F.col("text")).alias("_ok"),
        *[parse_fields(F.col("text"), struct).alias(f"_r{k}") for k, struct in enumerate(structs)],
    )
    cols = [F.col("line_id")] + [F.when(F.col("_ok"), F.col(f"_r{place[f.name]}").getField(f.name)).alias(f.name) for f in schema.fields]
    if has_corrupt:
        cols.append(F.when(~F.col("_ok"), F.col("line")).alias("_corrupt_record"))
    return parsed.select(*cols)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files (trailing commas allowed) with a schema inferred from the data."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return scan_shards_inferred(lines).drop("line_id")
