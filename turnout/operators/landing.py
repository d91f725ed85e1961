"""Landed CSV exports: parsing, per-field validation, schema drift, key
conflicts and loading into the entity tables.

``export_lines`` holds one row per text line of each landed file. A file is
the set of lines sharing ``file_name``; line 1 is its header and the entity is
the base name up to its first ``-``. Lines are parsed on the executors with a
regular expression for standard CSV fields (quoted fields may hold commas and
doubled quotes), so no file is ever gathered into one task: every per-file
figure is a grouped count that combines partially before it shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.key_marks import key_marks, marked

# Expected columns per entity, in file order: (name, kind, required).
ENTITY_COLUMNS = {
    "teams": (("team_id", "uuid", True), ("group_activity", "text", True),
              ("country_code", "country", True), ("created_at", "timestamp_local", True)),
    "memberships": (("membership_id", "uuid", True), ("group_id", "uuid", True),
                    ("role_title", "role", False), ("joined_at", "timestamp", True)),
    "events": (("event_id", "uuid", True), ("team_id", "uuid", True), ("event_start", "timestamp", True),
               ("event_end", "timestamp", True), ("created_at", "timestamp", True)),
    "event_rsvps": (("event_rsvp_id", "uuid", True), ("event_id", "uuid", True), ("member_id", "uuid", True),
                    ("rsvp_status", "status", False), ("responded_at", "timestamp", True)),
}
# Entity of a file -> table it loads into.
TARGET_TABLES = {"teams": "teams", "memberships": "memberships", "events": "team_events",
                 "event_rsvps": "event_rsvps"}

# One CSV field after its comma: a quoted field (doubled quotes inside) or a run without commas. Possessive
# quantifiers make the matcher loop instead of recursing, so the length of a field doesn't matter.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
QUOTED_FIELD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"
ROLES = ("member", "admin")
STATUSES = ("0", "1", "2")

WILDCARD_COLUMN = "*"


def file_entity(file_name) -> Column:
    """Entity named by a file: its base name up to the first ``-``."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.element_at(F.split(file_name, "/"), -1)
    return F.substring_index(base, "-", 1)


def split_csv(line) -> Column:
    """Raw CSV fields of a line, quotes kept. A comma is put in front, so that each field has one."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def is_quoted(raw: Column) -> Column:
    return raw.rlike(QUOTED_FIELD_PATTERN)


def field_value(raw: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone for quoted fields."""
    body = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return F.when(is_quoted(raw), F.regexp_replace(body, '""', '"')).otherwise(raw)


def well_formed(raw: Column) -> Column:
    """A field is well formed unless it opens a quote it does not close properly."""
    return ~raw.startswith('"') | is_quoted(raw)


def split_lines(export_lines: DataFrame) -> DataFrame:
    """Distinct landed lines with entity, raw fields and whether the split re-forms the line.

    ``file_name, line_number, line, entity, fields, splits_cleanly``. Copies
    of a (file, line number) collapse to one line.
    """
    lines = export_lines.dropDuplicates(["file_name", "line_number"])
    fields = split_csv("line")
    return lines.select(
        "file_name", "line_number", "line", file_entity("file_name").alias("entity"),
        fields.alias("fields"),
        (F.concat_ws(",", fields) == F.col("line")).alias("splits_cleanly"),
    )


def parsed_lines(export_lines: DataFrame) -> DataFrame:
    """``split_lines`` of the files of known entities."""
    return split_lines(export_lines).where(F.col("entity").isin(*ENTITY_COLUMNS))


def _by_entity(entity: Column, values: dict) -> Column:
    items = list(values.items())
    out = F.when(entity == items[0][0], items[0][1])
    for e, v in items[1:]:
        out = out.when(entity == e, v)
    return out


def column_kinds(entity) -> Column:
    entity = F.col(entity) if isinstance(entity, str) else entity
    return _by_entity(entity, {e: F.array(*[F.lit(c[1]) for c in cols]) for e, cols in ENTITY_COLUMNS.items()})


def column_required(entity) -> Column:
    entity = F.col(entity) if isinstance(entity, str) else entity
    return _by_entity(entity, {e: F.array(*[F.lit(c[2]) for c in cols]) for e, cols in ENTITY_COLUMNS.items()})


def value_passes(kind: Column, value: Column) -> Column:
    """Whether a field's text satisfies the rule of its column kind."""
    timestamp_ok = value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp").isNotNull()
    return (F.when(kind == "uuid", value.rlike(UUID_PATTERN))
            .when(kind == "country", F.length(value).between(1, 3))
            .when(kind == "role", value.isin(*ROLES) | (value == ""))
            .when(kind == "status", value.isin(*STATUSES) | (value == ""))
            .when(kind.isin("timestamp", "timestamp_local"), timestamp_ok)
            .otherwise(F.lit(True)))


def field_fails(raw: Column, kind: Column, required: Column) -> Column:
    """True when one raw field breaks its column's rule.

    An unquoted empty field is NULL: it fails only when the column is
    required. A quoted empty field is text and meets the column's rule.
    """
    unquoted_empty = raw == ""
    bad = F.when(unquoted_empty, required).otherwise(~value_passes(kind, field_value(raw)))
    return ~well_formed(raw) | bad


def with_failures(parsed: DataFrame) -> DataFrame:
    """Data lines (line number above 1) with ``column_name`` of their first failure, NULL when valid.

    The rules are one lambda over the entity's array of column kinds, so the
    generated code stays small whatever the number of entities and columns.
    """
    kinds, required = column_kinds("entity"), column_required("entity")
    fails = F.transform(kinds, lambda k, i: field_fails(
        F.try_element_at(F.col("fields"), i + 1), k, F.try_element_at(required, i + 1)))
    first = F.array_position(fails, True).cast("int")
    wrong_shape = (F.size("fields") != F.size(kinds)) | ~F.col("splits_cleanly")
    failure = (F.when(wrong_shape, F.lit(WILDCARD_COLUMN))
               .when(first > 0, F.try_element_at(expected_names("entity"), F.greatest(first, F.lit(1)))))
    return parsed.where(F.col("line_number") > 1).withColumn("column_name", failure)


def value_errors(export_lines: DataFrame) -> DataFrame:
    """Every data line breaking a field rule, with the first failing column, and its raw text."""
    return with_failures(parsed_lines(export_lines)).where(F.col("column_name").isNotNull()).select(
        "file_name", "line_number", "entity", "column_name", "line")


def header_names(parsed: DataFrame) -> DataFrame:
    """``file_name, entity, names``: header fields unquoted, trimmed and lower-cased."""
    names = F.transform("fields", lambda f: F.lower(F.trim(field_value(f))))
    return parsed.where(F.col("line_number") == 1).select("file_name", "entity", names.alias("names"))


def expected_names(entity) -> Column:
    entity = F.col(entity) if isinstance(entity, str) else entity
    return _by_entity(entity, {e: F.array(*[F.lit(c[0]) for c in cols]) for e, cols in ENTITY_COLUMNS.items()})


def schema_conformance(export_lines: DataFrame) -> DataFrame:
    """Per file: header width, header names not expected, expected names not in the header."""
    heads = header_names(parsed_lines(export_lines))
    expected = expected_names("entity")
    return heads.select(
        "file_name", "entity", F.size("names").cast("int").alias("n_header_columns"),
        F.filter("names", lambda n: ~F.array_contains(expected, n)).alias("added_columns"),
        F.filter(expected, lambda n: ~F.array_contains(F.col("names"), n)).alias("missing_columns"),
    )


def conformed_lines(export_lines: DataFrame) -> DataFrame:
    """Data lines projected onto their entity's expected columns by header name.

    ``file_name, line_number, entity, line, field_values, failed_columns, reason``: ``field_values`` has one text for each
    expected column, NULL where the field is empty or the header lacks the column; other columns are dropped.
    ``failed_columns`` names those that break their rule. ``reason`` says why a line can't be projected, else NULL.
    """
    lines = split_lines(export_lines)
    heads = header_names(lines).select("file_name", "names")
    data = lines.where(F.col("line_number") > 1).join(heads, "file_name", "left")
    expected, required, kinds = expected_names("entity"), column_required("entity"), column_kinds("entity")
    closed = F.col("splits_cleanly") & F.forall("fields", well_formed)
    reason = (F.when(~F.coalesce(F.col("entity").isin(*ENTITY_COLUMNS), F.lit(False)), "unknown entity")
              .when(F.col("names").isNull(), "no header")
              .when(~F.coalesce(closed, F.lit(False)), "open quote")
              .when(F.size("fields") != F.size("names"), "number of fields differs from the header"))

    def raw_field(name):
        place = F.array_position("names", name).cast("int")
        return F.when(place > 0, F.try_element_at("fields", F.greatest(place, F.lit(1))))

    def fails(raw, i):
        needed = F.try_element_at(required, i + 1)
        return F.when(raw.isNull(), needed).otherwise(field_fails(raw, F.try_element_at(kinds, i + 1), needed))

    data = data.select("file_name", "line_number", "entity", "line", reason.alias("reason"),
                       F.transform(expected, raw_field).alias("raws"))
    failed = F.transform("raws", fails)
    return data.select(
        "file_name", "line_number", "entity", "line",
        F.transform("raws", lambda r: F.when(r != "", field_value(r))).alias("field_values"),
        F.filter(expected, lambda n, i: F.try_element_at(failed, i + 1)).alias("failed_columns"), "reason")


def shaped_keys(parsed: DataFrame) -> DataFrame:
    """Data lines with the entity's field count and a UUID first field, with their lower-cased key."""
    width = F.size(column_kinds("entity"))
    first = field_value(F.try_element_at(F.col("fields"), F.lit(1)))
    return parsed.where((F.col("line_number") > 1) & (F.size("fields") == width) & F.col("splits_cleanly")
                        & first.rlike(UUID_PATTERN)).select(
        "file_name", "line_number", "entity", F.lower(first).alias("record_key"))


def table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, record_key``: first-column ids of the target tables."""
    parts = [tables[t].select(F.lit(e).alias("entity"), F.col(tables[t].columns[0]).alias("record_key"))
             for e, t in TARGET_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def known_keys(keys: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, record_key, in_table``: those of ``keys`` that their table holds.

    Only table rows that may have a landed id are shuffled, not all keys of large tables.
    """
    landed = keys.select("entity", "record_key").distinct()
    candidates = marked(table_keys(tables), key_marks(landed, "entity", "record_key"), "entity", "record_key")
    return landed.join(candidates, ["entity", "record_key"], "left_semi").withColumn("in_table", F.lit(True))


def key_conflicts(export_lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Keys repeated across landed lines of one entity, or already in its table."""
    keys = shaped_keys(parsed_lines(export_lines))
    counts = keys.groupBy("entity", "record_key").agg(F.count(F.lit(1)).alias("n_lines"))
    known = known_keys(counts, tables)
    joined = counts.join(known, ["entity", "record_key"], "left")
    in_table = F.coalesce("in_table", F.lit(False))
    return joined.where((F.col("n_lines") >= 2) | in_table).select(
        "entity", "record_key", F.col("n_lines").cast("long"), in_table.alias("in_table"))


def checked_lines(export_lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Data lines with ``reason`` for rejection (NULL when the line is valid).

    Reasons, first match wins: the failing column, ``repeated key`` when the
    lower-cased key occurs on another line of the same file, ``key in table``
    when the target table already holds it.
    """
    parsed = parsed_lines(export_lines)
    checked = with_failures(parsed)
    first = F.lower(field_value(F.try_element_at(F.col("fields"), F.lit(1))))
    keyed = checked.withColumn("record_key", first)
    per_file = keyed.groupBy("file_name", "record_key").agg(F.count(F.lit(1)).alias("n_same_key"))
    known = known_keys(keyed, tables)
    out = (keyed.join(per_file, ["file_name", "record_key"], "left")
           .join(known, ["entity", "record_key"], "left"))
    reason = (F.when(F.col("column_name").isNotNull(), F.concat(F.lit("invalid "), F.col("column_name")))
              .when(F.col("n_same_key") > 1, F.lit("repeated key"))
              .when(F.col("in_table"), F.lit("key in table")))
    entity = file_entity("file_name")
    unknown = export_lines.where((F.col("line_number") > 1) & ~entity.isin(*ENTITY_COLUMNS)).dropDuplicates(
        ["file_name", "line_number"]).select(
        "file_name", "line_number", entity.alias("entity"), "line", split_csv("line").alias("fields"),
        F.lit("unknown entity").alias("reason"))
    return out.select("file_name", "line_number", "entity", "line", "fields", reason.alias("reason")).unionByName(unknown)


def file_outcomes(checked: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, invalid lines and whether the file loads. A file with only a header has no lines."""
    headers = export_lines.select("file_name", file_entity("file_name").alias("entity")).distinct()
    agg = checked.groupBy("file_name", "entity").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count("reason").alias("n_invalid_lines"))
    return headers.join(agg, ["file_name", "entity"], "left").fillna(0, ["n_data_lines", "n_invalid_lines"]).select(
        "file_name", "entity", "n_data_lines", "n_invalid_lines", (F.col("n_invalid_lines") == 0).alias("loaded"))


def _typed(kind: str, value: Column) -> Column:
    if kind == "uuid":
        return F.lower(value)
    if kind == "status":
        return F.when(value == "", None).otherwise(value).try_cast("int")
    if kind == "role":
        return F.when(value == "", None).otherwise(value)
    if kind == "timestamp":
        return value.try_cast("timestamp")
    if kind == "timestamp_local":
        # Zone-less target: keep the wall time and drop any offset.
        return F.regexp_replace(value, OFFSET_PATTERN, "").try_cast("timestamp_ntz")
    return value


def entity_rows(lines: DataFrame, entity: str) -> DataFrame:
    """Valid lines of one entity as rows of its table: lower-case ids, offsets read as UTC."""
    cols = ENTITY_COLUMNS[entity]
    fields = F.col("fields")
    return lines.where(F.col("entity") == entity).select(*[
        _typed(kind, F.when(F.try_element_at(fields, F.lit(i + 1)) == "", None)
               .otherwise(field_value(F.try_element_at(fields, F.lit(i + 1))))).alias(name)
        for i, (name, kind, _) in enumerate(cols)
    ])
