"""Card clearing files: envelope checks, declarations and detail records.

A clearing file is UTF-8 CSV with LF line ends: an ``H`` header
(processor_id, settlement_date, file_sequence, revision, created_at,
layout_version), a column line, ``D`` detail records, ``T`` trailers per
network and currency, and a ``Z`` end record with the detail count.

Each file is one row of the feed listing; its lines are worked on with
Spark's array functions inside that row, so envelope checks need no
shuffle.  Only the ordering rules (an earlier copy of the same bytes, an
earlier file with the same declaration) use windows, partitioned by content
hash and by declaration respectively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.checks import ISO_DATE, PLAIN_DECIMAL4
from ledgerline.functions.tokens import token
from ledgerline.sources.feeds import CLEARING_PREFIX, is_utf8, text_of

# Column names of clearing layout 1; layout 2 drops merchant_name.
LAYOUT_1 = (
    "record_type", "transaction_reference", "transaction_date", "clearing_date", "network",
    "card_reference", "masked_pan", "merchant_category_code", "merchant_name", "presentment",
    "settlement_currency", "settlement_amount",
)
LAYOUT_2 = tuple(c for c in LAYOUT_1 if c != "merchant_name")
LAYOUT_2_FROM = "2025-10-01"  # layout 2 is in force for files modified on or after this date
OPTIONAL_FIELDS = ("merchant_category_code", "merchant_name")
REFUSAL_REASONS = ("encoding", "header", "columns", "end", "structure", "count", "declaration")

# A CSV field: a quoted string with doubled inner quotes, or unquoted text.
CSV_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def _item(arr: Column, index: int) -> Column:
    """0-based array element, null when the array is shorter."""
    return F.try_element_at(arr, F.lit(index + 1))


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line, unquoted (quotes removed, doubled quotes undone)."""
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def csv_join(fields: Column) -> Column:
    """Join fields with commas, quoting a field that holds a comma, quote or line break."""
    return F.array_join(
        F.transform(
            fields,
            lambda f: F.when(
                f.rlike('[,"\n\r]'), F.concat(F.lit('"'), F.regexp_replace(f, '"', '""'), F.lit('"'))
            ).otherwise(f),
        ),
        ",",
    )


def first_field(line: Column) -> Column:
    return F.regexp_extract(line, r"^([^,]*)", 1)


# Contract versions of the clearing layout: (version, in force from, column names).
LAYOUT_VERSIONS = ((1, None, LAYOUT_1), (2, LAYOUT_2_FROM, LAYOUT_2))


def expected_layout(modified_at: Column) -> tuple[Column, Column]:
    """(layout version, expected column names) in force on modified_at's UTC date.

    The highest version whose in-force date is null or on or before that day
    applies; the layout table is small and fixed, so it becomes a CASE
    expression rather than a join.
    """
    day = F.to_date(modified_at)
    version, names = None, None
    for number, start, columns in sorted(LAYOUT_VERSIONS, key=lambda v: v[0]):
        applies = F.lit(True) if start is None else day >= F.lit(start).cast("date")
        version = F.when(applies, F.lit(number)) if version is None else F.when(applies, F.lit(number)).otherwise(version)
        names = (F.when(applies, _lit_array(columns)) if names is None
                 else F.when(applies, _lit_array(columns)).otherwise(names))
    return version, names


def clearing_files(feed: DataFrame) -> DataFrame:
    """Clearing files with their lines and header fields parsed."""
    f = feed.where(F.col("path").startswith(CLEARING_PREFIX))
    text = F.regexp_replace(text_of("content"), r"\n\z", "")
    layout, expected = expected_layout(F.col("modified_at"))
    return f.select(
        "path", "modified_at", "content",
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        is_utf8("content").alias("utf8"),
        F.split(text, "\n").alias("lines"),
        layout.alias("layout"),
        expected.alias("expected"),
    ).select(
        "*",
        F.split(_item(F.col("lines"), 0), ",").alias("header"),
        F.when(F.size("lines") >= 2, F.split(_item(F.col("lines"), 1), ",")).alias("columns"),
    ).select(
        "*",
        ((_item(F.col("header"), 0) == "H") & (F.size("header") == 7)).alias("header_ok"),
    ).select(
        "*",
        F.when(F.col("header_ok"), F.try_to_date(_item(F.col("header"), 2), "yyyy-MM-dd")).alias("settlement_date"),
        F.when(F.col("header_ok"), _item(F.col("header"), 3).try_cast("int")).alias("file_sequence"),
        F.when(F.col("header_ok"), _item(F.col("header"), 4).try_cast("int")).alias("revision"),
    )


def in_layout_order(files: DataFrame) -> DataFrame:
    """Files whose fields follow the layout in force, then the added names, whatever order the column line has.

    A column line that lacks a name stays as it is.
    """
    names, layout = F.col("columns"), F.col("expected")
    complete = F.forall(layout, lambda c: F.array_contains(names, c))
    return files.withColumn(
        "columns", F.when(complete, F.concat(layout, F.filter(names, lambda c: ~F.array_contains(layout, c)))).otherwise(names))


def header_drift(files: DataFrame) -> DataFrame:
    """How each file's column line departs from the layout in force."""
    cols, exp = F.col("columns"), F.col("expected")
    shared_in_file = F.filter(cols, lambda c: F.array_contains(exp, c))
    shared_in_expected = F.filter(exp, lambda c: F.array_contains(cols, c))
    return files.where(F.col("utf8") & (F.size("lines") >= 2)).select(
        "path", "modified_at", "layout", "columns", "expected",
        F.filter(cols, lambda c: ~F.array_contains(exp, c)).alias("added"),
        F.filter(exp, lambda c: ~F.array_contains(cols, c)).alias("missing"),
        (shared_in_file != shared_in_expected).alias("reordered"),
    ).withColumn("breaking", (F.size("missing") > 0) | F.col("reordered"))


def file_verdicts(files: DataFrame) -> DataFrame:
    """One verdict per file: duplicate_content, refused (with reason) or new.

    Earlier means smaller (modified_at, path).  Checks run in order:
    encoding, header, columns, end, structure, count, then declaration
    (an earlier new file with the same settlement date, sequence and
    revision).
    """
    lines = F.col("lines")
    n = F.size(lines)
    between = F.slice(lines, 3, F.greatest(n - 3, F.lit(0)))
    last = F.element_at(lines, -1)
    d_lines = F.size(F.filter(between, lambda l: first_field(l) == "D"))
    z_count = _item(F.split(last, ","), 1).try_cast("bigint")
    drift_missing = F.size(F.filter(F.col("expected"), lambda c: ~F.array_contains(F.col("columns"), c))) > 0
    drift_reorder = F.filter(F.col("columns"), lambda c: F.array_contains(F.col("expected"), c)) != F.filter(
        F.col("expected"), lambda c: F.array_contains(F.col("columns"), c)
    )
    structural = (
        F.when(~F.col("utf8"), F.lit("encoding"))
        .when(~F.col("header_ok"), F.lit("header"))
        .when(F.col("columns").isNull() | drift_missing | drift_reorder, F.lit("columns"))
        .when((n < 3) | (first_field(last) != "Z"), F.lit("end"))
        .when(F.exists(between, lambda l: ~first_field(l).isin("D", "T")), F.lit("structure"))
        .when(~F.coalesce(z_count == d_lines, F.lit(False)), F.lit("count"))
    )
    w_copy = Window.partitionBy("content_sha256").orderBy("modified_at", "path")
    staged = files.withColumn("_copy", F.row_number().over(w_copy) > 1).withColumn(
        "_structural", structural
    ).withColumn("d_lines", d_lines)
    candidate = ~F.col("_copy") & F.col("_structural").isNull()
    w_decl = Window.partitionBy("settlement_date", "file_sequence", "revision", "_cand").orderBy("modified_at", "path")
    staged = staged.withColumn("_cand", candidate).withColumn("_decl_rank", F.row_number().over(w_decl))
    return staged.withColumn(
        "outcome",
        F.when(F.col("_copy"), F.lit("duplicate_content"))
        .when(F.col("_structural").isNotNull() | (F.col("_decl_rank") > 1), F.lit("refused"))
        .otherwise(F.lit("new")),
    ).withColumn(
        "reason",
        F.when(F.col("_copy"), F.lit(None).cast("string"))
        .when(F.col("_structural").isNotNull(), F.col("_structural"))
        .when(F.col("_decl_rank") > 1, F.lit("declaration")),
    ).drop("_copy", "_structural", "_cand", "_decl_rank")


def _field(name: str) -> Column:
    return F.col("rec")[name]


def detail_lines(verdicts: DataFrame) -> DataFrame:
    """Every D line of new files with its fields and per-record refusal reason."""
    new = verdicts.where(F.col("outcome") == "new")
    exploded = new.select(
        "path", "modified_at", "settlement_date", "file_sequence", "revision", "columns", "layout",
        F.posexplode("lines").alias("_pos", "line"),
    ).where((F.col("_pos") >= 2) & (first_field(F.col("line")) == "D"))
    parsed = exploded.select(
        "*",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        csv_fields(F.col("line")).alias("fields"),
    ).drop("_pos")
    named = F.when(
        F.size("fields") == F.size("columns"), F.map_from_arrays(F.col("columns"), F.col("fields"))
    )
    parsed = parsed.withColumn("rec", named)
    field = _field
    required = [c for c in LAYOUT_1 if c not in OPTIONAL_FIELDS]
    blank = F.exists(
        _lit_array(required),
        lambda c: F.coalesce(F.col("rec")[c], F.lit("")) == "",
    )
    bad_date = ~(field("transaction_date").rlike(ISO_DATE) & F.try_to_date(field("transaction_date"), "yyyy-MM-dd").isNotNull()) | ~(
        field("clearing_date").rlike(ISO_DATE) & F.try_to_date(field("clearing_date"), "yyyy-MM-dd").isNotNull()
    )
    bad_amount = ~field("settlement_amount").rlike(PLAIN_DECIMAL4) | field("settlement_amount").try_cast("decimal(18,4)").isNull()
    reason = (
        F.when(F.col("rec").isNull(), F.lit("field_count"))
        .when(blank, F.lit("blank"))
        .when(bad_date, F.lit("date"))
        .when(bad_amount, F.lit("amount"))
    )
    return parsed.withColumn("reason", reason)


def landed_records(details: DataFrame, token_key: str) -> DataFrame:
    """Detail records that pass validation, typed, card reference tokenised."""
    rec = _field
    return details.where(F.col("reason").isNull()).select(
        "path", "line_number", "settlement_date", "file_sequence", "revision",
        rec("transaction_reference").alias("transaction_reference"),
        F.to_date(rec("transaction_date")).alias("transaction_date"),
        F.to_date(rec("clearing_date")).alias("clearing_date"),
        rec("network").alias("network"),
        token(rec("card_reference"), token_key).alias("card_token"),
        F.when(rec("merchant_category_code") != "", rec("merchant_category_code")).alias("merchant_category_code"),
        rec("merchant_name").alias("merchant_name"),
        rec("presentment").alias("presentment"),
        rec("settlement_currency").alias("settlement_currency"),
        rec("settlement_amount").cast("decimal(18,4)").alias("settlement_amount"),
        "line",
    )


def trailers(verdicts: DataFrame) -> DataFrame:
    """T lines of new files with the header columns."""
    new = verdicts.where(F.col("outcome") == "new")
    t = new.select(
        "path", "settlement_date", "file_sequence", "revision",
        F.posexplode("lines").alias("_pos", "line"),
    ).where((F.col("_pos") >= 2) & (first_field(F.col("line")) == "T"))
    fields = F.split(F.col("line"), ",")
    return t.select(
        "path", (F.col("_pos") + 1).cast("int").alias("line_number"),
        "settlement_date", "file_sequence", "revision",
        _item(fields, 1).alias("network"),
        _item(fields, 2).alias("settlement_currency"),
        _item(fields, 3).try_cast("bigint").alias("record_count"),
        _item(fields, 4).try_cast("decimal(18,4)").alias("amount_total"),
    )


def tokenised_payloads(details: DataFrame, token_key: str) -> DataFrame:
    """Each D line re-serialised with its card identifier tokenised.

    With the column line's field count, card_reference is replaced; otherwise
    every non-empty field after the first.  A file is refused (its payloads
    dropped) when a card reference of 4 or more characters from the file
    survives in any of its payloads.
    """
    idx = F.array_position(F.col("columns"), "card_reference")
    fits = F.size("fields") == F.size("columns")
    tokenised = F.when(
        fits,
        F.transform("fields", lambda f, i: F.when(i + 1 == idx, token(f, token_key)).otherwise(f)),
    ).otherwise(
        F.transform("fields", lambda f, i: F.when((i > 0) & (f != ""), token(f, token_key)).otherwise(f))
    )
    payloads = details.select(
        "path", "line_number",
        csv_join(tokenised).alias("payload"),
        F.when(fits, F.element_at("fields", idx.cast("int"))).alias("_ref"),
    )
    refs = payloads.where(F.length("_ref") >= 4).select(
        "path", F.col("_ref").alias("ref"), F.substring("_ref", 1, 4).alias("gram")
    ).distinct()
    # Candidate (payload, reference) pairs share the reference's first 4-gram;
    # each candidate is then verified with an exact substring test.
    grams = payloads.select(
        "path", "line_number",
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("payload") - 3, F.lit(1))),
            lambda i: F.substring("payload", i, 4),
        ))).alias("gram"),
    )
    # Spark takes lines and 4-grams to be as small as the files they come from and would broadcast them.
    candidates = grams.join(refs.hint("merge"), ["path", "gram"]).select("path", "line_number", "ref").hint("merge")
    leaks = payloads.join(candidates, ["path", "line_number"]).where(F.col("payload").contains(F.col("ref"))).select(
        "path"
    ).distinct()
    return payloads.join(leaks, "path", "left_anti").select("path", "line_number", "payload")
