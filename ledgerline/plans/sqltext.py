"""Fragments for the reference SQL that states what several jobs return.

The reference SQL is plain DuckDB SQL over the stored tables registered as
views under their own names.  It is written apart from the Spark code and
serves as its test.
"""

from __future__ import annotations

from ledgerline.functions.tokens import DEVELOPMENT_KEY, _pads


def latest(table: str, key: str, live: bool = True) -> str:
    """Newest row per key (greatest updated_at, ties to the lowest batch), optionally live only."""
    keep = " AND NOT coalesce(is_deleted, false)" if live else ""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} "
        f"ORDER BY updated_at DESC NULLS LAST, _batch_id ASC NULLS LAST) = 1{keep})"
    )


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def utc_month(col: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {col})) AS DATE)"


def batch_date(col: str = "_batch_id") -> str:
    return f"CAST(strptime(regexp_extract({col}, '-(\\d{{8}})T', 1), '%Y%m%d') AS DATE)"


def token(col: str, key: str = DEVELOPMENT_KEY) -> str:
    """HMAC-SHA256 token of a text column, first 32 hex characters."""
    inner, outer = _pads(key)
    return (
        f"substr(sha256(unhex('{outer.hex()}') || unhex(sha256(unhex('{inner.hex()}') || encode({col})))), 1, 32)"
    )


def sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


DAILY_RATES_CTE = r"""
responses AS (
  SELECT path, modified_at, CAST(decode(content) AS JSON) AS doc,
         CAST(regexp_extract(path, 'requested=(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS requested_date
  FROM feed_files WHERE starts_with(path, 'inbound/fx/daily/')
),
rate_rows AS (
  SELECT path, modified_at, CAST(doc->>'date' AS DATE) AS rate_date, doc->>'base' AS base_currency,
         unnest(json_keys(doc->'rates')) AS quote_currency, doc
  FROM responses WHERE doc->>'date' = strftime(requested_date, '%Y-%m-%d') AND doc->>'base' = 'EUR'
),
landed_rates AS (
  SELECT rate_date, base_currency, quote_currency,
         CAST(json_extract_string(doc, '$.rates.' || quote_currency) AS DECIMAL(18,8)) AS rate, path
  FROM rate_rows
  WHERE json_type(doc, '$.rates.' || quote_currency) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND regexp_full_match(json_extract_string(doc, '$.rates.' || quote_currency), '-?[0-9]+(\.[0-9]{1,8})?')
  QUALIFY row_number() OVER (PARTITION BY rate_date, quote_currency ORDER BY modified_at, path) = 1
),
schedule AS (
  SELECT quote_currency, rate_date, rate,
         timezone('Europe/Berlin', rate_date + INTERVAL 16 HOUR) AS published_at,
         timezone('Europe/Berlin', CAST(rate_date + CASE isodow(rate_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE)
                  + INTERVAL 16 HOUR) AS next_published_at,
         rate_date = max(rate_date) OVER () AS is_latest_date
  FROM landed_rates
)"""


END_TS = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
START_TS = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"


def surrogate_key(id_col: str, valid_from: str) -> str:
    h = f"md5(CAST({id_col} AS VARCHAR) || '|' || strftime(timezone('UTC', {valid_from}), '%Y-%m-%d %H:%M:%S'))"
    return f"CAST((('0x' || substr({h}, 1, 16))::UBIGINT & 9223372036854775807::UBIGINT) AS BIGINT)"


def gate_cte(name: str, table: str, key: str, filled) -> str:
    """A CTE ``name``: every row of ``table`` with ``lands`` true when the contract gate lands it."""
    any_null = " OR ".join(f"{c} IS NULL" for c in filled)
    return f"""{name}_v AS (
  SELECT *, {key} IS NULL AS _null_key, ({any_null}) AS _bad,
         row_number() OVER (PARTITION BY _batch_id, {key} ORDER BY updated_at) AS _pos
  FROM {table}
),
{name} AS (
  SELECT *, NOT _null_key AND NOT _bad AND NOT coalesce(_pos > _first_valid, false) AS lands
  FROM (SELECT *, min(CASE WHEN NOT _null_key AND NOT _bad THEN _pos END)
                    OVER (PARTITION BY _batch_id, {key}) AS _first_valid FROM {name}_v)
)"""


def normalised_name(col: str) -> str:
    """Accents stripped, ß as SS, upper case, whitespace runs collapsed, trimmed."""
    return f"trim(regexp_replace(upper(replace(strip_accents({col}), 'ß', 'SS')), '[ \\t\\n\\r\\f]+', ' ', 'g'))"


MACRO_OBSERVATIONS_CTE = r"""
macro_files AS (
  SELECT path, modified_at, regexp_extract(path, '^inbound/macro/([^/]+)/', 1) AS series_id,
         TRY_CAST(try(decode(content)) AS JSON) AS doc
  FROM feed_files WHERE starts_with(path, 'inbound/macro/')
),
macro_obs AS (SELECT path, modified_at, series_id, unnest(CAST(doc->'observations' AS JSON[])) AS o FROM macro_files),
macro_parsed AS (
  SELECT path, modified_at, series_id, o->>'date' AS d, o->>'realtime_start' AS rs, o->>'realtime_end' AS re,
         o->>'value' AS v FROM macro_obs
),
macro_landed AS (
  SELECT series_id, CAST(d AS DATE) AS observation_date, CAST(rs AS DATE) AS realtime_start, CAST(re AS DATE) AS realtime_end,
         CASE WHEN v = '.' THEN NULL ELSE CAST(v AS DECIMAL(18,8)) END AS value
  FROM macro_parsed
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL
    AND regexp_full_match(rs, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(rs AS DATE) IS NOT NULL
    AND regexp_full_match(re, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(re AS DATE) IS NOT NULL
    AND (v = '.' OR (regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(v AS DECIMAL(18,8)) IS NOT NULL))
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date, realtime_start
                             ORDER BY modified_at DESC, path DESC) = 1
)"""

SANCTIONS_CTE = r"""
sanction_index AS (
  SELECT regexp_extract(path, '^(.*)/[^/]+$', 1) AS folder, CAST(decode(content) AS JSON) AS j
  FROM feed_files WHERE starts_with(path, 'inbound/sanctions/') AND ends_with(path, '/index.json')
),
sanction_files AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]+$', 1) AS folder,
         string_split(regexp_replace(try(decode(content)), '\n$', ''), chr(10)) AS lines
  FROM feed_files WHERE starts_with(path, 'inbound/sanctions/') AND ends_with(path, '/entities.json')
),
sanction_lines AS (
  SELECT path, folder, unnest(range(1, len(lines) + 1)) AS line_number, unnest(lines) AS line FROM sanction_files
),
sanction_entities AS (
  SELECT i.j->>'version' AS publisher_version, CAST(i.j->>'updated_at' AS TIMESTAMPTZ) AS published_at,
         l.j->>'id' AS entity_id, l.j->>'schema' AS entity_schema, l.j->>'caption' AS caption,
         TRY_CAST(l.j->'datasets' AS VARCHAR[]) AS datasets,
         TRY_CAST(l.j->'properties'->'name' AS VARCHAR[]) AS names,
         TRY_CAST(l.j->'properties'->'alias' AS VARCHAR[]) AS aliases,
         TRY_CAST(l.j->'properties'->'birthDate' AS VARCHAR[]) AS birth_dates,
         TRY_CAST(l.j->'properties'->'nationality' AS VARCHAR[]) AS nationalities,
         TRY_CAST(l.j->'properties'->'country' AS VARCHAR[]) AS countries,
         TRY_CAST(l.j->'properties'->'topics' AS VARCHAR[]) AS topics,
         TRY_CAST(l.j->>'first_seen' AS TIMESTAMPTZ) AS first_seen,
         TRY_CAST(l.j->>'last_change' AS TIMESTAMPTZ) AS last_change
  FROM (SELECT *, CAST(line AS JSON) AS j FROM sanction_lines
        WHERE json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT') l
  LEFT JOIN sanction_index i ON i.folder = l.folder
  QUALIFY row_number() OVER (PARTITION BY i.j->>'version', l.j->>'id' ORDER BY l.path, l.line_number) = 1
),
sanction_names AS (
  SELECT publisher_version, entity_id, raw_name, CASE WHEN bool_or(kind = 'name') THEN 'name' ELSE 'alias' END AS name_kind
  FROM (SELECT publisher_version, entity_id, unnest(coalesce(names, [])) AS raw_name, 'name' AS kind FROM sanction_entities
        UNION ALL
        SELECT publisher_version, entity_id, unnest(coalesce(aliases, [])), 'alias' FROM sanction_entities)
  WHERE raw_name IS NOT NULL GROUP BY ALL
)"""


_LAYOUT_1 = ("record_type", "transaction_reference", "transaction_date", "clearing_date", "network",
             "card_reference", "masked_pan", "merchant_category_code", "merchant_name", "presentment",
             "settlement_currency", "settlement_amount")
_LAYOUT_2 = tuple(c for c in _LAYOUT_1 if c != "merchant_name")
_REQUIRED = tuple(c for c in _LAYOUT_1 if c not in ("merchant_category_code", "merchant_name"))

CLEARING_CTE = f"""
clearing_raw AS (
  SELECT path, modified_at, sha256(content) AS content_sha256, try(decode(content)) AS txt,
         CASE WHEN CAST(timezone('UTC', modified_at) AS DATE) >= DATE '2025-10-01' THEN 2 ELSE 1 END AS layout
  FROM feed_files WHERE starts_with(path, 'inbound/clearing/')
),
clearing_lines AS (
  SELECT *, txt IS NOT NULL AS utf8,
         string_split(regexp_replace(coalesce(txt, ''), '\\n$', ''), chr(10)) AS lines,
         CASE layout WHEN 2 THEN [{sql_list(_LAYOUT_2)}] ELSE [{sql_list(_LAYOUT_1)}] END AS expected
  FROM clearing_raw
),
clearing_head AS (
  SELECT *, string_split(lines[1], ',') AS header,
         CASE WHEN len(lines) >= 2 THEN string_split(lines[2], ',') END AS cols,
         header[1] = 'H' AND len(header) = 7 AS header_ok,
         CASE WHEN header_ok THEN TRY_CAST(header[3] AS DATE) END AS settlement_date,
         CASE WHEN header_ok THEN TRY_CAST(header[4] AS INTEGER) END AS file_sequence,
         CASE WHEN header_ok THEN TRY_CAST(header[5] AS INTEGER) END AS revision,
         CASE WHEN len(lines) >= 4 THEN lines[3:len(lines) - 1] ELSE [] END AS body
  FROM clearing_lines
),
clearing_checked AS (
  SELECT *,
    row_number() OVER (PARTITION BY content_sha256 ORDER BY modified_at, path) > 1 AS is_copy,
    CASE WHEN NOT utf8 THEN 'encoding'
         WHEN NOT header_ok THEN 'header'
         WHEN cols IS NULL
           OR len(list_filter(expected, lambda c: NOT list_contains(cols, c))) > 0
           OR list_filter(cols, lambda c: list_contains(expected, c)) <> list_filter(expected, lambda c: list_contains(cols, c))
           THEN 'columns'
         WHEN len(lines) < 3 OR split_part(lines[-1], ',', 1) <> 'Z' THEN 'end'
         WHEN len(list_filter(body, lambda l: split_part(l, ',', 1) NOT IN ('D', 'T'))) > 0 THEN 'structure'
         WHEN TRY_CAST(nullif(split_part(lines[-1], ',', 2), '') AS BIGINT)
              IS DISTINCT FROM len(list_filter(body, lambda l: split_part(l, ',', 1) = 'D')) THEN 'count'
    END AS structural
  FROM clearing_head
),
clearing_verdicts AS (
  SELECT *,
    CASE WHEN is_copy THEN 'duplicate_content' WHEN structural IS NOT NULL OR decl_rank > 1 THEN 'refused' ELSE 'new' END
      AS outcome,
    CASE WHEN is_copy THEN NULL WHEN structural IS NOT NULL THEN structural WHEN decl_rank > 1 THEN 'declaration' END
      AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY settlement_date, file_sequence, revision,
                                     NOT is_copy AND structural IS NULL ORDER BY modified_at, path) AS decl_rank
        FROM clearing_checked)
),
clearing_d AS (
  SELECT path, modified_at, settlement_date, file_sequence, revision, cols, ln AS line_number, line,
    list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: CASE WHEN len(f) >= 2 AND f[1] = '"' AND f[-1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
      AS fields
  FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS ln, unnest(lines) AS line FROM clearing_verdicts WHERE outcome = 'new')
  WHERE ln >= 3 AND split_part(line, ',', 1) = 'D'
),
clearing_records AS (
  SELECT *, CASE WHEN len(fields) = len(cols) THEN map_from_entries(list_zip(cols, fields)) END AS rec,
    CASE WHEN len(fields) <> len(cols) THEN 'field_count'
         WHEN len(list_filter([{sql_list(_REQUIRED)}], lambda c: coalesce(rec[c], '') = '')) > 0 THEN 'blank'
         WHEN NOT (regexp_full_match(rec['transaction_date'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND TRY_CAST(rec['transaction_date'] AS DATE) IS NOT NULL
                   AND regexp_full_match(rec['clearing_date'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND TRY_CAST(rec['clearing_date'] AS DATE) IS NOT NULL) THEN 'date'
         WHEN NOT regexp_full_match(rec['settlement_amount'], '-?[0-9]+(\\.[0-9]{{1,4}})?') THEN 'amount'
    END AS reason
  FROM clearing_d
),
clearing_landed AS (
  SELECT path, line_number, settlement_date, file_sequence, revision, rec['transaction_reference'] AS transaction_reference,
         CAST(rec['transaction_date'] AS DATE) AS transaction_date, CAST(rec['clearing_date'] AS DATE) AS clearing_date,
         rec['network'] AS network, {token("rec['card_reference']")} AS card_token,
         nullif(rec['merchant_category_code'], '') AS merchant_category_code, rec['merchant_name'] AS merchant_name,
         rec['presentment'] AS presentment, rec['settlement_currency'] AS settlement_currency,
         CAST(rec['settlement_amount'] AS DECIMAL(18,4)) AS settlement_amount
  FROM clearing_records WHERE reason IS NULL
),
clearing_trailers AS (
  SELECT path, ln AS line_number, settlement_date, file_sequence, revision,
         split_part(line, ',', 2) AS network, split_part(line, ',', 3) AS settlement_currency,
         TRY_CAST(split_part(line, ',', 4) AS BIGINT) AS record_count,
         TRY_CAST(split_part(line, ',', 5) AS DECIMAL(18,4)) AS amount_total
  FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS ln, unnest(lines) AS line FROM clearing_verdicts WHERE outcome = 'new')
  WHERE ln >= 3 AND split_part(line, ',', 1) = 'T'
)"""


def gate_reasons_cte(name: str, table: str, key: str, filled, order) -> str:
    """Like ``gate_cte`` with ``reason`` and ``column_name`` of every refused row."""
    first_null = "coalesce(" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in order if c in set(filled)) + ")"
    return gate_cte(name + "_g", table, key, filled) + f""",
{name} AS (
  SELECT *, CASE WHEN _null_key THEN 'null_key' WHEN coalesce(_pos > _first_valid, false) THEN 'duplicate_key'
                 WHEN _bad THEN 'null_value' END AS reason,
         CASE WHEN _null_key OR coalesce(_pos > _first_valid, false) THEN NULL ELSE {first_null} END AS column_name
  FROM {name}_g
)"""


def trigram_list(text: str) -> str:
    return f"list_distinct(list_transform(range(1, length({text}) - 1), lambda i: substring({text}, i, 3)))"


UNICODE_TRIM = r"regexp_replace({0}, '^[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+|[\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+$', '', 'g')"
