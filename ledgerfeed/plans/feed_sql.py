"""DuckDB SQL that states what the feed jobs return, used to test them.

DuckDB has no XML parser, so these statements read the feed documents with
regular expressions. They hold for documents laid out as delivered feeds are
(declaration, one root, OPER records with plain child elements); the Spark
jobs themselves use a real XML parser.
"""

from __future__ import annotations

from ledgerfeed.schemas import FEED_COLUMNS, FEED_ELEMENTS

_WS_TRIM = r"regexp_replace({x}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def _unescape(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
        f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')"
    )


def _element(tag: str) -> tuple[str, str]:
    count = f"len(regexp_extract_all(block, '<{tag}(?:\\s[^>]*)?/?>'))"
    text = f"regexp_extract(block, '(?s)<{tag}(?:\\s[^>]*)?>(.*?)</{tag}\\s*>', 1)"
    value = f"nullif({_WS_TRIM.format(x=_unescape(text))}, '')"
    return count, value


def _raw_records_select() -> tuple[list[str], list[str]]:
    counts, values = [], []
    for tag, col in zip(FEED_ELEMENTS, FEED_COLUMNS):
        n, v = _element(tag)
        counts.append(f"{n} AS n_{col}")
        values.append(f"CASE WHEN n_{col} = 1 THEN {v} END AS {col}")
    return counts, values


# Distinct files, their status, and one row per OPER record with raw element texts.
SHREDDED_FEEDS_SQL = """
feed_files AS (
    SELECT file_name, any_value(payload) AS payload FROM ophist_feeds GROUP BY file_name
),
feed_docs AS (
    SELECT file_name, regexp_replace(payload, '^' || chr(65279), '') AS doc FROM feed_files
),
feed_roots AS (
    SELECT file_name, doc,
           regexp_extract(doc, '^(?:<\\?xml[^>]*\\?>)?\\s*<([A-Za-z_][A-Za-z0-9_.:-]*)', 1) AS root,
           regexp_replace(doc, '[ \\t\\r\\n]+$', '') AS tail_trimmed
    FROM feed_docs
),
feed_status AS (
    SELECT file_name, doc,
           CASE
             WHEN root = '' THEN 'not_well_formed'
             WHEN NOT (ends_with(tail_trimmed, '</' || root || '>')
                       OR regexp_matches(tail_trimmed, '^(?:<\\?xml[^>]*\\?>)?\\s*<' || root || '\\s*/>$'))
               THEN 'not_well_formed'
             WHEN root <> 'LIST' THEN 'wrong_root'
             ELSE 'ok'
           END AS status
    FROM feed_roots
),
feed_blocks AS (
    SELECT file_name, regexp_extract_all(doc, '(?s)<OPER\\s*/>|<OPER\\s*>.*?</OPER\\s*>') AS blocks
    FROM feed_status WHERE status = 'ok'
),
feed_records_0 AS (
    SELECT file_name, unnest(blocks) AS block, unnest(range(1, len(blocks) + 1)) AS oper_no FROM feed_blocks
),
feed_records_1 AS (
    SELECT file_name, CAST(oper_no AS INTEGER) AS oper_no, block, {counts} FROM feed_records_0
),
raw_records AS (
    SELECT file_name, oper_no, block, {values},
           ({repeated}) AS repeated
    FROM feed_records_1
)"""

_counts, _values = _raw_records_select()
SHREDDED_FEEDS_SQL = SHREDDED_FEEDS_SQL.format(
    counts=", ".join(_counts),
    values=", ".join(_values),
    repeated=" OR ".join(f"n_{c} > 1" for c in FEED_COLUMNS),
)

TIME_PATTERN_SQL = _TIME = r"'^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$'"

# Typed operations: records without repeated elements, dates and amounts typed.
TYPED_OPERATIONS_CTE = SHREDDED_FEEDS_SQL + f""",
typed_parts AS (
    SELECT *, regexp_extract(value_date, {_TIME}, ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS vd
    FROM raw_records WHERE NOT repeated
),
typed_operations AS (
    SELECT file_name, tran_type, doc_no,
           CASE WHEN regexp_matches(value_date, {_TIME})
                 AND CAST(coalesce(nullif(vd.ss, ''), '0') AS INTEGER) < 60
                THEN CAST(try_strptime(
                    printf('%02d.%02d.%04d %02d:%02d:%02d',
                           CAST(vd.d AS INTEGER), CAST(vd.m AS INTEGER), CAST(vd.y AS INTEGER),
                           CAST(coalesce(nullif(vd.hh, ''), '0') AS INTEGER),
                           CAST(coalesce(nullif(vd.mi, ''), '0') AS INTEGER),
                           CAST(coalesce(nullif(vd.ss, ''), '0') AS INTEGER)),
                    '%d.%m.%Y %H:%M:%S') AS TIMESTAMP)
           END AS value_date,
           CASE WHEN regexp_matches(credit_value, '^-?([0-9]{{1,16}}(\\.[0-9]{{1,2}})?|\\.[0-9]{{1,2}})$')
                THEN CAST(credit_value AS DECIMAL(18,2)) END AS credit_value,
           debit_wallet_no, credit_wallet_no, credit_value AS credit_value_text
    FROM typed_parts
)"""

# Match keys over typed operations.
MATCH_KEYS_CTE = TYPED_OPERATIONS_CTE + """,
keyed_operations AS (
    SELECT *,
           CASE WHEN tran_type = '41647e36-9d73-403a-8f97-1a969a74ca4f' THEN debit_wallet_no
                ELSE credit_wallet_no END AS card_key,
           CASE WHEN regexp_matches(
                  CASE WHEN contains(doc_no, '_') THEN substr(doc_no, 1, length(doc_no) - 2) ELSE doc_no END,
                  '^[+-]?[0-9]+$')
                THEN TRY_CAST(CASE WHEN contains(doc_no, '_') THEN substr(doc_no, 1, length(doc_no) - 2)
                                   ELSE doc_no END AS BIGINT)
           END AS base_id
    FROM typed_operations
),
unmatched_operations AS (
    SELECT o.* FROM keyed_operations o
    WHERE NOT EXISTS (
        SELECT 1 FROM card_ledger l
        WHERE l.date_of = o.value_date AND l.card_num = o.card_key AND l.id = o.base_id
    )
)"""


# Fields parsed from delivered file names, one row per distinct file name.
FILE_NAME_FIELDS_CTE = r"""
file_names AS (
    SELECT DISTINCT file_name FROM ophist_feeds
),
name_fields AS (
    SELECT file_name,
           regexp_matches(file_name, '^(.+)_transport_(\d{8}_\d{6})_(\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2})\.xml$')
             AS full_form,
           regexp_extract(file_name, '^(.+)_transport_(\d{8}_\d{6})_(\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2})\.xml$',
                          ['kind', 'cut', 'exp']) AS parts
    FROM file_names
),
file_fields AS (
    SELECT file_name,
           CASE WHEN full_form THEN parts.kind END AS kind,
           CASE WHEN full_form THEN CAST(try_strptime(parts.cut, '%d%m%Y_%H%M%S') AS TIMESTAMP) END AS cutoff,
           CASE WHEN full_form THEN CAST(try_strptime(parts.exp, '%Y-%m-%d %H-%M-%S') AS TIMESTAMP) END
             AS exported_at
    FROM name_fields
)"""

# Business day stamped after '03_ophist_transport_' in a file name.
OPHIST_DAY_SQL = (
    "CAST(try_strptime(regexp_extract({x}, '^03_ophist_transport_([0-9]{{8}})', 1), '%d%m%Y') AS DATE)"
)


def with_ctes(ctes: str, select: str) -> str:
    """A full statement: the given CTE chain followed by a final SELECT."""
    return f"WITH {ctes.strip()}\n{select.strip()}\n"
