"""Reference SQL (DuckDB dialect) for the text jobs."""

_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+"

TEXT_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", value FROM text_messages
"""

HEADERS_SQL = f"""
SELECT partition, "offset",
       CASE WHEN starts_with(value, 'xxxx') THEN 'xxxx' ELSE 'Not xxxx' END AS header_title,
       CASE WHEN starts_with(value, 'xxxx') THEN substr(value, 5) ELSE 'None' END AS data_part
FROM ({TEXT_RECORDS_SQL}) t WHERE value IS NOT NULL
"""

MESSAGE_WORDS_SQL = f"""
WITH w AS (
  SELECT partition, "offset",
         list_filter(regexp_split_to_array(lower(value), '{_SEPARATOR}'), lambda x: x <> '') AS words
  FROM ({TEXT_RECORDS_SQL}) t WHERE value IS NOT NULL
)
SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM w, range(1, len(words) + 1) r(i)
"""

MESSAGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM ({MESSAGE_WORDS_SQL}) GROUP BY 1
"""

DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '{_SEPARATOR}')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY 1
"""
