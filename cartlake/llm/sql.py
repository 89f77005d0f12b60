"""DuckDB reference SQL for the corpus queries whose results can be expressed in SQL."""

DUPLICATE_GROUPS = """
WITH hashed AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

DOCUMENT_SIZES = "SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents"

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *,
        CASE WHEN payload_bytes >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to, NULL::VARCHAR AS problem
FROM linked
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS answers
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(answers) AS loss_chars,
    sha256(answers) AS loss_sha256
FROM joined
"""
