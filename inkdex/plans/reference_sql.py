"""Reference SQL (DuckDB dialect) for jobs in :mod:`inkdex.plans.jobs`.

Each constant states, over the input tables registered as views under their
own names, what one job returns with its default parameters. The test suite
runs them with DuckDB and compares the rows with the Spark jobs.
"""

# Latest row per path at or before 2025-01-01, tombstones removing the path.
SNAPSHOT_AS_OF = """
WITH r AS (SELECT DISTINCT * FROM note_versions
           WHERE committed_at <= TIMESTAMP '2025-01-01 00:00:00'),
l AS (SELECT *, row_number() OVER (PARTITION BY notebook_id, path ORDER BY rev DESC) AS rn FROM r)
SELECT notebook_id, path, rev, title, body, mtime, section FROM l WHERE rn = 1 AND NOT deleted
"""

# Net differences between the snapshots at 2025-01-01 and 2026-01-01.
SNAPSHOT_DIFF = """
WITH r AS (SELECT DISTINCT notebook_id, path, rev, title, body, mtime, section, deleted, committed_at
           FROM note_versions),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notebook_id, path ORDER BY rev DESC) rn
                     FROM r WHERE committed_at <= TIMESTAMP '2025-01-01 00:00:00')
      WHERE rn = 1 AND NOT deleted),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notebook_id, path ORDER BY rev DESC) rn
                     FROM r WHERE committed_at <= TIMESTAMP '2026-01-01 00:00:00')
      WHERE rn = 1 AND NOT deleted)
SELECT coalesce(a.notebook_id, b.notebook_id) AS notebook_id, coalesce(a.path, b.path) AS path,
       CASE WHEN a.path IS NULL THEN 'added' WHEN b.path IS NULL THEN 'deleted' ELSE 'modified' END AS status,
       b.body AS new_body
FROM a FULL OUTER JOIN b ON a.notebook_id = b.notebook_id AND a.path = b.path
WHERE a.path IS NULL OR b.path IS NULL
   OR a.title IS DISTINCT FROM b.title OR a.body IS DISTINCT FROM b.body
   OR a.mtime IS DISTINCT FROM b.mtime OR a.section IS DISTINCT FROM b.section
"""

# Per path: versions, deletions, first and last revision and liveness.
NOTE_HISTORY = """
WITH r AS (SELECT DISTINCT notebook_id, path, rev, deleted, committed_at FROM note_versions)
SELECT notebook_id, path,
       count(*) FILTER (WHERE NOT deleted) AS versions,
       count(*) FILTER (WHERE deleted) AS deletions,
       min(rev) AS first_rev, max(rev) AS last_rev,
       arg_min(committed_at, rev) AS first_at, arg_max(committed_at, rev) AS last_at,
       NOT arg_max(deleted, rev) AS live
FROM r GROUP BY notebook_id, path
"""

# Commits with no row in the revision log.
EMPTY_COMMITS = """
SELECT notebook_id, rev, commit_id, committed_at, message FROM commits c
WHERE NOT EXISTS (SELECT 1 FROM note_versions v WHERE v.notebook_id = c.notebook_id AND v.rev = c.rev)
"""

# Paths whose newest row is a tombstone, with their last live text.
DELETED_NOTES = """
WITH r AS (SELECT DISTINCT notebook_id, path, rev, deleted, committed_at, title, body, section
           FROM note_versions),
l AS (SELECT notebook_id, path, arg_max(deleted, rev) AS last_deleted, max(rev) AS deleted_rev,
             arg_max(committed_at, rev) AS deleted_at
      FROM r GROUP BY notebook_id, path),
v AS (SELECT * FROM (SELECT notebook_id, path, body, title, section,
                            row_number() OVER (PARTITION BY notebook_id, path ORDER BY rev DESC) AS rn
                     FROM r WHERE NOT deleted) WHERE rn = 1)
SELECT l.notebook_id, l.path, l.deleted_rev, l.deleted_at,
       v.body AS last_body, v.title AS last_title, v.section AS last_section
FROM l JOIN v ON l.notebook_id = v.notebook_id AND l.path = v.path
WHERE l.last_deleted
"""

_LATEST = """
WITH r AS (SELECT DISTINCT * FROM note_versions),
live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notebook_id, path ORDER BY rev DESC) AS rn
                        FROM r) WHERE rn = 1 AND NOT deleted)
"""

# Every live note with score 1.
MATCH_ALL = _LATEST + "SELECT notebook_id, path, 1.0::DOUBLE AS score FROM live"

# The live note keyed 'inbox.md' per notebook, scored by the IDF at df = 1.
MATCH_PATH = _LATEST + """
, n AS (SELECT notebook_id, count(*) AS n FROM live GROUP BY notebook_id)
SELECT live.notebook_id, live.path, ln(1 + (n.n - 0.5) / 1.5) AS score
FROM live JOIN n USING (notebook_id) WHERE live.path = 'inbox.md'
"""

# Position, predecessor and changed-path count of every commit.
REVISION_INDEX = """
WITH ch AS (SELECT notebook_id, rev, count(DISTINCT path) AS n FROM note_versions GROUP BY notebook_id, rev)
SELECT c.notebook_id, c.rev, c.commit_id,
       row_number() OVER (PARTITION BY c.notebook_id ORDER BY c.rev, c.commit_id) AS seq,
       (SELECT max(c2.rev) FROM commits c2
        WHERE c2.notebook_id = c.notebook_id AND c2.rev < c.rev) AS prev_rev,
       coalesce(ch.n, 0) AS changed_paths
FROM commits c LEFT JOIN ch ON c.notebook_id = ch.notebook_id AND c.rev = ch.rev
"""

# The documents table projected onto the five note fields.
TO_NOTES_DOCUMENTS = """
SELECT source || '/' || CAST(doc_id AS VARCHAR) || '.txt' AS path,
       CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, 1, strpos(text, chr(10)) - 1)
            ELSE text END AS title,
       text AS body, CAST(NULL AS VARCHAR) AS mtime, lang AS section
FROM documents
"""

# Distance of each notebook's sync cursor from its latest commit.
CURSOR_LAG = """
WITH lat AS (SELECT notebook_id, max(rev) AS latest_rev, arg_max(committed_at, rev) AS latest_at
             FROM commits GROUP BY notebook_id),
nb AS (SELECT n.*, (n.indexed_rev IS NULL OR EXISTS (
                      SELECT 1 FROM commits c WHERE c.notebook_id = n.notebook_id AND c.rev = n.indexed_rev))
                   AS valid
       FROM notebooks n)
SELECT nb.notebook_id, lat.latest_rev, nb.valid AS cursor_valid,
       CASE WHEN nb.valid THEN (SELECT count(*) FROM commits c WHERE c.notebook_id = nb.notebook_id
                                  AND (nb.indexed_rev IS NULL OR c.rev > nb.indexed_rev)) END AS revs_behind,
       CASE WHEN nb.valid THEN (SELECT count(DISTINCT path) FROM note_versions v
                                WHERE v.notebook_id = nb.notebook_id
                                  AND (nb.indexed_rev IS NULL OR v.rev > nb.indexed_rev)) END AS changed_paths,
       CASE WHEN nb.valid THEN CAST(floor((epoch_us(lat.latest_at) - epoch_us(coalesce(
                (SELECT c.committed_at FROM commits c WHERE c.notebook_id = nb.notebook_id
                   AND c.rev = nb.indexed_rev), nb.created_at))) / 1000000.0) AS BIGINT) END AS lag_seconds
FROM nb LEFT JOIN lat ON nb.notebook_id = lat.notebook_id
"""

# Analysed body terms of live notes: runs of letters or digits, lowercased, under 40 bytes.
_LIVE_TOKENS = _LATEST + r"""
, fields AS (
    SELECT notebook_id, path, 'title' AS field, title AS text FROM live
    UNION ALL SELECT notebook_id, path, 'body', body FROM live
    UNION ALL SELECT notebook_id, path, 'mtime', mtime FROM live
    UNION ALL SELECT notebook_id, path, 'section', section FROM live),
runs AS (SELECT notebook_id, path, field,
                regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+') AS r FROM fields),
toks AS (SELECT notebook_id, path, field, unnest(r) AS tok, unnest(generate_series(0, len(r) - 1)) AS pos
         FROM runs),
kept AS (SELECT notebook_id, path, field, pos, lower(tok) AS term FROM toks WHERE strlen(tok) < 40)
"""

# Body vocabulary per notebook with document and collection frequency.
TERM_DICTIONARY = _LIVE_TOKENS + """
SELECT notebook_id, term, count(DISTINCT path) AS df, count(*) AS cf
FROM kept WHERE field = 'body' GROUP BY notebook_id, term
"""

# Kept tokens per live note and field, exact and quantized.
DOC_LENGTHS = _LIVE_TOKENS + """
, dl AS (SELECT f.notebook_id, f.path, f.field, count(k.term) AS dl
         FROM fields f LEFT JOIN kept k
           ON f.notebook_id = k.notebook_id AND f.path = k.path AND f.field = k.field
         GROUP BY f.notebook_id, f.path, f.field)
SELECT notebook_id, path, field, dl,
       CASE WHEN dl < 40 THEN dl
            ELSE 24 + (((dl - 24) >> (CAST(floor(log2(dl - 24)) AS INTEGER) - 3))
                       << (CAST(floor(log2(dl - 24)) AS INTEGER) - 3)) END AS dl_q
FROM dl
"""

# Note count, token count and mean length per notebook and text field.
FIELD_STATS = _LIVE_TOKENS + """
, n AS (SELECT notebook_id, count(*) AS n_docs FROM live GROUP BY notebook_id),
t AS (SELECT notebook_id, field, count(*) AS n_tokens FROM kept GROUP BY notebook_id, field),
f AS (SELECT DISTINCT notebook_id, field FROM fields)
SELECT f.notebook_id, f.field, n.n_docs, coalesce(t.n_tokens, 0) AS n_tokens,
       coalesce(t.n_tokens, 0) / n.n_docs AS avgdl
FROM f JOIN n ON f.notebook_id = n.notebook_id
LEFT JOIN t ON f.notebook_id = t.notebook_id AND f.field = t.field
"""

# Document frequency and IDF per notebook, field and term.
TERM_STATS = _LIVE_TOKENS + """
, n AS (SELECT notebook_id, count(*) AS n_docs FROM live GROUP BY notebook_id),
d AS (SELECT notebook_id, field, term, count(DISTINCT path) AS df FROM kept
      GROUP BY notebook_id, field, term)
SELECT d.notebook_id, d.field, d.term, d.df, ln(1 + (n.n_docs - d.df + 0.5) / (d.df + 0.5)) AS idf
FROM d JOIN n ON d.notebook_id = n.notebook_id
"""

# Runs of 40 or more UTF-8 bytes, as written, with their positions.
OVER_LONG_TOKENS = _LIVE_TOKENS + """
SELECT notebook_id, path, field, CAST(pos AS INTEGER) AS pos, tok AS token,
       CAST(strlen(tok) AS INTEGER) AS byte_length
FROM toks WHERE strlen(tok) >= 40
"""

# Commits and additions, edits and deletions per notebook and month.
NOTEBOOK_ACTIVITY = """
WITH r AS (SELECT DISTINCT notebook_id, path, rev, deleted, committed_at FROM note_versions),
k AS (SELECT *, lag(deleted) OVER (PARTITION BY notebook_id, path ORDER BY rev) AS prev_deleted FROM r),
ch AS (SELECT notebook_id, CAST(date_trunc('month', committed_at) AS DATE) AS month,
              count(*) FILTER (WHERE deleted) AS deleted,
              count(*) FILTER (WHERE NOT deleted AND prev_deleted = false) AS edited,
              count(*) FILTER (WHERE NOT deleted AND (prev_deleted IS NULL OR prev_deleted)) AS added
       FROM k GROUP BY ALL),
cm AS (SELECT c.notebook_id, CAST(date_trunc('month', c.committed_at) AS DATE) AS month,
              count(*) AS commits,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM note_versions v
                  WHERE v.notebook_id = c.notebook_id AND v.rev = c.rev)) AS empty_commits
       FROM commits c GROUP BY ALL)
SELECT cm.notebook_id, cm.month, cm.commits, cm.empty_commits,
       coalesce(ch.added, 0) AS added, coalesce(ch.edited, 0) AS edited, coalesce(ch.deleted, 0) AS deleted
FROM cm LEFT JOIN ch ON cm.notebook_id = ch.notebook_id AND cm.month = ch.month
"""

# Rows that arrived after a higher revision of their notebook, by direct comparison.
LATE_VERSION_ROWS = """
WITH r AS (SELECT DISTINCT notebook_id, path, rev, committed_at, ingested_at FROM note_versions),
a AS (SELECT notebook_id, rev, min(ingested_at) AS arrived FROM r GROUP BY notebook_id, rev)
SELECT r.notebook_id, r.rev, r.path,
       CAST(floor((epoch_us(r.ingested_at) - epoch_us(r.committed_at)) / 1000000.0) AS BIGINT)
         AS delay_seconds,
       count(DISTINCT a.rev) AS overtaken_by
FROM r JOIN a ON a.notebook_id = r.notebook_id AND a.rev > r.rev AND a.arrived < r.ingested_at
GROUP BY r.notebook_id, r.rev, r.path, r.ingested_at, r.committed_at
"""

# Searched terms across the search log: distinct queries and occurrences.
QUERY_TERM_FREQUENCY = r"""
WITH c AS (SELECT DISTINCT * FROM search_clauses),
t AS (SELECT c.query_id, unnest(regexp_extract_all(c.text, '[\p{L}\p{N}]+')) AS tok
      FROM c JOIN field_specs f ON coalesce(c.field, 'body') = f.field AND f.kind = 'text')
SELECT lower(tok) AS term, count(DISTINCT query_id) AS queries, count(*) AS occurrences
FROM t WHERE strlen(tok) < 40 GROUP BY lower(tok)
"""

# BM25 of the body term 'fenek' in every notebook's latest snapshot (k1 1.2, b 0.75).
MATCH_TERM = _LIVE_TOKENS + """
, n AS (SELECT notebook_id, count(*) AS n_docs FROM live GROUP BY notebook_id),
nt AS (SELECT notebook_id, count(*) AS n_tokens FROM kept WHERE field = 'body' GROUP BY notebook_id),
dl AS (SELECT f.notebook_id, f.path, count(k.term) AS dl
       FROM fields f LEFT JOIN kept k
         ON f.notebook_id = k.notebook_id AND f.path = k.path AND f.field = k.field
       WHERE f.field = 'body' GROUP BY f.notebook_id, f.path),
q AS (SELECT notebook_id, path, CASE WHEN dl < 40 THEN dl
            ELSE 24 + (((dl - 24) >> (CAST(floor(log2(dl - 24)) AS INTEGER) - 3))
                       << (CAST(floor(log2(dl - 24)) AS INTEGER) - 3)) END AS dl_q FROM dl),
h AS (SELECT notebook_id, path, count(*) AS tf FROM kept
      WHERE field = 'body' AND term = 'fenek' GROUP BY notebook_id, path),
d AS (SELECT notebook_id, count(*) AS df FROM h GROUP BY notebook_id)
SELECT h.notebook_id, h.path,
       ln(1 + (n.n_docs - d.df + 0.5) / (d.df + 0.5)) * 2.2 * h.tf
         / (h.tf + 1.2 * (0.25 + 0.75 * q.dl_q / (coalesce(nt.n_tokens, 0) / n.n_docs))) AS score
FROM h JOIN d USING (notebook_id) JOIN n USING (notebook_id) LEFT JOIN nt USING (notebook_id)
JOIN q ON q.notebook_id = h.notebook_id AND q.path = h.path
"""
